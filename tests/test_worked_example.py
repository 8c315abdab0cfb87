"""A hand-derived end-to-end example: calendar folding, the reporting cutoff, and the fact and
wide table in default and literal-join form. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprintlake.plans import dimensions as D
from sprintlake.plans import effort as E
from sprintlake.plans import reports as R
from sprintlake.plans.history import history_from_exports
from sprintlake.plans.typed import ticket_sprint_rows

d = dt.date
I4, I5 = "DDE PI04 Iteration 4", "DDE PI04 Iteration 5"

PERIODS = [
    ("PI04 Iteration 4", "PI04", "Iteration 4", d(2025, 1, 6), d(2025, 1, 19)),
    ("PI04 Iteration 5", "PI04", "Iteration 5", d(2025, 1, 20), d(2025, 2, 2)),
    ("PI04 Extended", "PI04", "Extended", d(2025, 2, 3), d(2025, 2, 9)),
    ("PI05 Planning Week", "PI05", "Planning Week", d(2025, 2, 10), d(2025, 2, 16)),
    ("PI05 Iteration 1", "PI05", "Iteration 1", d(2025, 2, 17), d(2025, 3, 2)),
]
PERIOD_SCHEMA = "PI_Iteration string, PI_NUMBER string, ITERATION_NUMBER string, Start_Date date, End_Date date"

EXPORT_SCHEMA = (
    "export_date date, issue_type string, summary string, assignee string, status string, sprint string, "
    "story_points string, issue_key string, issue_id bigint, parent_key string, created string, "
    "issue_start_date string, issue_end_date string, updated string, assignee_account_id string, "
    "priority string, labels string"
)

TICKETS = [
    ("T-1", None, "a1", "In Progress", I4, "8", "2025-01-08 10:00:00"),
    ("T-2", "T-1", "a1", "In Review", I4, "3", "2025-01-09 10:00:00"),
    ("T-2", "T-1", "a1", "Done", I4, "3", "2025-01-15 10:00:00"),
    ("T-3", "T-1", "a2", "Done", f"{I4};{I5}", "5", "2025-01-22 10:00:00"),
    ("T-4", None, "a2", "Cancelled", I4, "2", "2025-01-10 10:00:00"),
    ("T-5", None, None, "TO DO", None, None, "soon"),
    ("T-6", None, "a9", "Done", I4, "1", "2025-01-10 10:00:00"),
    (None, None, "a1", "Done", I4, "1", "2025-01-10 10:00:00"),
]

ROSTER_SCHEMA = (
    "JIRA_ID string, Name string, ENGLISH_NAME string, SPOKE_NAME string, ROLE string, CLV_START_DATE date, "
    "PROJECT_START_DATE date, DOB_DATE date, PJC_END_DT date"
)
ROSTER = [
    ("a1", "Ash", "Ash", "Core", "Engineer", None, None, None, None),
    ("a2", "Bo", "Bo", None, "Engineer", None, None, None, None),
    ("", "Empty", "Empty", "Core", "QA", None, None, None, None),
    (None, "Nobody", "Nobody", "Core", "QA", None, None, None, None),
]


@pytest.fixture(scope="module")
def model(spark):
    periods = spark.createDataFrame(PERIODS, PERIOD_SCHEMA)
    calendar = D.dim_sprint_date(periods, as_of=d(2025, 2, 12)).cache()
    exports = spark.createDataFrame(
        [
            (d(2025, 2, 20), "Story", f"Ticket {k}", None, st, sp, pts, k, None, p, "2025-01-01 09:00:00",
             "2025-01-06", None, upd, dev, "Medium", None)
            for k, p, dev, st, sp, pts, upd in TICKETS
        ],
        EXPORT_SCHEMA,
    )
    history = history_from_exports(exports).cache()
    rows = ticket_sprint_rows(history).cache()
    devs = D.dim_developer(spark.createDataFrame(ROSTER, ROSTER_SCHEMA))
    fact = E.fct_dev_effort(rows, calendar)
    wide = E.obt_dev_performance(fact, devs, calendar, D.dim_ticket_latest(rows))
    literal_fact = E.fct_dev_effort_as_written(rows, calendar)
    literal_wide = E.obt_dev_performance_as_written(literal_fact, devs, calendar, D.dim_ticket(rows))
    return dict(calendar=calendar, history=history, rows=rows, devs=devs, fact=fact, wide=wide,
                literal_fact=literal_fact, literal_wide=literal_wide)


def test_calendar_folds_special_weeks(model):
    cal = model["calendar"]
    assert cal.count() == 56
    i5 = cal.where(F.col("PI_ID") == "PI04 Iteration 5")
    assert i5.count() == 28
    assert {(r[0], r[1]) for r in i5.select("STR_DT", "END_DT").distinct().collect()} == {
        (d(2025, 1, 20), d(2025, 2, 16))
    }
    assert i5.where(F.col("ITR_ID") == "Iteration 5").count() == 21
    assert i5.where(F.col("ITR_ID") == "Extended").count() == 7
    assert cal.where("ACT_FLG").count() == 28 == i5.where("ACT_FLG").count()


@pytest.mark.parametrize("updated,on_i4,on_i5", [
    ("2025-01-06 15:00:00", "Undefined", "Undefined"),
    ("2025-01-07 00:00:00", I4, "Undefined"),
    ("2025-01-20 13:30:01", I4, "Undefined"),
    ("2025-01-20 13:30:02", "Undefined", "Undefined"),
    ("2025-01-21 00:00:00", "Undefined", I5),
    ("2025-02-17 13:30:01", "Undefined", I5),
])
def test_reporting_cutoff(spark, model, updated, on_i4, on_i5):
    rows = spark.createDataFrame([("T", I4), ("T", I5)], "TCK_ID string, PI_ID string").withColumn(
        "UPD_DT", F.lit(updated).cast("timestamp_ntz"))
    got = {r["PI_ID"]: r["PI_RP_ID"] for r in E.reporting_sprint(rows, model["calendar"]).collect()}
    assert got == {I4: on_i4, I5: on_i5}


def test_layer_sizes(model):
    assert model["history"].count() == 8
    assert model["rows"].count() == 8
    assert D.dim_ticket(model["rows"]).count() == 7
    assert D.dim_ticket_latest(model["rows"]).count() == 6
    assert model["devs"].count() == 2
    assert model["fact"].count() == 8


def test_delay_flags(model):
    delayed = {r[0] for r in D.dim_ticket(model["rows"]).where("DLAY_FLG").select("TCK_ID").distinct().collect()}
    assert delayed == {"T-2", "T-3"}
    by_sprint = D.dim_ticket(model["rows"], count="sprints").where("DLAY_FLG").select("TCK_ID").distinct()
    assert {r[0] for r in by_sprint.collect()} == {"T-3"}


def test_wide_table_default_and_literal(model):
    wide = model["wide"]
    assert wide.count() == 3
    assert {r[0] for r in wide.select("TCK_ID").collect()} == {"T-2", "T-3"}
    assert wide.agg(F.sum("STR_PNT")).collect()[0][0] == 11
    lit = model["literal_wide"]
    assert lit.agg(F.sum("fanout")).collect()[0][0] == 10
    assert lit.agg(F.sum(F.col("STR_PNT") * F.col("fanout"))).collect()[0][0] == 34


def test_literal_fact_fan_out(model):
    per = {r[0]: r[1] for r in model["literal_fact"].groupBy("TCK_ID").agg(F.sum("fanout")).collect()}
    assert per == {"T-1": 4, "T-2": 4, "T-3": 2, "T-4": 1, "T-5": 1, "T-6": 1}
    assert sum(per.values()) == 13


def test_effort_report_total(model):
    report = R.effort_by_developer(model["wide"])
    overall = report.where(F.col("level") == 3).collect()[0]
    assert overall["points"] == 8
    per_dev = {(r["DEV_NM"], r["ITR_ID"]): r["points"] for r in report.where(F.col("level") == 0).collect()}
    assert per_dev == {("Ash", "Iteration 4"): 3, ("Bo", "Iteration 5"): 5}
