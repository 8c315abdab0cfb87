"""Edge cases of cleaning, typing, merging, marks and the calendar, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprintlake.functions.parse import parse_points, previous_increment, status_bucket
from sprintlake.functions.text import HeaderCollisionError, clean_header, cleaned_names
from sprintlake.plans import dimensions as D
from sprintlake.plans.incremental import calendar_reload_days
from sprintlake.plans.quality import require_exports
from sprintlake.plans.typed import ticket_sprint_rows
from sprintlake.sources.tables import EmptyExtractError, require_rows

d = dt.date


def test_header_cleaning():
    assert clean_header("Cost (a=b)") == "Cost_a_b"
    assert clean_header("Est. Story Points") == "Est__Story_Points"
    assert clean_header("Issue\tType;{x}") == "IssueTypex"
    with pytest.raises(HeaderCollisionError):
        cleaned_names(["a b", "a.b"])
    assert cleaned_names(["A", "a"]) == ["A", "a"]


def test_empty_extract_is_rejected(spark):
    empty = spark.createDataFrame([], "export_date date, issue_key string")
    with pytest.raises(EmptyExtractError):
        require_rows(empty, "export")
    gap = spark.createDataFrame([(d(2025, 1, 6), "K"), (d(2025, 1, 20), "K")], "export_date date, issue_key string")
    require_exports(gap)  # a skipped week may be a holiday
    with pytest.raises(EmptyExtractError):
        require_exports(gap, expected=[d(2025, 1, 6), d(2025, 1, 13)])
    with pytest.raises(EmptyExtractError):
        require_exports(gap.limit(0))


def _history(spark, rows):
    schema = (
        "issue_key string, parent_key string, assignee_account_id string, sprint string, assignee string, "
        "summary string, issue_type string, status string, story_points string, issue_start_date string, "
        "issue_end_date string, updated string"
    )
    return spark.createDataFrame(rows, schema)


def test_typing_rules(spark):
    h = _history(spark, [
        ("K-1", None, None, "A; B;", None, None, None, "To Do", " 5", "3/4/2025", None, "2025-01-05T10:00:00"),
        ("K-2", None, None, None, None, None, None, None, "many", "2025-02-30", "2025-01-05", "n/a"),
        (None, None, None, "A", None, None, None, "Done", "1", None, None, "2025-01-05 10:00:00"),
    ])
    rows = ticket_sprint_rows(h).orderBy("TCK_ID", "PI_ID").collect()
    k1 = [r for r in rows if r["TCK_ID"] == "K-1"]
    assert sorted(r["PI_ID"] for r in k1) == ["", " B", "A"]
    assert all(r["STR_PNT"] == 5.0 and r["STR_DT"] == d(1900, 1, 1) for r in k1)
    assert k1[0]["UPD_DT"] == dt.datetime(2025, 1, 5, 10, 0)
    k2 = [r for r in rows if r["TCK_ID"] == "K-2"]
    assert len(k2) == 1 and k2[0]["PI_ID"] == "Undefined" and k2[0]["STR_PNT"] == 0.0
    assert k2[0]["END_DT"] == dt.datetime(2025, 1, 5) and k2[0]["UPD_DT"] == dt.datetime(1900, 1, 1)
    assert k2[0]["TCK_STS"] == "Undefined" and k2[0]["STR_DT"] == d(1900, 1, 1)
    assert not [r for r in rows if r["TCK_ID"] is None]


def test_status_bucket_and_points(spark):
    df = spark.createDataFrame([("To Do",), ("TO DO",), ("Done ",), ("Done",), (None,)], "s string")
    got = [r[0] for r in df.select(status_bucket(F.col("s"))).collect()]
    assert got == ["In Progress", "TO DO", "In Progress", "Done", None]
    pts = spark.createDataFrame([(" 5",), ("3.0",), ("?",), ("1e3",), (".5",)], "p string")
    assert [r[0] for r in pts.select(parse_points(F.col("p"))).collect()] == [5.0, 3.0, None, None, 0.5]


def test_previous_increment(spark):
    df = spark.createDataFrame([("PI05",), ("PI01",), ("PI00",), ("PI101",), ("PI1000",)], "p string")
    assert [r[0] for r in df.select(previous_increment(F.col("p"))).collect()] == ["PI04", "PI00", "PI-1", "PI100", "PI999"]


def test_bad_periods_give_no_days(spark):
    periods = spark.createDataFrame([
        ("PI01 Iteration 1", "PI01", None, d(2025, 1, 6), d(2025, 1, 19)),
        ("PI01 Iteration 2", "PI01", "Iteration 2", d(2025, 1, 20), d(2025, 1, 10)),
        (None, None, None, None, None),
        ("PI01 Planning Week", "PI01", "Planning Week", d(2025, 1, 1), d(2025, 1, 2)),
    ], "PI_Iteration string, PI_NUMBER string, ITERATION_NUMBER string, Start_Date date, End_Date date")
    cal = D.dim_sprint_date(periods).collect()
    assert len(cal) == 2 and {r["PI_ID"] for r in cal} == {"PI00 Iteration 5"}


def test_calendar_mark_keeps_only_last_new_days(spark):
    periods = spark.createDataFrame([
        ("PI04 Iteration 4", "PI04", "Iteration 4", d(2025, 1, 6), d(2025, 1, 19)),
        ("PI04 Iteration 5", "PI04", "Iteration 5", d(2025, 1, 20), d(2025, 2, 2)),
        ("PI04 Extended", "PI04", "Extended", d(2025, 2, 3), d(2025, 2, 9)),
        ("PI05 Planning Week", "PI05", "Planning Week", d(2025, 2, 10), d(2025, 2, 16)),
        ("PI05 Iteration 1", "PI05", "Iteration 1", d(2025, 2, 17), d(2025, 3, 2)),
    ], "PI_Iteration string, PI_NUMBER string, ITERATION_NUMBER string, Start_Date date, End_Date date")
    cal = D.dim_sprint_date(periods)
    target = cal.where(F.col("CAL_DT") <= F.lit(d(2025, 2, 16)))
    got = calendar_reload_days(target, cal, periods).collect()
    assert [r["CAL_DT"] for r in got] == [d(2025, 3, 2)]
