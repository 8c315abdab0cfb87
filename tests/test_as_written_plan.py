import datetime as dt

from sprintlake.plans import dimensions as D
from sprintlake.plans import effort as E


def test_the_literal_fact_groups_nothing_after_its_last_join(spark):
    periods = spark.createDataFrame(
        [("PI01 Iteration 1", "PI01", "Iteration 1", dt.date(2025, 1, 6), dt.date(2025, 1, 19))],
        "PI_Iteration string, PI_NUMBER string, ITERATION_NUMBER string, Start_Date date, End_Date date")
    row = ("T-1", "T-0", "dev", "DDE PI01 Iteration 1", "Done", 1.0, dt.datetime(2025, 1, 8))
    rows = spark.createDataFrame(
        [row, row], "TCK_ID string, PRN_ID string, DEV_ID string, PI_ID string, TCK_STS string, STR_PNT double, UPD_DT timestamp_ntz")
    fact = E.fct_dev_effort_as_written(rows, D.dim_sprint_date(periods))
    assert [r["fanout"] for r in fact.collect()] == [4]
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join")]
