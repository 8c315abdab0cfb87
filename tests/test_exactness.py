"""Small made-up inputs with results worked out by hand, where near misses are easy to overlook."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprintlake.functions.parse import parse_date, parse_points, parse_timestamp
from sprintlake.plans.analytics import export_diff, hours_between
from sprintlake.plans.history import EFFORT_SOURCE_COLUMNS, history_from_exports
from tests.test_worked_example import EXPORT_SCHEMA


def test_text_with_a_final_newline_is_not_a_time_or_number(spark):
    rows = spark.createDataFrame([("2025-01-05 10:00:00\n", "2025-01-05\n", "5\n")], "t string, d string, p string")
    assert tuple(rows.select(parse_timestamp("t"), parse_timestamp("t", strict=True), parse_date("d"), parse_points("p")).first()) == (
        None, None, None, None)


def test_hours_go_by_the_wall_clock(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = spark.createDataFrame([("2025-03-09 00:00:00", "2025-03-09 03:30:00"), ("2025-03-10 23:00:00", "2025-03-08 22:30:00")],
                                     "a string, b string")
        ends = [F.col(c).cast("timestamp_ntz") for c in ("a", "b")]
        assert [r[0] for r in rows.select(hours_between(*ends)).collect()] == [3.5, -48.5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def export(day, key, priority="High", labels=None, updated="2025-01-01 10:00:00"):
    return (dt.date(2025, 1, day), "Task", "t", None, "Done", None, None, key, 1, None, None, None, None, updated, None, priority, labels)


def test_export_diff_sees_a_value_move_to_an_empty_column(spark):
    rows = [
        export(6, "moved", "High", None), export(13, "moved", None, "High"),
        export(6, "same"), export(13, "same"), export(13, "same"), export(6, "gone"), export(13, "new"), export(13, None),
    ]
    got = {(r["export_date"].day, r["kind"]): r["tickets"] for r in export_diff(spark.createDataFrame(rows, EXPORT_SCHEMA)).collect()}
    assert got == {(13, "changed"): 1, (13, "unchanged"): 1, (13, "vanished"): 1, (13, "added"): 1}


def test_the_effort_history_reads_no_titles(spark, sf001):
    exports = spark.read.parquet(f"{sf001}/ticket_export.parquet")
    plan = history_from_exports(exports, EFFORT_SOURCE_COLUMNS)._jdf.queryExecution().executedPlan().toString()
    assert "summary" not in plan and "sprint" in plan
