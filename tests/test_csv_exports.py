"""CSV export round trip with awkward text, on rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprintlake.functions.text import HeaderCollisionError
from sprintlake.plans.history import history_from_exports, history_store, load_skipped_rows
from sprintlake.sources.exports import read_csv_exports, read_drifting_exports, write_csv_exports
from sprintlake.sources.tables import fresh_path


def test_csv_round_trip_keeps_text(spark):
    rows = [
        (dt.date(2025, 1, 6), "DDE-1", 'He said "ship it"', "  padded  "),
        (dt.date(2025, 1, 6), "DDE-2", "line one\nline two, with comma", None),
        (dt.date(2025, 1, 13), "DDE-3", "Cập nhật giao diện 🚀", ""),
        (dt.date(2025, 1, 13), None, None, "x"),
    ]
    df = spark.createDataFrame(rows, "export_date date, issue_key string, summary string, labels string")
    root = fresh_path(spark, "test", "csv")
    write_csv_exports(df, root)
    got = read_csv_exports(spark, root)
    assert got.columns == ["export_date", "issue_key", "summary", "labels"]
    want = {(d, k, s, None if lab == "" else lab) for d, k, s, lab in rows}
    assert {tuple(r) for r in got.collect()} == want


def sheet(spark, day, columns, *rows):
    frame = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    return frame.select(F.lit(dt.date(2025, 1, day)).alias("export_date"), "*")


def test_drifting_headers_become_one_table(spark):
    root = fresh_path(spark, "test", "drift")
    write_csv_exports(sheet(spark, 6, ["issue_key", "summary"], ("A-1", "a\nb"), ("A-1", "a\nb")), root)
    write_csv_exports(sheet(spark, 13, ["New (x)", "SUMMARY", "ISSUE KEY"], ("n", "c, d", "A-2")), root, "append")
    write_csv_exports(sheet(spark, 20, ["summary"], (" e ",)), root, "append")
    got = read_drifting_exports(spark, root)
    assert got.columns == ["export_date", "issue_key", "summary", "New_x"]
    assert sorted((r[0].day, *r[1:]) for r in got.collect()) == [
        (6, "A-1", "a\nb", None), (6, "A-1", "a\nb", None), (13, "A-2", "c, d", "n"), (20, None, " e ", None),
    ]


def test_colliding_headers_name_their_file(spark):
    root = fresh_path(spark, "test", "collision")
    write_csv_exports(sheet(spark, 6, ["a b"], ("1",)), root)
    write_csv_exports(sheet(spark, 13, ["A b", "a.B"], ("1", "2")).toDF("export_date", "A b", "a.B"), root, "append")
    with pytest.raises(HeaderCollisionError, match="export_date=2025-01-13"):
        read_drifting_exports(spark, root)


def test_skipped_rows_are_loaded_once(spark):
    def export(day, *rows):
        return sheet(spark, day, ["issue_key", "updated", "status"], *rows)

    exports = export(6, ("A-1", "2025-01-05 10:00:00", "Done"), (None, None, "x")).union(
        export(13, ("A-2", "2025-01-02 10:00:00", "TO DO"), ("A-3", "n/a", "Done"), ("A-3", "n/a", "Done"))
    )
    store = history_store(spark, fresh_path(spark, "test", "by_mark"))
    version = store.table.new_version()
    store.stage(version, "history", history_from_exports(exports.where("status = 'Done' AND issue_key = 'A-1'")))
    store.commit(version)
    added = sorted(map(tuple, load_skipped_rows(store, exports).collect()), key=str)
    assert added == [("A-2", "2025-01-02 10:00:00", dt.date(2025, 1, 13), 3), ("A-3", "n/a", dt.date(2025, 1, 13), None),
                     (None, None, dt.date(2025, 1, 6), None)]
    assert sorted(map(str, store.read("history").collect())) == sorted(
        map(str, history_from_exports(exports).select(*store.read("history").columns).collect()))
    assert load_skipped_rows(store, exports).count() == 0
