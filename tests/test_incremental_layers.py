"""Stored layers: taking exports one by one ends where a full rebuild does, and applications can hand over."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprintlake.jobs.core import Sources, ticket_history_load
from sprintlake.plans import effort as E
from sprintlake.plans.dimensions import dim_sprint_date
from sprintlake.plans.history import history_from_exports, load_history
from sprintlake.plans.incremental import (
    apply_pending, build_layers, effort_store, refresh_calendar, withdraw_export,
)
from sprintlake.plans.typed import ticket_sprint_rows
from sprintlake.sources.tables import EmptyExtractError, fresh_path, replace_table
from tests.conftest import data_dir

SPLIT = dt.date(2025, 6, 30)


def rows_of(df, columns=None):
    return sorted(tuple(str(v) for v in r) for r in df.select(*(columns or df.columns)).collect())


def assert_equal_layers(store, exports, calendar):
    history = history_from_exports(exports)
    typed = ticket_sprint_rows(history)
    for layer, full in (("history", history), ("typed", typed), ("fact", E.fct_dev_effort(typed, calendar))):
        assert rows_of(store.read(layer), full.columns) == rows_of(full), layer


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, data_dir("sf0.001"))


def test_exports_one_by_one_equal_a_full_rebuild(spark, src):
    exports, calendar = src.exports(), src.calendar()
    root = fresh_path(spark, "test", "layers")
    build_layers(effort_store(spark, root), exports.where(F.col("export_date") < F.lit(SPLIT)), calendar)
    store = effort_store(spark, root)
    applied = apply_pending(store, exports.where(F.col("export_date") >= F.lit(SPLIT)), calendar)
    assert len(applied) > 12
    assert_equal_layers(store, exports, calendar)
    version = store.table.current_version()
    assert apply_pending(effort_store(spark, root), exports, calendar) == []
    assert effort_store(spark, root).table.current_version() == version
    store.fold()
    assert_equal_layers(store, exports, calendar)


def test_new_exports_mark_no_tickets_as_gone(spark, src):
    exports, calendar = src.exports(), src.calendar()
    last = exports.agg(F.max("export_date")).first()[0]
    # The last export names a parent that has no rows of its own.
    exports = exports.withColumn("parent_key", F.when(F.col("export_date") == F.lit(last), "T-0").otherwise(F.col("parent_key")))
    store = effort_store(spark, fresh_path(spark, "test", "gone"))
    build_layers(store, exports.where(F.col("export_date") < F.lit(last)), calendar)
    apply_pending(store, exports, calendar)
    version = store.table.current_version()
    for layer in store.keys:
        assert spark.read.parquet(store.table.path(version, layer)).where("_gone").isEmpty(), layer
    assert_equal_layers(store, exports, calendar)


def test_a_change_is_as_large_as_the_export(spark, src):
    exports, calendar = src.exports(), src.calendar()
    last = exports.agg(F.max("export_date")).first()[0]
    store = effort_store(spark, fresh_path(spark, "test", "small"))
    build_layers(store, exports.where(F.col("export_date") < F.lit(last)), calendar)
    apply_pending(store, exports.where(F.col("export_date") == F.lit(last)), calendar)
    written = spark.read.parquet(store.table.path(store.table.current_version(), "history")).count()
    assert written == exports.where(F.col("export_date") == F.lit(last)).select("issue_key", "updated").distinct().count()


def test_withdrawn_export_never_happened(spark, src):
    exports, calendar = src.exports(), src.calendar()
    gone = dt.date(2024, 7, 1)
    rest = exports.where(F.col("export_date") != F.lit(gone))
    store = effort_store(spark, fresh_path(spark, "test", "withdrawal"))
    build_layers(store, exports, calendar)
    report = withdraw_export(store, rest, gone, calendar).collect()
    assert_equal_layers(store, rest, calendar)
    pairs = {}
    for r in exports.select("export_date", "issue_key", "updated").distinct().collect():
        pairs.setdefault((r[1], r[2]), []).append(r[0])
    hit = {k: sorted(d)[:-1] for k, d in pairs.items() if max(d) == gone}
    assert {(r[0], r[1]): (r[2], r[3]) for r in report} == {
        k: ("restored", d[-1]) if d else ("removed", None) for k, d in hit.items()
    }
    assert withdraw_export(store, rest, gone, calendar).count() == 0
    assert apply_pending(store, exports, calendar) == [gone]
    assert_equal_layers(store, exports, calendar)


def test_fact_follows_a_new_calendar(spark, src):
    old = dim_sprint_date(src.table("sprint_period").where("ITERATION_NUMBER <> 'Planning Week'"))
    store = effort_store(spark, fresh_path(spark, "test", "calendar"))
    build_layers(store, src.exports(), old)
    changed = refresh_calendar(store, old, src.calendar())
    assert changed.count() > 0
    assert changed.where("(OLD_PI_RP_ID = 'Undefined') = (NEW_PI_RP_ID = 'Undefined')").count() == 0
    assert_equal_layers(store, src.exports(), src.calendar())
    assert refresh_calendar(store, src.calendar(), src.calendar()).count() == 0


def faulty_export(exports, day):
    """The exports with one of them spoilt for the test: all tickets done, and another time format."""
    hit = F.col("export_date") == F.lit(day)
    return exports.withColumns({
        "status": F.when(hit, "Done").otherwise(F.col("status")),
        "updated": F.when(hit, F.replace("updated", F.lit(" "), F.lit("T"))).otherwise(F.col("updated")),
    })


def test_history_load_continues_and_checks_expected_exports(spark, src, tmp_path):
    exports = src.exports()
    root = fresh_path(spark, "test", "history")
    load_history(spark, exports.where(F.col("export_date") < F.lit(SPLIT)), root, None)
    # The next application gets only the new exports; a skipped week is no error.
    skipped = exports.where((F.col("export_date") >= F.lit(SPLIT)) & (F.col("export_date") != F.lit(dt.date(2025, 7, 7))))
    got = load_history(spark, skipped, root, None).read("history")
    full = history_from_exports(exports.where(F.col("export_date") != F.lit(dt.date(2025, 7, 7))))
    assert rows_of(got, full.columns) == rows_of(full)
    # An export that arrives late does not overwrite what newer ones say.
    got = load_history(spark, exports, root, None).read("history")
    assert rows_of(got, full.columns) == rows_of(history_from_exports(exports))
    with pytest.raises(EmptyExtractError):
        load_history(spark, exports, fresh_path(spark, "test", "none"), None, expected=[dt.date(2030, 1, 7)])
    assert ticket_history_load(spark, src.dir).count() == full.count() + got.count() - full.count()


def test_a_replaced_table_stays_readable(spark):
    path = fresh_path(spark, "test", "replaced")
    first = replace_table(spark.range(3), path)
    second = replace_table(spark.range(5), path)
    assert (first.count(), second.count()) == (3, 5)
