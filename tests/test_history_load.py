import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from sprintlake.plans.history import history_from_exports, load_history
from sprintlake.sources.tables import fresh_path

WEEKS = [dt.date(2024, 1, 1) + dt.timedelta(7 * i) for i in range(8)]


def exports_of(spark):
    """Made-up exports with versions of their own and shared ones, missing keys and update texts, and repeated rows."""
    rows = [
        (week, None if n == 0 else f"T-{n}", None if n % 5 == 0 else f"u{i if n % 2 else 0}", status)
        for i, week in enumerate(WEEKS) for n in range(12) for status in (["Done", None, "Done"] if n % 3 == 0 else [f"s{i}"])
    ]
    return spark.createDataFrame(rows, "export_date date, issue_key string, updated string, status string")


def assert_same(got, want):
    assert Counter(got.select(*want.columns).collect()) == Counter(want.collect())


def test_a_load_does_not_search_all_exports_for_each_commit(spark):
    exports, reads = exports_of(spark).coalesce(1), spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def read(_):
        reads.add(1)
        return True

    counted = exports.where(read.asNondeterministic()("export_date"))
    store = load_history(spark, counted, fresh_path(spark, "test", "history"))
    assert reads.value <= 4 * exports.count()
    assert [c["exports"] for c in store.table.commits() if c["exports"]] == [[week] for week in WEEKS]
    assert_same(store.read("history"), history_from_exports(exports))


def test_split_exports_overwrite_nothing_newer(spark):
    exports, root = exports_of(spark), fresh_path(spark, "test", "history")
    load_history(spark, exports.where(F.col("export_date").isin(WEEKS[0], WEEKS[5])), root)
    store = load_history(spark, exports, root, exports_per_commit=2)
    assert_same(store.read("history"), history_from_exports(exports))
    commits = len(store.table.commits())
    assert len(load_history(spark, exports, root).table.commits()) == commits

    late = fresh_path(spark, "test", "history")
    load_history(spark, exports.where(F.col("export_date") == F.lit(WEEKS[-1])), late)
    assert_same(load_history(spark, exports, late).read("history"), history_from_exports(exports))
