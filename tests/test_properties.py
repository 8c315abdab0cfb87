"""Properties of the layered model: ordering, row counts, independence from session settings,
idempotent reloads and plan shape."""

import pytest

from sprintlake.jobs import core
from sprintlake.jobs.core import Sources
from sprintlake.plans.history import load_history
from sprintlake.sources.tables import fresh_path
from tests.conftest import data_dir


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_fact_served_newest_first(spark):
    times = [r[0] for r in core.fct_dev_effort(spark, data_dir("sf0.01")).select("UPD_DT").collect()]
    assert times == sorted(times, reverse=True)


def test_fact_has_one_row_per_typed_row(spark):
    src = Sources(spark, data_dir("odd"))
    assert src.fact().count() == src.typed().count()


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kathmandu"])
def test_results_do_not_depend_on_time_zone(spark, zone):
    path = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    base = _multiset(core.reporting_sprint(spark, path))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = _multiset(core.reporting_sprint(spark, path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert base == other


def test_results_do_not_depend_on_partition_count(spark):
    path = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    base = _multiset(Sources(spark, path).wide())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = _multiset(Sources(spark, path).wide())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert base == other


def test_reloading_the_same_exports_changes_nothing(spark):
    exports = Sources(spark, data_dir("sf0.001")).exports()
    root = fresh_path(spark, "test", "history")
    first = load_history(spark, exports, root, exports_per_commit=None)
    version = first.table.current_version()
    rows = _multiset(first.read("history"))
    again = load_history(spark, exports, root, exports_per_commit=None)
    assert again.table.current_version() == version
    assert _multiset(again.read("history")) == rows


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    src = Sources(spark, data_dir("sf0.001"))
    for df in (src.wide(), src.fact(), src.typed()):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_typed_rows_add_no_shuffle_beyond_the_history(spark):
    src = Sources(spark, data_dir("sf0.001"))
    typed_plan = _plan(src.typed())
    history_plan = _plan(src.typed_history())
    assert typed_plan.count("Exchange") == history_plan.count("Exchange")


def test_typed_rows_scan_only_the_columns_they_use(spark):
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        Sources(spark, data_dir("sf0.001")).typed().explain("formatted")
    schema = [line for line in buf.getvalue().splitlines() if "ReadSchema" in line]
    assert schema and all("labels" not in line and "created" not in line for line in schema)
    assert any("IsNotNull(issue_key)" in line for line in buf.getvalue().splitlines() if "PushedFilters" in line)


def test_latest_picks_combine_before_the_shuffle(spark):
    from sprintlake.plans.dimensions import dim_ticket_latest
    from sprintlake.plans.history import history_from_exports

    src = Sources(spark, data_dir("sf0.001"))
    for df in (history_from_exports(src.exports()), dim_ticket_latest(src.typed())):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_max" in plan
        assert plan.index("Exchange") < plan.rindex("partial_max")


def test_compaction_writes_few_large_files(spark):
    from sprintlake.jobs.history import history_compaction

    compacted = history_compaction(spark, data_dir("sf0.01"))
    files = compacted.inputFiles()
    assert len(files) == 1, files
