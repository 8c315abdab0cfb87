from pyspark.sql import functions as F

from sprintlake.plans.history import missing_pairs


def test_repeated_pairs_are_dropped_after_comparing_keys(spark):
    exports = spark.createDataFrame(
        [("T-1", "a"), ("T-2", None), ("T-2", None), (None, "b"), (None, "b"), ("T-3", "c")], "issue_key string, updated string")
    stored = exports.where("issue_key = 'T-1' OR issue_key = 'T-3'")
    name = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(name, "-1")
    try:
        missing = missing_pairs(exports, stored)
        plan = missing._jdf.queryExecution().optimizedPlan().toString()
        assert {tuple(r) for r in missing.collect()} == {("T-2", None), (None, "b")} and missing.count() == 2
    finally:
        spark.conf.unset(name)
    assert plan.count("Aggregate") == 1 and plan.index("Aggregate") < plan.index("Join")
