"""A SparkSession configured for the sprint-reporting jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "sprintlake", checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, master: str | None = None) -> SparkSession:
    """Adaptive execution with skew-join splitting and partition coalescing, UI off.

    `checkpoint_dir` must be a folder every executor can reach (jobs write their
    tables under it); it is only set when the session does not name one already.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 << 20))
        .config("spark.sql.files.maxPartitionBytes", str(128 << 20))
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark
