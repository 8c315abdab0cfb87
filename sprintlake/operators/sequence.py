"""Previous and next rows within a key's ordered sequence, without one window per key.

A plain `Window.partitionBy(key)` puts all rows of a key in one task; a key
holding a third of all rows would run alone. Here each key's rows are split by
a bucket that follows the order (for versions: the update day). Neighbours are
taken inside (key, bucket) windows; the rows at a bucket's edges get their
neighbour from the adjacent non-empty bucket, whose first and last rows are
partial-aggregating picks. The per-key window then runs over buckets only (one
row per key and day), and positions add the row counts of earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_neighbors(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                      payload: Sequence[str]) -> DataFrame:
    """Add `_seq` (1-based position in the key's order) and `prev_<c>` / `next_<c>` for each payload column.

    `order` columns sort ascending with NULL first (the order of a struct
    comparison); `bucket` must not decrease along that order.
    """
    order = list(order)
    payload = list(payload)
    fields = list(dict.fromkeys(order + payload))
    b = df.withColumn("_b", bucket)
    w_in = Window.partitionBy(key, "_b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inner = b.select(
        "*",
        F.row_number().over(w_in).alias("_rn"),
        *[F.lag(c).over(w_in).alias(f"_lag_{c}") for c in payload],
        *[F.lead(c).over(w_in).alias(f"_lead_{c}") for c in payload],
    )
    row = F.struct(*[F.col(c) for c in fields])
    edges = b.groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min(row).alias("_first"), F.max(row).alias("_last")
    )
    wb = Window.partitionBy(key).orderBy("_b")
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    around = edges.select(
        key, "_b", "_n",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.lag("_last").over(wb).alias("_prev_bucket"),
        F.lead("_first").over(wb).alias("_next_bucket"),
    )
    joined = inner.join(around, [key, "_b"])
    first_in_bucket = F.col("_rn") == 1
    last_in_bucket = F.col("_rn") == F.col("_n")
    out = joined.select(
        *df.columns,
        (F.col("_before") + F.col("_rn")).alias("_seq"),
        *[F.when(first_in_bucket, F.col("_prev_bucket")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
          for c in payload],
        *[F.when(last_in_bucket, F.col("_next_bucket")[c]).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}")
          for c in payload],
    )
    return out
