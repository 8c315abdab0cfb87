"""Bounded training samples of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE = 1 << 31


def hashed_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """The `size` rows with the smallest hashes of `key`, or all rows if there are fewer.

    Only about twice as many rows as asked for are sorted, since the count of rows tells which hashes can
    be among the smallest.
    """
    total = rows.select(key).count()
    draw = F.pmod(F.xxhash64(key), F.lit(_RANGE))
    if total > 4 * size and size:
        rows = rows.where(draw < 2 * size * _RANGE // total)
    return rows.orderBy(draw, key).limit(size)


def hashed_sample_by(rows: DataFrame, group: str, size: int, least: int, key: str = "doc_id") -> DataFrame:
    """About `size` rows, shared among the values of `group` by their counts, but `least` of each or all it has.

    Of each value the rows with the smallest hashes of `key` are taken, so at most `size` rows and `least` + 1
    more per value. Again only about twice as many rows as asked for are sorted.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(group).count().collect()}
    total = sum(counts.values())
    shares = [(value, n, max(least, -(-size * n // total))) for value, n in counts.items()]
    bounds = [(value, most, 2 * most * _RANGE // n if n > 4 * most else _RANGE) for value, n, most in shares]
    schema = f"_group {rows.schema[group].dataType.simpleString()}, _most long, _bound long"
    draw = F.pmod(F.xxhash64(key), F.lit(_RANGE))
    near = rows.join(F.broadcast(rows.sparkSession.createDataFrame(bounds, schema)), F.col(group) == F.col("_group"))
    rank = F.row_number().over(Window.partitionBy(group).orderBy(draw, key))
    taken = near.where(draw < F.col("_bound")).withColumn("_rank", rank).where("_rank <= _most")
    return taken.orderBy(draw, key).select(*rows.columns)
