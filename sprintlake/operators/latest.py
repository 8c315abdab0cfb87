"""Pick one row per key by an ordering, as an aggregate rather than a window.

`max(struct(order..., rest...))` aggregates on the map side first: each task reduces its own rows of a key before the shuffle, so a
key that holds a third of all rows costs one partial row per task instead of
one giant window partition in a single task. Putting the other kept columns after
the ordering makes the result deterministic; columns that nobody keeps are neither
read nor shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg, keep: Sequence[str] | None) -> DataFrame:
    keys = list(keys)
    order = list(order)
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in keys]
    tail = [c for c in df.columns if c in keep and c not in keys and c not in order]
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"t{i}") for i, c in enumerate(tail)]
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_pick"))
    name_of = {c: f"o{i}" for i, c in enumerate(order)}
    name_of.update({c: f"t{i}" for i, c in enumerate(tail)})
    return picked.select(*keys, *[F.col("_pick")[name_of[c]].alias(c) for c in keep])


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """One row per `keys`: the one with the greatest `order` tuple, then greatest other kept columns.

    Order columns compare with NULL lowest, as in an ascending sort with NULLs first.
    """
    return _pick(df, keys, order, F.max, keep)


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """One row per `keys`: the one with the least `order` tuple, then least other kept columns."""
    return _pick(df, keys, order, F.min, keep)
