"""Carry a caller's columns through an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def pack(df: DataFrame, **used: Column | str) -> DataFrame:
    """The named columns an operator works on, and all others of `df` in one struct.

    `text` is left out of the struct when it is among the named ones, since it is the large column.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c != "text" or "text" not in used]
    columns = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in used.items()]
    return df.select(*columns, F.struct(*rest).alias(_ROW))


def unpack(df: DataFrame, **changed: Column) -> DataFrame:
    """The columns that `pack` put away, with `changed` ones replaced or added."""
    names = df.schema[_ROW].dataType.names
    kept = [F.col(_ROW)[c].alias(c) for c in names if c not in changed]
    return df.select(*kept, *(c.alias(name) for name, c in changed.items()))
