"""Header cleaning and text normalisation helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Header characters turned into '_' and characters deleted when cleaning a
# sheet header into a column name.
HEADER_TO_UNDERSCORE = (" ", ".", "=")
HEADER_DELETED = ("(", ")", "`", ",", ";", "{", "}", "\n", "\t")


class HeaderCollisionError(ValueError):
    """Two raw headers clean to the same column name."""


def clean_header(name: str) -> str:
    """Make a raw header a safe column name. Case and repeated underscores stay."""
    out = []
    for ch in name:
        if ch in HEADER_TO_UNDERSCORE:
            out.append("_")
        elif ch in HEADER_DELETED:
            continue
        else:
            out.append(ch)
    return "".join(out)


def cleaned_names(names: list[str]) -> list[str]:
    """Clean every header; raise when two of them collide."""
    cleaned = [clean_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, cleaned):
        if new in seen:
            raise HeaderCollisionError(f"headers {seen[new]!r} and {raw!r} both clean to {new!r}")
        seen[new] = raw
    return cleaned


def clean_headers(df: DataFrame) -> DataFrame:
    """Rename every column of a sheet export to its cleaned header (metadata only, no data moves)."""
    return df.toDF(*cleaned_names(df.columns))


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition, vectorised over an Arrow batch (Spark has no built-in for it)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalized_title(c) -> Column:
    """NFC, lower case, runs of white space (newlines included) to one blank, trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.lower(nfc(c)), r"\s+", " "))
