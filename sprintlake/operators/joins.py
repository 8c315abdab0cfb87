"""Interval joins without nested loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_days(df: DataFrame, lo: str, hi: str, name: str) -> DataFrame:
    """One row per day of the closed interval [lo, hi]; rows with a NULL or reversed bound give none.

    Each row generates its own days, so a day-in-interval join becomes a
    generator (no nested-loop join, no shuffle).
    """
    valid = df.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    return valid.withColumn(name, F.explode(F.sequence(F.col(lo), F.col(hi))))


def overlapping_days(spans: DataFrame, days: DataFrame, key: str, lo: str, hi: str, day: str,
                     bin_days: int = 64) -> DataFrame:
    """Rows of `spans` with each `day` of `days` that has the same `key` and lies in the closed span [lo, hi].

    A NULL `hi` leaves a span open. Both sides meet in bins of `bin_days` days, so keys with many long spans and
    many days need no nested loop, and a span is copied once per bin instead of once per day.
    """
    known = days.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    first, last = known.select("first").scalar(), known.select("last").scalar()
    start, end = F.greatest(F.col(lo), first), F.least(F.coalesce(F.col(hi), last), last)

    def number(date):
        return F.floor(F.unix_date(date) / bin_days)

    binned = spans.withColumns({"_from": start, "_to": end}).where("_from <= _to").withColumn(
        "_bin", F.explode(F.sequence(number(F.col("_from")), number(F.col("_to"))))
    )
    met = binned.join(days.select(key, day, number(F.col(day)).alias("_bin")), [key, "_bin"])
    return met.where(F.col(day).between(F.col("_from"), F.col("_to"))).drop("_bin", "_from", "_to")
