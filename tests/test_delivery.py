import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprintlake.jobs import delivery
from sprintlake.operators.joins import overlapping_days
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tickets_over_weeks_are_close(spark, folder):
    path = data_dir(folder)
    exact = {r[:2]: r[2:] for r in duck_for(path).execute(delivery.TICKETS_OVER_ANY_WEEKS_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in delivery.tickets_over_any_weeks(spark, path).collect()}
    assert found.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(found[key], counts, strict=True):
            assert abs(estimate - count) <= (2 if count < 40 else 0.05 * count), (key, estimate, count)


def test_overlapping_days(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    spans = [("a", 0, 200), ("a", 100, None), ("a", 5, 4), ("b", -40_000, 3), ("c", 1, 9), (None, 0, 9)]
    days = [("a", 0), ("a", 63), ("a", 150), ("a", 201), ("b", 3), ("b", 4), (None, 1)]
    left = spark.createDataFrame([(k, day(a), day(b) if b is not None else None) for k, a, b in spans], "k string, lo date, hi date")
    right = spark.createDataFrame([(k, day(n)) for k, n in days], "k string, day date")
    found = overlapping_days(left, right, "k", "lo", "hi", "day").select("k", "lo", "day").collect()
    assert sorted(map(tuple, found)) == sorted(
        (k, day(a), day(n)) for k, a, b in spans for key, n in days
        if k is not None and k == key and a <= n and (b is None or n <= b)
    )
    assert overlapping_days(left, right.where(F.lit(False)), "k", "lo", "hi", "day").isEmpty()
