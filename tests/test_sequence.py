"""Neighbours within an ordered key, split by buckets, against a plain sort."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sprintlake.operators.sequence import ordered_neighbors


def test_neighbors_match_sorted_order(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):  # one hot key over many days
        rows.append(("hot", dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 20)), f"s{rnd.randint(0, 3)}", i))
    for k in range(30):  # many small keys, some with equal times
        for j in range(rnd.randint(1, 6)):
            rows.append((f"k{k}", dt.datetime(2025, 2, 1) + dt.timedelta(hours=rnd.randint(0, 72)), None if j % 3 == 0 else "x", j))
    rows.append(("solo", dt.datetime(2025, 3, 1), "y", 0))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, s string, n int")
    got = ordered_neighbors(df, "k", ["t", "s", "n"], F.to_date("t"), ["n", "s"]).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    want = {}
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2] is not None, r[2] or "", r[3]))
        for i, r in enumerate(rs):
            prev = rs[i - 1] if i else None
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            want[(k, r[3], r[1])] = (i + 1, prev and prev[3], nxt and nxt[3], prev and prev[2], nxt and nxt[2])
    assert len(got) == len(rows)
    for r in got:
        assert (r["_seq"], r["prev_n"], r["next_n"], r["prev_s"], r["next_s"]) == want[(r["k"], r["n"], r["t"])]
