"""Clusters of near-duplicate titles. Titles are made up for the tests."""

import random

from sprintlake.operators.components import connected_components
from sprintlake.operators.groups import similar_small_sets
from sprintlake.plans.analytics import near_duplicate_titles


def clusters(spark, titles):
    rows = [(f"K-{i:05}", t) for i, t in enumerate(titles)]
    found = {}
    for r in near_duplicate_titles(spark.createDataFrame(rows, "TCK_ID string, TCK_NM string")).collect():
        found.setdefault(r["cluster"], {})[r["title"]] = r["tickets"]
    return found


def test_similar_titles_share_a_cluster(spark):
    assert clusters(spark, [
        "Migrate the user avatar on first run", "migrate  the USER avatar on first run", "Expose login form",
        "Migrate the user avatar on first run again", "Expose login form \U0001F680", "Something entirely different",
        "Migrate the old user avatar on first run again", "Undefined", "!!!", "Fix rate limiter for large accounts",
    ]) == {"K-00000": {
        "migrate the user avatar on first run": 2, "migrate the user avatar on first run again": 1,
        "migrate the old user avatar on first run again": 1,
    }, "K-00002": {"expose login form": 1, "expose login form \U0001F680": 1}}


def test_a_large_family_gives_one_row_per_title(spark):
    family = [f"Roll out the new invoice export for every customer of region {i}" for i in range(1500)]
    found = clusters(spark, family)
    assert len(found) == 1 and len(found["K-00000"]) == 1500


def test_clusters_equal_those_of_all_pairs(spark):
    draw = random.Random(8)
    titles = sorted({" ".join(draw.sample("abcdefghijklm", draw.randint(5, 9))) for _ in range(400)})
    sets = [set(t.split()) for t in titles]
    cluster = list(range(len(titles)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 10 * len(a & sets[j]) >= 8 * len(a | sets[j]) and cluster[i] != cluster[j]:
                old, new = max(cluster[i], cluster[j]), min(cluster[i], cluster[j])
                cluster = [new if c == old else c for c in cluster]
    expected = {}
    for i, c in enumerate(cluster):
        expected.setdefault(f"K-{c:05}", {})[titles[i]] = 1
    assert clusters(spark, titles) == {k: v for k, v in expected.items() if len(v) > 1}


def test_clusters_of_titles_of_any_length_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    sets = []
    for size in range(1, 22):
        for _ in range(4):
            base = draw.sample(words, size)
            sets += [set(base), set(base[1:]) or {"x"}, set(base[2:]) | {"y"}, set(base) | {"z", "y"}, set(base[3:]) | {"z"}]
    titles = sorted({" ".join(sorted(s)) for s in sets})
    sets = [set(t.split()) for t in titles]
    links = [(i, j) for i, a in enumerate(sets) for j in range(i) if 10 * len(a & sets[j]) >= 8 * len(a | sets[j])]
    cluster = list(range(len(titles)))
    for i, j in links:
        old, new = max(cluster[i], cluster[j]), min(cluster[i], cluster[j])
        cluster = [new if c == old else c for c in cluster]
    expected = {}
    for i, c in enumerate(cluster):
        expected.setdefault(f"K-{c:05}", {})[titles[i]] = 1
    assert clusters(spark, titles) == {k: v for k, v in expected.items() if len(v) > 1}


def test_small_sets_give_a_link_for_each_member_not_for_each_pair(spark):
    """A family whose titles differ in one word, too short for that to make them similar, and one where it does."""
    rows = [(i, [1, 2, 3, 4, 1000 + i]) for i in range(500)] + [(1000 + i, [*range(1, 10), 1000 + i]) for i in range(500)]
    sets = spark.createDataFrame(rows, "id long, items array<long>").selectExpr("id", "transform(items, i -> xxhash64(i)) AS items")
    links = similar_small_sets(sets, 80).collect()
    assert sorted(map(tuple, links)) == [(1000, 1000 + i) for i in range(1, 500)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(20, 60)]}}
