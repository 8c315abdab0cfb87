import random

import numpy as np
import pytest

from sprintlake.llm import topk
from sprintlake.llm.topk import SortedLists, exact_kind, search_embeddings, top_inner_products
from tests.conftest import data_dir

TYPE = "vec_id long, embedding array<float>, label int, cell int"


def expected(queries, rows, k):
    out = []
    vectors = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in rows}
    for q in sorted({i for i, _ in queries}):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


def run(queries, rows, k=20):
    return sorted(map(tuple, top_inner_products(queries, rows, k).collect()))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    some = [(i, [draw.gauss(0, 0.2) for _ in range(12)]) for i in range(150)]
    same = [(i, [0.25] * 12) for i in range(150, 190)]
    return some + same + [(200, [0.5, -1.0]), (201, [1000.0] * 12)]


def test_against_all_scores(spark, rows, monkeypatch):
    bad = [(300, None), (301, []), (302, [float("nan")]), (303, [float("inf"), 1.0]), (304, [None, 1.0]), (None, [1.0])]
    table = spark.createDataFrame([(i, v, 1, 1) for i, v in rows + bad], TYPE)
    asked = [r for r in rows if r[0] % 20 == 0]
    queries = table.where("vec_id % 20 = 0 OR vec_id > 300")
    assert run(queries, table) == expected(asked, rows, 20)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 4)
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 31)
    assert run(queries, table) == expected(asked, rows, 20)


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(1, [1.0], 1, 1), (2, [2.0], 1, 1)], TYPE)
    assert run(table, table) == [(1, 1, 2, 64 * 128), (2, 1, 1, 64 * 128)]
    assert run(table, table.where("vec_id = 1")) == [(2, 1, 1, 64 * 128)]
    assert run(table.limit(0), table) == run(table, table.limit(0)) == []


def test_repeated_rows(spark):
    rows = [(1, [1.0]), (1, [1.0]), (1, [2.0]), (2, [3.0]), (3, [1.0]), (3, [1.0]), (4, [0.5])]
    table = spark.createDataFrame([(i, v, 1, 1) for i, v in rows], TYPE)
    found = run(table.where("vec_id = 1"), table, 3)
    assert found == [(1, 1, 2, 64 * 192), (1, 2, 3, 64 * 64), (1, 3, 3, 64 * 64)]


@pytest.mark.parametrize("scale", [1, 1 << 12, 1 << 20])
def test_settled_early_or_late_the_scores_are_exact(scale):
    draw = np.random.default_rng(1)
    # A few dimensions weigh more than the others, as in most learned vectors.
    weights = np.r_[np.full(6, 40), np.full(26, 3)]
    candidates = draw.integers(-9, 10, (3000, 32)) * weights * scale
    queries = draw.integers(-9, 10, (40, 32)) * weights * scale
    kind = exact_kind(queries, candidates)
    lists, exact = SortedLists(candidates, kind), queries @ candidates.T
    found = lists.best(queries.astype(kind), 5, np.zeros((40, 3000), dtype=bool))
    for (rows, best, still_open), scores in zip(found, exact, strict=True):
        order = np.argsort(-scores, kind="stable")[:5]
        assert rows.tolist() == order.tolist() and best.tolist() == scores[order].tolist()
        assert still_open < 100  # nearly all candidates were dropped before the lists ended


def test_embeddings_table(spark):
    path = data_dir("sf0.001")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    found = search_embeddings(spark, path).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == expected([r for r in rows if r[0] % 20 == 0], rows, 20)
