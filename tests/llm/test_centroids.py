import hashlib
import random

import pytest

from sprintlake.llm.centroids import cluster_vectors
from tests.conftest import data_dir

TYPE = "vec_id long, embedding array<float>, cluster string, near int"


def expected(rows, clusters, rounds):
    """The same clustering by plain loops: ({row: (cluster, distance)}, centroids)."""
    vectors = [(i, [int(x * 256 // 1) for x in v]) for i, v in rows]
    order = sorted(vectors, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = {}
        for _, v in vectors:
            own.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(own[n]) for x in zip(*own[n], strict=True)] if n in own else c
                     for n, c in enumerate(centroids)]
    return sorted((i, *reversed(nearest(v))) for i, v in vectors), centroids


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], TYPE)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    # Eighths, which floats hold exactly, with many ties and repeated vectors.
    return [(i, [draw.randrange(-8, 9) / 8 for _ in range(4)]) for i in range(150)] + [(7, [0.5, 0.5, 0.5, 0.5])] * 3


def test_against_plain_loops(spark, rows):
    bad = [(900, None), (901, []), (902, [1.0] * 3), (903, [float("nan")] + [0.0] * 3),
           (904, [float("-inf")] + [0.0] * 3), (905, [None, 0.0, 0.0, 0.0])]
    found = cluster_vectors(table(spark, rows + bad), clusters=9, dimensions=4, rounds=3)
    assigned, centroids = expected(rows, 9, 3)
    assert found.centroids == centroids
    assert sorted(map(tuple, found.vectors.select("vec_id", "cluster", "distance").collect())) == assigned
    assert sum(found.inertia.values()) == sum(distance for _, _, distance in assigned)


def test_fewer_vectors_than_clusters_and_none(spark, rows):
    few = cluster_vectors(table(spark, rows[:3]), clusters=9, dimensions=4)
    assert len(few.centroids) == 3 and sum(few.inertia.values()) == 0
    none = cluster_vectors(table(spark, []), dimensions=4)
    assert none.vectors.count() == 0 and none.centroids == []


def test_embeddings_table(spark):
    from sprintlake.llm.centroids import cluster_embeddings

    path = data_dir("sf0.001")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    assigned, centroids = expected(rows, 40, 5)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    own = {n: sum(d for _, c, d in assigned if c == n) for n in range(len(centroids))}
    result = cluster_embeddings(spark, path)
    assert dict(result.dtypes) == {"vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint",
                                   "inertia": "bigint", "centroid_sha256": "string"}
    assert sorted(map(tuple, result.collect())) == [(i, n, d, own[n], sum(own.values()), digest[n]) for i, n, d in assigned]
