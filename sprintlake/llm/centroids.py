"""Centroid clustering (k-means) in exact integers, as DataFrame expressions.

Components become integers, so distances, sums and means are exact and every run gives the same clusters.
An assignment compares a vector with all centroids, which are literals of the plan; an update is one
aggregate whose partial sums leave each task as one row per cluster. Only centroids reach the driver.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.sources.tables import materialize

CLUSTERS, DIMENSIONS, ROUNDS = 40, 64, 5
SCALE, SEED = 256, 2


@dataclass
class Clustering:
    """`vectors` (vec_id, cluster, distance), the final centroids, and per cluster the sum of its distances."""

    vectors: DataFrame
    centroids: list[list[int]]
    inertia: dict[int, int]


def integer_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): components x as floor(scale * x), of embeddings with `dimensions` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where((F.size("embedding") == dimensions) & finite).select("vec_id", whole.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> list[list[int]]:
    """The vectors whose `<seed>:<vec_id>` has the smallest SHA-256, in that order; all if there are fewer."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r[0] for r in vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()]


def nearest_centroid(vector: Column, centroids: list[list[int]]) -> Column:
    """(reach, cluster) of the centroid c nearest to the vector x, the lower number among equals.

    The reach is |c|^2 - 2xc, the squared distance without |x|^2, which all centroids share.
    """
    known = json.dumps([{"square": sum(x * x for x in c), "turned": [-2 * x for x in c]} for c in centroids])
    literals = F.from_json(F.lit(known), "array<struct<square:bigint,turned:array<bigint>>>")

    def reach(centroid: Column) -> Column:
        products = F.zip_with(vector, centroid["turned"], lambda a, b: a * b)
        return F.aggregate(products, centroid["square"], lambda total, product: total + product)

    return F.array_min(F.transform(
        literals, lambda centroid, i: F.struct(reach(centroid).alias("reach"), i.cast("int").alias("cluster"))
    ))


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Centroids after one round: the rounded-down mean of the vectors nearest to each; an empty one stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    own = vectors.select(nearest_centroid(F.col("vector"), centroids)["cluster"].alias("cluster"), "vector")
    moved = list(centroids)
    for cluster, count, *totals in own.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, dimensions: int = DIMENSIONS,
                    rounds: int = ROUNDS, scale: int = SCALE, seed: int = SEED) -> Clustering:
    """Cluster the column `embedding` of rows with a vec_id.

    Embeddings that are null, of another length, or hold a null or non-finite component take no part. Repeated
    rows count as often as they occur. With fewer vectors than `clusters` each starts a centroid; without any
    the result is empty. Distances or sums beyond a long stop the run with an overflow error.
    """
    vectors = materialize(integer_vectors(embeddings, dimensions, scale), "integer_vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        return Clustering(vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), [], {})
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    near = vectors.select("vec_id", square.alias("square"), nearest_centroid(F.col("vector"), centroids).alias("near"))
    distance = (F.col("square") + F.col("near.reach")).alias("distance")
    assigned = materialize(near.select("vec_id", "near.cluster", distance), "clusters")
    return Clustering(assigned, centroids, dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect()))


def cluster_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance, the inertia and a digest of the centroid."""
    found = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    rows = [(cluster, own, sum(found.inertia.values()), digests[cluster]) for cluster, own in found.inertia.items()]
    # One row per cluster.
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.vectors.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
