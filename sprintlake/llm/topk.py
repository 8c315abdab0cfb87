"""Exact top-k search by inner product, reading sorted lists without random access.

Every dimension of a block of candidates is one list, sorted by value, and read from the end that suits the sign
of the query's component. A query reads the lists that weigh most for it first. What has been read gives each
candidate a known part of its score, and what has not bounds the rest: by the ends of the unread lists, and by
the lengths that the query and the candidate have left in them. A candidate that can no longer reach the
k best lower bounds is dropped, and once few are open their scores are resolved from the remaining lists.

Queries and candidates meet block by block in separate tasks, and each task hands on k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.operators.groups import whole_groups

TOP = 20
SCALE = 64
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
# Share of the lists that are read before the first look at the bounds, lists read between later looks, and
# queries whose first part is read together.
FIRST_SHARE, STEP, BATCH = 0.625, 8, 64


class SortedLists:
    """The values of a block of candidates, one sorted list per dimension."""

    def __init__(self, candidates: np.ndarray, kind: type):
        self.values = candidates.astype(kind)
        self.squares = candidates.astype(np.float64) ** 2
        self.lengths = self.squares.sum(axis=1)
        # Only the ends bound what is unread.
        self.ends = np.sort(candidates, axis=0)[[0, -1]].astype(np.float64)

    def best(self, queries: np.ndarray, k: int, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """For each query its k best rows, ties to the lower one, their scores, and how many were still open at last.

        `own` marks for each query the rows that are left out.
        """
        weights = np.sort(queries[:, None].astype(np.float64) * self.ends, axis=1)
        order = np.argsort(weights[:, 0] - weights[:, 1], axis=1, kind="stable")
        first = max(1, int(FIRST_SHARE * queries.shape[1]))
        read = np.zeros(queries.shape)
        np.put_along_axis(read, order[:, :first], 1, axis=1)
        known = np.where(read == 1, queries, 0).astype(self.values.dtype) @ self.values.T
        lengths = self.lengths - read @ self.squares.T
        for i, query in enumerate(queries):
            rows = np.flatnonzero(~own[i])
            yield self._resolve(query, order[i], weights[i][:, order[i]], first, k, rows, known[i][rows], lengths[i][rows])

    def _resolve(self, query: np.ndarray, order: np.ndarray, weights: np.ndarray, read: int, k: int, rows: np.ndarray,
                 known: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        slack = 1e-6 * float(np.sqrt(self.lengths.max() * (query.astype(np.float64) ** 2).sum())) + 1
        open_rows = len(rows)
        while read < len(order):
            rest = order[read:]
            if len(rows) > k:
                # What is unread adds no more than the lists' ends and the lengths left allow; lengths are rounded.
                reach = np.sqrt(np.maximum(lengths, 0) * (query[rest].astype(np.float64) ** 2).sum()) + slack
                least, most = weights[:, read:].sum(axis=1)
                assured = np.partition(known - np.minimum(reach, -least), len(rows) - k)[len(rows) - k]
                possible = np.flatnonzero(known + np.minimum(reach, most) >= assured)
                rows, known, lengths = rows[possible], known[possible], lengths[possible]
                open_rows = len(rows)
            lists = rest[:STEP]
            known = known + self.values[np.ix_(rows, lists)] @ query[lists].astype(self.values.dtype)
            lengths = lengths - self.squares[np.ix_(rows, lists)].sum(axis=1)
            read += len(lists)
        top = np.argsort(-known, kind="stable")[:k]
        return rows[top], known[top].astype(np.int64), open_rows


def exact_kind(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Floating point, which is faster, as long as it holds every score exactly."""
    peak = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    return np.float32 if peak < 1 << 24 else np.float64 if peak < 1 << 53 else np.int64


def _vectors(column: pa.ListArray, width: int) -> np.ndarray:
    """Integer rows of a list column, shorter ones filled up with zeros."""
    ends = column.offsets.to_numpy()
    values = np.floor(SCALE * column.flatten().to_numpy().astype(np.float64)).astype(np.int64)
    sizes = np.diff(ends)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _search_cells(k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, starts in whole_groups(batches, "cell"):
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            cell = rows.slice(start, end - start).sort_by("id").combine_chunks()
            embedding = cell.column("embedding").combine_chunks()
            width = int(np.diff(embedding.offsets.to_numpy()).max())
            vectors, ids = _vectors(embedding, width), cell.column("id").to_numpy()
            asks = cell.column("asks").to_numpy()
            if not asks.any() or asks.all():
                continue
            questions, asked = vectors[asks], ids[asks]
            candidates, offered = vectors[~asks], ids[~asks]
            kind = exact_kind(questions, candidates)
            lists, found = SortedLists(candidates, kind), []
            for at in range(0, len(asked), BATCH):
                some = asked[at : at + BATCH]
                best = lists.best(questions[at : at + BATCH].astype(kind), k, some[:, None] == offered)
                found += [(own, columns, scores) for own, (columns, scores, _) in zip(some, best, strict=True) if len(columns)]
            if found:
                own, columns, scores = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, [len(c) for c in columns])), pa.array(offered[np.concatenate(columns)]),
                     pa.array(np.concatenate(scores))],
                    names=["query_id", "vec_id", "score"],
                )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the k candidates with the largest inner products.

    Both sides have vec_id and embedding, whose components x count as floor(64 x). Ties go to the smaller
    vec_id; fewer than k candidates are all returned. Candidates with the query's own vec_id are left out.
    A query id that is repeated is asked once, with its least embedding; repeated candidates each take a rank.
    Rows with a null vec_id or a null, empty or non-finite embedding take no part. Components that a
    shorter vector lacks count as 0.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    valid = F.col("vec_id").isNotNull() & F.coalesce((F.size("embedding") > 0) & finite, F.lit(False))

    def rows(side: DataFrame) -> DataFrame:
        return side.where(valid).select(F.col("vec_id").cast("long").alias("id"), "embedding")

    asked, offered = rows(queries).groupBy("id").agg(F.min("embedding").alias("embedding")), rows(candidates)
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    candidate_blocks = max(1, -(-offered.count() // CANDIDATE_BLOCK))

    def dealt(side: DataFrame, asks: bool) -> DataFrame:
        own, others = (query_blocks, candidate_blocks) if asks else (candidate_blocks, query_blocks)
        block = F.pmod(F.xxhash64("id"), F.lit(own))
        met = side.withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        cell = block * candidate_blocks + F.col("met") if asks else F.col("met") * candidate_blocks + block
        return met.select(cell.cast("long").alias("cell"), "id", "embedding", F.lit(asks).alias("asks"))

    cells = dealt(asked, True).union(dealt(offered, False)).repartition("cell").sortWithinPartitions("cell")
    found = cells.mapInArrow(partial(_search_cells, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest rows for every twentieth embedding."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_inner_products(rows.where("vec_id % 20 = 0"), rows)
