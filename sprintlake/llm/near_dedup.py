"""Near-duplicate documents by HyperMinHash signatures and an exact check on whole shingle sets.

Each document's distinct five-word shingles are hashed into buckets. A bucket keeps of its smallest
hash only the number of leading zeros and the bits behind them, which makes a register of 16 bits. Four
registers make a band; documents that agree in any band are compared by all their registers, with the
share of accidental agreements taken out. What passes forms loose families, and within a family links
are settled on the full shingle sets. With 32 bands, a pair at a similarity of 0.75 goes unseen with a
probability of five in a million.

Copies with equal shingle sets are folded into one document before any of this. Only links that join
components leave a task, so a group of n copies yields about n links, and groups beyond the size of a
block are compared block against block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.shingles import SHINGLE_WORDS, mix, row_shingles
from sprintlake.operators.components import connected_components
from sprintlake.operators.groups import in_block_pairs, shared_buckets, similar_sets, spanning_links, whole_groups
from sprintlake.sources.tables import materialize

SIMILARITY_PERCENT = 75
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
BLOCK_DOCS = 4096
BLOCK_SHINGLES = 2_000_000

_VALUE_BITS = 64 - REGISTERS.bit_length() + 1
_BUCKET_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(_VALUE_BITS)
_PROBES = np.argsort(
    mix(np.arange(1, REGISTERS * REGISTERS + 1, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1
)
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty, ascending array of distinct hashes.

    A bucket without a hash takes the register of another one, chosen by a fixed order of its own.
    """
    first = np.searchsorted(shingles, _BUCKET_STARTS)
    filled = np.diff(first, append=len(shingles)) > 0
    least = shingles[first[filled]] & np.uint64((1 << _VALUE_BITS) - 1)
    length = np.minimum(np.frexp(least.astype(np.float64))[1], _VALUE_BITS)
    zeros = (_VALUE_BITS - length).astype(np.uint64)
    mantissa = ((least << zeros) >> np.uint64(_VALUE_BITS - 1 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    out = np.zeros(REGISTERS, dtype=np.uint16)
    out[filled] = (zeros << np.uint64(MANTISSA_BITS)) | mantissa
    if not filled.all():
        empty = np.flatnonzero(~filled)
        out[empty] = out[_PROBES[empty, filled[_PROBES[empty]].argmax(axis=1)]]
    return out


def estimated_similarity(equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers, less those expected to be equal by accident.

    Two independent smallest hashes share a cell of width w with a chance of w times both densities;
    summed over the cells of one bucket this is 0.72 ab / (a + b)^2 / 2^bits for sets of a and b hashes.
    """
    a, b = size_a.astype(np.float64), size_b.astype(np.float64)
    by_accident = 0.7213 * a * b / (a + b) ** 2 / 2**MANTISSA_BITS
    return (equal / REGISTERS - by_accident) / (1 - by_accident)


def _signatures(words: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, others, bands = [], [], [], np.zeros((batch.num_rows, BANDS), dtype=np.int64)
        for i, shingles in enumerate(row_shingles(batch.column(1), words)):
            sizes.append(len(shingles))
            sums.append(shingles.sum(dtype=np.uint64))
            others.append(mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64))
            if len(shingles):
                bands[i] = registers(shingles).view(np.int64)
        ends = np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()),
             pa.array(np.array(sums, dtype=np.uint64).view(np.int64)),
             pa.array(np.array(others, dtype=np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))],
            names=["doc_id", "size", "sum", "other", "bands"],
        )


def _similar_in_bands(percent: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of one cell whose registers and sizes allow the similarity asked for.

    The bound lies five standard deviations below it, so that the estimate drops no true link.
    """
    asked = percent / 100

    def alike(a: slice | int | np.ndarray, b: np.ndarray) -> np.ndarray:
        equal = np.count_nonzero(marks[a] == marks[b], axis=1)
        low, high = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        slack = 5 * np.sqrt(asked * (1 - asked) * (1 / REGISTERS + 1 / high))
        return (100 * low >= percent * high) & (estimated_similarity(equal, low, high) >= asked - slack)

    for rows, starts in whole_groups(batches, "cell"):
        ids = rows.column("id").to_numpy()
        sizes = rows.column("size").to_numpy()
        bands = rows.column("bands").combine_chunks()
        marks = bands.flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS)
        counts = np.diff(starts)
        pairs = starts[:-1][counts == 2]
        pairs = pairs[alike(pairs, pairs + 1)]
        left, right = [ids[pairs]], [ids[pairs + 1]]
        for start, count in zip(starts[:-1][counts > 2], counts[counts > 2], strict=True):
            for at, others in spanning_links(int(count), lambda i, rest, s=start: alike(np.array([s + i]), s + rest)):
                left.append(np.full(len(others), ids[start + at]))
                right.append(ids[start + others])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], schema=_LINKS
        )


def _shingle_sets(words: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            sets = list(row_shingles(part.column("text"), words))
            filled = [i for i, s in enumerate(sets) if len(s)]
            if not filled:
                continue
            part, sets = part.take(pa.array(filled)), [sets[i] for i in filled]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("group"), part.column("blocks"),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                names=["id", "group", "blocks", "items"],
            )


def _loose_links(folded: DataFrame, percent: int) -> DataFrame:
    """Links between documents that agree in a band and look similar by their registers."""
    marks = folded.select("id", F.posexplode("bands").alias("band", "mark"))
    members = shared_buckets(marks, "band", "mark").join(folded, "id")
    cells = in_block_pairs(members, "group", "id", F.ceil(F.col("members") / BLOCK_DOCS))
    return cells.select("cell", "id", "size", "bands").mapInArrow(
        partial(_similar_in_bands, percent), "a long, b long"
    )


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs`.

    Documents are linked if their distinct `words`-word shingles have a Jaccard similarity of at least
    `percent` / 100; a document with fewer words has its whole sequence as one shingle. component_id is
    the smallest doc_id that links lead to, and only that document is `kept`. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows that repeat a doc_id count as one document
    with all their links. Rows without a doc_id are kept, without a component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = materialize(
        texts.mapInArrow(
            partial(_signatures, words), "doc_id long, size long, sum long, other long, bands array<long>"
        ),
        "signatures",
    )
    copies = (
        signed.where("size > 0 AND doc_id IS NOT NULL").groupBy("sum", "other").agg(F.min("doc_id").alias("first"))
    )
    folded = materialize(
        signed.where("size > 0")
        .join(copies, (signed["doc_id"] == copies["first"]) & (signed["sum"] == copies["sum"])
              & (signed["other"] == copies["other"]), "left_semi")
        .select(F.col("doc_id").alias("id"), "size", "bands"),
        "signatures",
    )
    families = connected_components(_loose_links(folded, percent)).toDF("id", "family")
    members = families.join(folded.select("id", "size"), "id")
    sizes = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    listed = members.join(sizes, "family").select("id", "family", "blocks").distinct()
    compared = (
        texts.join(listed.hint("shuffle_hash"), texts["doc_id"] == listed["id"])
        .select("id", F.col("family").alias("group"), "blocks", "text")
        .mapInArrow(partial(_shingle_sets, words), "id long, group long, blocks long, items array<long>")
    )
    components = connected_components(similar_sets(compared, percent)).toDF("first", "component")
    placed = copies.join(components, "first", "left").select(
        "sum", "other", F.coalesce("component", "first").alias("component")
    )
    found = signed.join(placed, ["sum", "other"], "left").withColumn(
        "component_id", F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id"))
    )
    return found.select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The rows of `docs` without those that a document with a smaller doc_id stands for."""
    dropped = near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
