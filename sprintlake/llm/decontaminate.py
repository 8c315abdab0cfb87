"""Benchmark decontamination: find test items inside documents of any length.

A short item makes up a vanishing part of a long document, so their similarity says nothing; what counts
is how much of the item the document contains. Items are partitioned by size, and in each partition they are
known by MinHash sketches of their own five-word shingles. A document is probed for the sketched shingles: the
share it holds estimates the containment, and how far the estimate may fall short depends on the partition. The
smallest items keep all their shingles. Whatever the sketches let through is verified by the containment of
the whole item.

A large benchmark is shipped to the tasks in parts of a bounded size, by ascending item size. Each part is one
scan whose result is written before the next begins, so neither the driver nor a task holds more than a part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.shingles import SHINGLE_WORDS, mix, shingle_hashes, text_buffers, word_hashes

CONTAINMENT = 0.75
SKETCH = 32
PART_BYTES = 16 << 20
LEAKS_TYPE = "array<struct<item_id:long,containment:double>>"

_FLAG_BITS = 20
_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))


class SizePartition:
    """Test items of similar size, given by their distinct runs of `words` words."""

    def __init__(self, ids: list, sets: list[np.ndarray], words: int, containment: float):
        self.ids, self.sets, self.words, self.containment = ids, sets, words, containment
        sketches = [self._sketch(s) for s in sets]
        self.sketch_sizes = np.array([len(s) for s in sketches])
        whole = all(len(sketch) == len(s) for sketch, s in zip(sketches, sets, strict=True))
        # An estimate may lie five standard deviations below the containment asked for.
        spread = 0 if whole else 5 * np.sqrt(containment * (1 - containment) / self.sketch_sizes.min())
        self.least = max(containment - spread, 1e-9)
        marks = np.concatenate(sketches)
        order = np.argsort(marks)
        self.marks, self.owners = marks[order], np.repeat(np.arange(len(sketches)), self.sketch_sizes)[order]

    @staticmethod
    def _sketch(shingles: np.ndarray) -> np.ndarray:
        """All shingles of a small item, or those that are smallest under one of SKETCH hash functions."""
        if len(shingles) <= SKETCH:
            return shingles
        seeds = mix(np.arange(1, SKETCH + 1, dtype=np.uint64))
        return np.unique(shingles[mix(shingles[None, :] ^ seeds[:, None]).argmin(axis=1)])

    def contained(self, own: np.ndarray) -> list[dict]:
        """The items found among a text's distinct shingles."""
        counts = np.bincount(self.owners[np.isin(self.marks, own)], minlength=len(self.ids))
        likely = np.flatnonzero((counts > 0) & (counts >= self.least * self.sketch_sizes))
        shares = ((self.ids[i], float(np.isin(self.sets[i], own).mean())) for i in likely)
        return [{"item_id": item, "containment": share} for item, share in shares if share >= self.containment]


def size_partitions(items: pa.Table, words: int = SHINGLE_WORDS, containment: float = CONTAINMENT,
                    short_items: bool = False) -> list[SizePartition]:
    """Partition items by their number of shingles: up to SKETCH, then up to twice as many, and so on.

    Items of fewer than `words` words, if wanted, form partitions by their number of words.
    """
    groups: dict[tuple[int, int], tuple[list, list]] = {}
    for item_id, text in zip(items.column("item_id").to_pylist(), items.column("text").to_pylist(), strict=True):
        hashes, _ = word_hashes(*text_buffers(pa.array([text], pa.string())))
        run = min(words, len(hashes))
        if run == words or (run and short_items):
            shingles = np.unique(shingle_hashes(hashes, run))
            ids, sets = groups.setdefault((run, ((len(shingles) - 1) // SKETCH).bit_length()), ([], []))
            ids.append(item_id)
            sets.append(shingles)
    return [SizePartition(*group, run, containment if run == words else 1.0) for (run, _), group in sorted(groups.items())]


def _finder(partitions: list[SizePartition]) -> Callable[[pa.Array], pa.Array]:
    by_run: dict[int, list[SizePartition]] = {}
    for p in partitions:
        by_run.setdefault(p.words, []).append(p)
    low_bits = np.uint64((1 << _FLAG_BITS) - 1)
    marks = {run: np.unique(np.concatenate([p.marks for p in group])) for run, group in by_run.items()}
    flags = {run: np.zeros(1 << _FLAG_BITS, dtype=bool) for run in by_run}
    for run, known in marks.items():
        flags[run][known & low_bits] = True

    def find(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        words, starts = word_hashes(*text_buffers(texts))
        for run, group in by_run.items():
            if len(words) < run:
                continue
            shingles = shingle_hashes(words, run)
            hits = np.flatnonzero(flags[run][shingles & low_bits])
            hits = hits[np.isin(shingles[hits], marks[run])]
            rows = np.searchsorted(starts, hits, side="right") - 1
            for row in np.unique(rows[hits + run <= starts[rows + 1]]):
                own = np.unique(shingles[starts[row] : starts[row + 1] - run + 1])
                for partition in group:
                    found[row] += partition.contained(own)
        return pa.array(found, _FOUND)

    return find


def _parts(benchmark: DataFrame) -> list[DataFrame]:
    """The items in parts of about PART_BYTES, by ascending size; a size with more text than that is dealt by hash."""
    rows = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.length(F.bin(F.octet_length("text").cast("long")))
    totals = rows.groupBy(size.alias("size")).agg(F.sum(F.octet_length("text")).alias("bytes")).orderBy("size").collect()
    parts, sizes, held = [], [], 0
    for total in totals:
        if sizes and held + total["bytes"] > PART_BYTES:
            parts.append(rows.where(size.isin(sizes)))
            sizes, held = [], 0
        if total["bytes"] > PART_BYTES:
            count = total["bytes"] // PART_BYTES + 1
            deal = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
            parts += [rows.where((size == total["size"]) & (deal == i)) for i in range(count)]
        else:
            sizes.append(total["size"])
            held += total["bytes"]
    return parts + ([rows.where(size.isin(sizes))] if sizes else [])


def _leaks(text: Column | str, part: DataFrame, containment: float, words: int, short_items: bool) -> Column:
    partitions = size_partitions(part.toArrow(), words, containment, short_items)
    return F.arrow_udf(_finder(partitions), LEAKS_TYPE).asNondeterministic()(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT, words: int = SHINGLE_WORDS,
               short_items: bool = False) -> DataFrame:
    """The rows of `docs` that contain test items, once per item, with item_id and containment instead of the text.

    `benchmark` has item_id and text. An item is found if at least the share `containment` of its
    distinct `words`-word shingles occurs in the text; case and white space don't matter. Any text may hold
    items with fewer words by chance, so they are only looked for with `short_items`, as exact sequences of
    words. Null and empty texts contain none. Repeated items are found each; columns of `docs` named like the
    new ones are replaced.
    """
    parts = _parts(benchmark)
    kept = [c for c in docs.columns if c.lower() not in ("text", "item_id", "containment")]
    found = docs.select(*kept, F.lit(None).cast(LEAKS_TYPE).alias("_leaks")).limit(0).select(*kept, F.inline("_leaks"))
    for part in parts:
        leaks = docs.select(*kept, _leaks("text", part, containment, words, short_items).alias("_leaks"))
        leaks = leaks.select(*kept, F.inline("_leaks"))
        if len(parts) == 1:
            return leaks
        found = found.union(leaks.checkpoint())
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT, words: int = SHINGLE_WORDS,
               short_items: bool = False) -> DataFrame:
    """The rows of `docs` that contain no test item, found as in `find_leaks`; null and empty texts stay."""
    parts = _parts(benchmark)
    for part in parts:
        docs = docs.where(F.size(_leaks("text", part, containment, words, short_items)) == 0)
        if len(parts) > 1:
            docs = docs.checkpoint()
    return docs


def find_document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, item_id, containment) for every test item that a document contains."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), short_items=True).distinct()
