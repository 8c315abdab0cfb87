"""Find similar members of groups of any size, in tasks of bounded size.

Groups come from buckets, such as those of banded min-hashes. A group larger than a block is compared block
against block in separate tasks, and only links that join components leave a task. Small sets need no comparison:
they are similar when they are equal after dropping a few items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shared_buckets(marks: DataFrame, *bucket: str) -> DataFrame:
    """(id, group, members): the ids of every bucket that holds several, and how many.

    `marks` has id and the columns that name a bucket. Close copies agree in many buckets; of buckets with
    the same ids one is enough.
    """
    shared = (
        marks.groupBy(*bucket)
        .agg(F.count("*").alias("members"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("sum"))
        .where("members > 1")
    )
    names = [f"bucket.{c}" for c in bucket]
    distinct = (
        shared.groupBy("members", "least", "sum")
        .agg(F.min(F.struct(*bucket)).alias("bucket"))
        .select(*names, "members", F.xxhash64(*names).alias("group"))
    )
    return marks.join(distinct, list(bucket)).select("id", "group", "members")


def in_block_pairs(members: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal each group's members into `blocks` blocks, and each pair of blocks into one `cell`.

    Every two members of a group meet in at least one cell. A group of one block is one cell. Rows
    with the same cell come one after another within a partition.
    """
    own, other = F.col("__own"), F.col("__other")
    cells = (
        members.withColumn("__blocks", F.greatest(blocks.cast("int"), F.lit(1)))
        .withColumn("__own", F.expr(f"CAST(pmod(xxhash64(`{member}`), __blocks) AS INT)"))
        .withColumn("__other", F.explode(F.expr("sequence(0, __blocks - 1)")))
        .where((F.col("__blocks") == 1) | (own != other))
        .withColumn("cell", F.xxhash64(group, F.least(own, other), F.greatest(own, other)))
    )
    return cells.drop("__blocks", "__own", "__other").repartition("cell").sortWithinPartitions("cell")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by `key` so that no group is cut: (rows, first row of each group plus the end)."""
    open_rows: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if open_rows and open_rows[0].column(key)[-1].as_py() != keys[0]:
            yield _grouped(open_rows, key)
            open_rows = []
        if cut:
            yield _grouped([*open_rows, batch.slice(0, cut)], key)
            open_rows = []
        open_rows.append(batch.slice(cut))
    if open_rows:
        yield _grouped(open_rows, key)


def _grouped(parts: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    rows = pa.Table.from_batches(parts).combine_chunks()
    keys = rows.column(key).to_numpy()
    return rows, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """Links that join all members as far as `linked` joins them, at most one for each member.

    `linked(i, rest)` tells which of `rest` are linked with i. Members that were reached once are not
    compared again, so a group of copies costs about one comparison for each member.
    """
    rest, found = np.arange(count), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = int(reached.pop())
            hit = linked(at, rest)
            if hit.any():
                found.append((at, rest[hit]))
                reached.extend(rest[hit])
                rest = rest[~hit]
    return found


def _linked_sets(sets: pa.ListArray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Spanning links of one cell by the exact similarity of whole sets."""
    ends = sets.offsets.to_numpy()
    _, values = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    ends = ends - ends[0]
    sizes = np.diff(ends)
    marked = np.zeros(int(values.max()) + 1, dtype=bool)
    now_rows, now_values, now_starts = np.arange(len(sets)), values, ends[:-1]

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        nonlocal now_rows, now_values, now_starts
        if 2 * len(rest) <= len(now_rows):
            now_rows = rest
            now_values = np.concatenate([values[ends[r] : ends[r + 1]] for r in rest])
            now_starts = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        own = values[ends[i] : ends[i + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[now_values], now_starts, dtype=np.int64)
        marked[own] = False
        common = common[np.searchsorted(now_rows, rest)]
        return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

    return spanning_links(len(sets), linked)


def _linked_in_groups(percent: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, starts in whole_groups(batches, "cell"):
        ids, sets = rows.column("id").combine_chunks(), rows.column("items").combine_chunks()
        left, right = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            for at, others in _linked_sets(sets.slice(start, end - start), percent):
                left.append(np.full(len(others), start + at))
                right.append(start + others)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(side))) for side in (left, right)], names=["a", "b"])


def small_set_limit(percent: int) -> int:
    """The size from which on sets at a similarity of `percent` / 100 can miss three of their items."""
    return -(-300 // (100 - percent))


def similar_small_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all ids whose sets have a Jaccard similarity of `percent` / 100 or more.

    `sets` has id and items (distinct 64-bit hashes, fewer than `small_set_limit`). Each set gives one mark for every rest
    that dropping up to two items leaves. Sets that share a rest are similar if they dropped few enough items
    together, so a link to the member that dropped fewest joins all of them: the work grows with the number of sets,
    however many share a rest.
    """
    rests = f"""concat(
        array(struct(0 AS dropped, whole AS mark)),
        IF(100 <= {100 - percent} * size(items), transform(items, x -> struct(1 AS dropped, whole ^ x AS mark)), array()),
        IF(200 <= {100 - percent} * size(items), flatten(transform(items, (x, i) -> transform(
            slice(items, i + 2, size(items)), y -> struct(2 AS dropped, whole ^ x ^ y AS mark)))), array()))"""
    marks = (
        sets.withColumn("whole", F.expr("aggregate(items, 0L, (mark, item) -> mark ^ item)"))
        .select("id", F.size("items").alias("size"), F.explode(F.expr(rests)).alias("rest"))
        .select("id", (F.col("size") - F.col("rest.dropped")).alias("kept"), "rest.dropped", "rest.mark")
    )
    first = (
        marks.groupBy("mark", "kept").agg(F.count("*").alias("members"), F.min(F.struct("dropped", "id")).alias("first"))
        .where("members > 1").drop("members")
    )
    shared = marks.join(first, ["mark", "kept"]).where(
        f"id <> first.id AND {percent} * (kept + dropped + first.dropped) <= 100 * kept"
    )
    return shared.select(F.col("first.id").alias("a"), F.col("id").alias("b")).distinct()


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all ids of a group whose sets have a Jaccard similarity of `percent` / 100 or more.

    `sets` has id, group, blocks (how many parts the group's members are dealt into) and items (distinct
    longs, at least one).
    """
    kind = sets.schema["id"].dataType.simpleString()
    cells = in_block_pairs(sets, "group", "id", F.col("blocks")).select("cell", "id", "items")
    return cells.mapInArrow(partial(_linked_in_groups, percent), f"a {kind}, b {kind}")
