"""Merkle manifest: one digest vouches for a dataset, and a short witness for each of its rows.

The rows of each source, in the order of their ids, are the leaves of a tree in which every 16 consecutive
nodes have one parent; the roots of all sources are the leaves of one more such tree. A row's witness
holds, level by level, the digests beside its path, so the root can be recomputed from that row alone.

Leaves are appended block by block. What arrives joins the open run of its level together with the witnesses
below it; once the run is full, each of them grows by its new siblings, and the run's digest is appended
one level up. The roots of the blocks are then appended to the rest of the tree in the same way, until
one root is left, so no task holds more than one block of one source, however many rows a source has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlake.operators.groups import whole_groups
from sprintlake.sources.tables import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
# Levels that one task builds: blocks of 16^3 = 4096 nodes.
LEVELS = 3

_SIDES = "array<struct<before:string,after:string>>"
_PARTITION_BITS = 33


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of all fields, each as its length in bytes, a colon and its text, or `-` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_witness(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    return F.aggregate(witness, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


class OpenTree:
    """A tree of `levels` levels that digests are appended to, and whose witnesses grow meanwhile."""

    def __init__(self, levels: int):
        self.open: list[list[tuple[str, list[list]]]] = [[] for _ in range(levels)]
        self.root = ""

    def append(self, digest: str, witnesses: list[list], level: int = 0) -> None:
        """Add a node with the witnesses of everything below it."""
        if level == len(self.open):
            self.root = digest
            return
        self.open[level].append((digest, witnesses))
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def close(self) -> str:
        """Complete the runs that are still open, from the lowest level on; returns the root."""
        for level, run in enumerate(self.open):
            if run:
                self._complete(level)
        return self.root

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            sides = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1 :])}
            for witness in below:
                witness.append(sides)
        self.append(_joint_digest(digests), [w for _, below in run for w in below], level + 1)


def _joint_digest(digests: Iterable[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _levels(nodes: int, most: int) -> int:
    """Levels above `nodes` nodes until one is left, but no more than `most`."""
    levels = 0
    while levels < most and FANOUT**levels < nodes:
        levels += 1
    return levels


def _append_blocks(most: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of up to 16 nodes: its members, their common witness within the block, the block's root.

    The digests beside a member in its own run are those of the other members and are not written again.
    """
    for rows, starts in whole_groups(batches, "cell"):
        digests, totals = rows.column("digest").to_pylist(), rows.column("total").to_pylist()
        edges, witnesses, tops = [], [], []
        for start, end in pairwise(starts.tolist()):
            levels = _levels(totals[start], most)
            tree, runs = OpenTree(max(0, levels - 1)), range(start, end, FANOUT)
            for at in runs:
                witness: list[dict] = []
                run = digests[at : min(at + FANOUT, end)]
                tree.append(_joint_digest(run) if levels else run[0], [witness])
                witnesses.append(witness)
            edges.extend(runs)
            tops.extend([tree.close()] * len(runs))
        first = pa.array(edges)
        members = pa.StructArray.from_arrays(
            [rows.column(c).combine_chunks() for c in ("digest", "row")], names=["digest", "row"]
        )
        side = pa.struct([("before", pa.string()), ("after", pa.string())])
        arrays = [rows.column(c).combine_chunks().take(first) for c in ("tree", "place", "total")]
        arrays += [pa.ListArray.from_arrays(pa.array([*edges, len(digests)], pa.int32()), members),
                   pa.array(witnesses, pa.list_(side)), pa.array(tops)]
        yield pa.RecordBatch.from_arrays(arrays, names=["tree", "place", "total", "members", "witness", "top"])


def _with_roots(nodes: DataFrame) -> DataFrame:
    """(tree, place, digest, row, witness, root) for nodes with tree, place, total, digest and row.

    `tree` numbers a tree so that the `total` numbers from there on are its own; places count from 0.
    """
    row = nodes.schema["row"].dataType
    member = T.StructType([T.StructField("digest", T.StringType()), T.StructField("row", row)])
    schema = T.StructType([
        *(T.StructField(c, T.LongType()) for c in ("tree", "place", "total")),
        T.StructField("members", T.ArrayType(member)), T.StructField("witness", T.ArrayType(T.StructType([
            T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))),
        T.StructField("top", T.StringType()),
    ])
    size = FANOUT**LEVELS
    block = F.expr(f"place DIV {size}")
    cells = nodes.withColumn("cell", F.col("tree") + block * size).repartition("cell")
    blocks = cells.sortWithinPartitions("cell", "place").mapInArrow(partial(_append_blocks, LEVELS), schema)
    runs = materialize(blocks, "manifest_runs")
    if runs.where(F.col("total") > size).isEmpty():
        rooted = runs.withColumnRenamed("top", "root")
    else:
        tops = runs.where(F.col("place") % size == 0).select(
            "tree", block.alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("top").alias("digest"),
            F.lit(0).alias("row"),
        )
        above = _with_roots(tops).select("tree", F.col("place").alias("block"), F.col("witness").alias("above"), "root")
        rooted = runs.withColumn("block", block).join(above, ["tree", "block"]).withColumn(
            "witness", F.concat("witness", "above")
        )
    slot, others = F.col("slot"), F.col("members.digest")
    own = F.struct(F.array_join(F.slice(others, 1, slot), "").alias("before"),
                   F.array_join(F.slice(others, slot + 2, FANOUT), "").alias("after"))
    beside = F.when(F.col("total") > 1, F.array(own)).otherwise(F.array().cast(_SIDES))
    return rooted.select("*", F.posexplode("members").alias("slot", "member")).select(
        "tree", (F.col("place") + slot).alias("place"), "member.digest", "member.row",
        F.concat(beside, "witness").alias("witness"), "root",
    )


def build_trees(leaves: DataFrame, tree: Column, *order: str) -> DataFrame:
    """The columns of `leaves` with `place`, `witness` and `root`, one tree for each value of `tree`.

    `leaves` has a column digest. Leaves stand in the order of the columns `order`, nulls first, then of their
    digests.
    """
    rows = leaves.select(tree.alias("tree"), "digest", F.struct(*leaves.columns).alias("row"))
    by = ["tree", *(f"row.{c}" for c in order), "digest"]
    ordered = materialize(
        rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()),
        "manifest_leaves",
    )
    # One number per partition makes the row numbers of all partitions consecutive.
    part = F.shiftright("at", _PARTITION_BITS)
    counts = sorted(ordered.groupBy(part).count().collect())
    starts = list(accumulate((n for _, n in counts), initial=0))
    shifts = [(number, start) for (number, _), start in zip(counts, starts, strict=False)]
    shift = F.broadcast(leaves.sparkSession.createDataFrame(shifts, "part long, shift long"))
    number = F.col("shift") + F.expr(f"at & {(1 << _PARTITION_BITS) - 1}L")
    numbered = ordered.withColumn("part", part).join(shift, "part").select("tree", "digest", "row", number.alias("number"))
    # Written, so that the planner knows its size.
    trees = materialize(
        numbered.groupBy(F.col("tree").alias("name")).agg(F.min("number").alias("first"), F.count("*").alias("total")),
        "manifest_trees",
    )
    nodes = numbered.join(trees, F.col("tree").eqNullSafe(F.col("name"))).select(
        F.col("first").alias("tree"), (F.col("number") - F.col("first")).alias("place"), "total", "digest", "row"
    )
    return _with_roots(nodes).select("row.*", "place", "witness", "root")


def certify(rows: DataFrame, group: str = "source", key: str = "doc_id", fields: Sequence[str] = FIELDS,
            keep: Sequence[str] = ()) -> DataFrame:
    """(key, group, leaf, *keep, subroot, root, witness) for every row; equal rows have equal leaves.

    A leaf covers the columns `fields`. A null group is a group, which comes first. The witness leads from the
    leaf over the root of its group (subroot) to the root of all; `fold_witness` recomputes it. Without rows the
    result is empty.
    """
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf_digest(fields).alias("digest"),
                         F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    low = build_trees(leaves, F.col("group"), "key")
    subroots = low.where("place = 0").select("group", F.col("root").alias("digest"))
    high = build_trees(subroots, F.lit(0), "group").select(
        F.col("group").alias("of"), F.col("witness").alias("above"), F.col("root").alias("top")
    )
    joined = low.join(high, F.col("group").eqNullSafe(F.col("of")))
    return joined.select(
        F.col("key").alias(key), F.col("group").alias(group), F.col("digest").alias("leaf"),
        *(F.col("kept")[c].alias(c) for c in keep), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("witness", "above").alias("witness"),
    )


def certify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which some texts were changed.

    The changed copy is made up to show that a witness exposes it: in about a fifth of the documents, chosen
    by a checksum of the id, capital letters A-Z of the text are small ones.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(*FIELDS)
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    changed = F.when(chosen, leaf_digest([small if f == "text" else f for f in FIELDS]))
    found = certify(docs.withColumn("changed", changed), keep=["changed"])
    siblings = F.flatten(F.transform("witness", lambda s: F.array(s["before"], s["after"])))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        fold_witness(F.coalesce("changed", "leaf"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
