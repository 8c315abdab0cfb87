"""Line dedup: drop lines that repeat across documents, without moving their text.

Every line becomes a 96-bit hash with its document and position. The hashes are range-partitioned
and sorted by document and position behind them, so that one very frequent line spreads over several
partitions and each (line, document) shows its first occurrence as the rows stream past. Per line the
count of documents and the one that keeps it are then summed up, and what travels back to a document
is a compressed bitmap: 64 lines to a word, and only words that hold a dropped line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.llm.columns import pack, unpack
from sprintlake.sources.tables import materialize

MIN_CHARS = 20
MIN_DOCS = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines equal: outer white space is cut and A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), _UPPER, _LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _text_id() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Per document that loses lines: its id, a hash of its text, and a bitmap of the lost lines.

    The hashes are written once, since ranges are drawn from a sample of them before they are sorted.
    So are the repeated lines: joined from a table, a very frequent line can be split between tasks.
    `dropped` maps a word's number to 64 bits, of which bit k stands for line 64 * number + k.
    """
    lines = docs.where("doc_id IS NOT NULL").select(
        "doc_id", _text_id().alias("text_id"), F.posexplode(_lines(F.col("text"))).alias("position", "line")
    )
    key = line_key(F.col("line"))
    marks = materialize(
        lines.where(F.length("line") >= min_chars)
        .select("doc_id", "text_id", "position", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("high"), F.hash("key").alias("low"), "doc_id", "text_id", "position"),
        "line-marks",
    )
    ranged = marks.repartitionByRange("high", "low", "doc_id").sortWithinPartitions(
        "high", "low", "doc_id", "position"
    )
    in_document = Window.partitionBy("high", "low", "doc_id").orderBy("position")
    repeated = materialize(
        ranged.withColumn("first", (F.row_number().over(in_document) == 1).cast("long"))
        .groupBy("high", "low")
        .agg(F.sum("first").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs"),
        "repeated-lines",
    )
    lost = marks.join(repeated, ["high", "low"]).where("doc_id < keeper")
    bit = F.expr("shiftleft(1L, position % 64)")
    return (
        lost.select("doc_id", "text_id", F.expr("position div 64").cast("int").alias("word"), bit.alias("bit"))
        .groupBy("doc_id", "text_id", "word")
        .agg(F.bit_or("bit").alias("bits"))
        .groupBy("doc_id", "text_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Documents without the lines that at least `min_docs` documents share.

    Such a line stays only in the document with the largest doc_id, there at each of its places.
    Lines whose key has fewer than `min_chars` code points always stay. All columns come back, with
    `text` rewritten; `n_lines` (before dropping) and `n_dropped` are added, in place of input columns
    of those names. A null text counts as one empty line and comes back empty. Rows without a doc_id
    neither count nor lose lines. Rows that repeat a doc_id count as one document.
    """
    bitmaps = dropped_lines(docs, min_chars, min_docs)
    rows = pack(docs, doc_id="doc_id", text=F.coalesce("text", F.lit("")), text_id=_text_id())
    joined = rows.join(bitmaps.hint("shuffle_hash"), ["doc_id", "text_id"], "left")
    lines = _lines(F.col("text"))

    def stays(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.col("dropped")[F.floor(i / 64).cast("int")], F.lit(0).cast("long"))
        return F.call_function("getbit", bits, i % 64) == 0

    n_dropped = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w))
    return unpack(
        joined,
        text=F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n")),
        n_lines=(F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1).cast("long"),
        n_dropped=F.coalesce(n_dropped, F.lit(0).cast("long")),
    )


def dedup_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and a digest of the remaining text for every document."""
    kept = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
