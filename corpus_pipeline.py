"""From raw documents to token ids: the stages a text corpus passes before language-model training.

Each stage is a function of (spark, docs, sf_dir) over everything the stage before it kept. All but the
last return the columns of `documents`; the last returns piece ids. `run` writes every stage's result and
continues from the written table, so a failure repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm import decontaminate, line_dedup, near_dedup, quality, sentence_pieces
from sprintlake.sources.tables import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic, poor and empty documents, judged by a model of the labelled ones."""
    labels = quality.label_grades(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.drop_poor(docs, quality.train_quality(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that several documents share, and documents of which nothing else is left."""
    kept = line_dedup.drop_repeated_lines(docs).where("n_dropped = 0 OR text RLIKE '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item of the benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document; `exact` tells that decoding them gave back the text."""
    vocabulary = sentence_pieces.load_vocabulary(sentence_pieces.tokenizer_file())
    coded = docs.withColumn("coded", sentence_pieces.checked_piece_ids("text", vocabulary))
    encoded = coded.select("doc_id", "lang", "source", "coded.*")
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_pieces"), "ids", "exact")


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
