"""Data-quality checks on exports, the roster, sprint labels and products."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlake.config import DEFAULTS, Settings
from sprintlake.functions.parse import is_decimal_text, parse_timestamp
from sprintlake.functions.text import cleaned_names
from sprintlake.plans.dimensions import valid_roster
from sprintlake.plans.history import export_dates
from sprintlake.sources.tables import EmptyExtractError


def header_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, raw header and cleaned name; fails on a collision."""
    raw = df.columns
    clean = cleaned_names(raw)
    schema = T.StructType(
        [T.StructField("position", T.IntegerType()), T.StructField("raw_name", T.StringType()),
         T.StructField("clean_name", T.StringType())]
    )
    return spark.createDataFrame([(i + 1, r, c) for i, (r, c) in enumerate(zip(raw, clean))], schema)


def require_exports(exports: DataFrame, expected: Sequence[dt.date] | None = None) -> None:
    """Fail when no export has rows, or one of the `expected` dates has none."""
    found = set(export_dates(exports))
    empty = sorted(set(expected or []) - found)
    if empty or not found:
        raise EmptyExtractError(f"exports without rows: {empty or 'all'}")


def export_row_audit(exports: DataFrame) -> DataFrame:
    """Per export: rows, NULL keys, distinct pairs, pairs new to the history, history size after it."""
    per_export = exports.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(F.col("issue_key").isNull(), 1)).alias("null_keys"),
    )
    pairs = exports.select("export_date", "issue_key", "updated").distinct()
    distinct_pairs = pairs.groupBy("export_date").agg(F.count(F.lit(1)).alias("distinct_pairs"))
    first_seen = pairs.groupBy("issue_key", "updated").agg(F.min("export_date").alias("export_date"))
    new_pairs = first_seen.groupBy("export_date").agg(F.count(F.lit(1)).alias("new_pairs"))
    audit = per_export.join(distinct_pairs, "export_date").join(new_pairs, "export_date", "left").fillna(
        0, ["new_pairs"]
    )
    # One row per export: a single ordered running sum over a small table.
    running = Window.orderBy("export_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return audit.select(
        "export_date", "rows_in", "null_keys", "distinct_pairs", "new_pairs",
        F.sum("new_pairs").over(running).alias("history_rows"),
    )


def quarantine_reasons(exports: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """One row per (export row, failed rule); passing rows are not listed.

    Repeats are found by grouping identical rows (map-side combined), and each
    copy after the first is listed once as 'repeat'.
    """
    cols = exports.columns
    counted = exports.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rules = F.array(
        F.when(F.col("issue_key").isNull(), F.lit("null_key")),
        F.when(parse_timestamp(F.col("updated"), strict=True).isNull(), F.lit("bad_updated")),
        F.when(F.col("story_points").isNotNull() & ~is_decimal_text(F.col("story_points")), F.lit("bad_points")),
        F.when(F.col("status").isNull() | ~F.col("status").isin(*s.known_statuses), F.lit("unknown_status")),
    )
    failed = counted.select(
        "export_date", "issue_key", "updated", "_copies", F.explode(F.array_compact(rules)).alias("reason")
    )
    per_copy = failed.select(
        "export_date", "issue_key", "updated", "reason", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_i")
    ).drop("_i")
    repeats = counted.where(F.col("_copies") > 1).select(
        "export_date", "issue_key", "updated", F.lit("repeat").alias("reason"),
        F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_i"),
    ).drop("_i")
    return per_copy.unionByName(repeats)


def clean_export_rows(exports: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Export rows that fail no rule, first copies only."""
    ok = (
        F.col("issue_key").isNotNull()
        & parse_timestamp(F.col("updated"), strict=True).isNotNull()
        & (F.col("story_points").isNull() | is_decimal_text(F.col("story_points")))
        & F.col("status").isin(*s.known_statuses)
    )
    return exports.where(ok).dropDuplicates()


def roster_coverage_report(rows: DataFrame, developers: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Assignee accounts of ticket rows with no valid roster line, with the work they carry."""
    known = developers.select("DEV_ID").distinct()
    orphan = rows.where(F.col("DEV_ID") != s.undefined).join(known, "DEV_ID", "left_anti")
    return orphan.groupBy("DEV_ID").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("TCK_ID").alias("tickets"), F.min("ASN_NM").alias("any_name")
    )


def sprint_label_check(rows: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Sprint labels on ticket rows that match no calendar sprint, and whether trimming would fix them."""
    labels = calendar.where(F.col("PI_ID").isNotNull()).select(
        F.concat(F.lit(s.sprint_prefix), F.col("PI_ID")).alias("_label")
    ).distinct()
    per_label = rows.where(F.col("PI_ID") != s.undefined).groupBy("PI_ID").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("TCK_ID").alias("tickets")
    )
    unmatched = per_label.join(labels, per_label["PI_ID"] == labels["_label"], "left_anti")
    trimmed = labels.select(F.col("_label").alias("_t"), F.lit(True).alias("trimmed_match"))
    return unmatched.join(trimmed, F.trim(unmatched["PI_ID"]) == trimmed["_t"], "left").select(
        "PI_ID", "rows", "tickets", F.coalesce("trimmed_match", F.lit(False)).alias("trimmed_match")
    )


def duplicate_roster_ids(roster: DataFrame) -> DataFrame:
    """Ids on several differing roster lines, or spelled with different blanks."""
    lines = valid_roster(roster).withColumn("trimmed_id", F.trim("JIRA_ID"))
    distinct_lines = lines.drop("trimmed_id").distinct().withColumn("trimmed_id", F.trim("JIRA_ID"))
    per_line = distinct_lines.groupBy("trimmed_id").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.countDistinct("JIRA_ID").alias("raw_ids"),
        F.countDistinct("SPOKE_NAME").alias("spokes"),
    )
    total = lines.groupBy("trimmed_id").agg(F.count(F.lit(1)).alias("lines"))
    out = total.join(per_line, "trimmed_id")
    return out.where((F.col("distinct_lines") > 1) | (F.col("raw_ids") > 1)).select(
        "trimmed_id", "lines", "distinct_lines", "raw_ids", "spokes"
    )


def product_name_mismatch(ticket_product: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mapped product names that are not exactly a catalog name, with the catalog name they normalise to."""
    names = catalog.where(F.col("PRD_NM").isNotNull()).select("PRD_NM").distinct()
    mapped = ticket_product.where(F.col("PRD_NM").isNotNull()).groupBy("PRD_NM").agg(F.count(F.lit(1)).alias("rows"))
    unmatched = mapped.join(names, "PRD_NM", "left_anti")
    norm = names.groupBy(F.lower(F.trim("PRD_NM")).alias("_n")).agg(F.min("PRD_NM").alias("normalized_match"))
    return unmatched.join(norm, F.lower(F.trim(unmatched["PRD_NM"])) == norm["_n"], "left").select(
        "PRD_NM", "rows", "normalized_match"
    )


def assignee_load_share(rows: DataFrame) -> DataFrame:
    """Each account's rows, tickets, share of all typed rows and dense rank by rows."""
    per = rows.groupBy("DEV_ID").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("TCK_ID").alias("tickets"))
    total = rows.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    # Rank the distinct row counts (few values, however many accounts), then join back.
    ranks = per.select("rows").distinct().select(
        "rows", F.dense_rank().over(Window.orderBy(F.col("rows").desc())).cast("int").alias("rank")
    )
    return per.join(ranks, "rows").select(
        "DEV_ID", "rows", "tickets", (F.col("rows") / total).cast("double").alias("row_share"), "rank"
    )
