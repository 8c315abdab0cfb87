"""Jobs on the export stream and the version history: headers, audits, merges, compaction."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.jobs import sql as Q
from sprintlake.jobs.core import Sources, stored, ticket_history_load
from sprintlake.plans import quality as QC
from sprintlake.plans.history import history_from_exports, history_store, prepare_exports, upsert_export
from sprintlake.plans.typed import ticket_sprint_rows as typed_rows_of
from sprintlake.sources.tables import drop_table, materialize, replace_table

MERGE_TARGET_UNTIL = dt.date(2024, 6, 24)
MERGE_SOURCE_EXPORT = dt.date(2024, 7, 1)
SMOKE_TABLE = "ticket_sprint_rows_smoke"


def export_header_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw headers of the export table with the column names they clean to; fails on a collision."""
    return QC.header_report(spark, Sources(spark, source_dir).exports())


def export_row_audit(spark: SparkSession, source_dir: str, expected: Sequence[dt.date] | None = None) -> DataFrame:
    """Rows arrived per export and how the history grew; fails when an `expected` export has no rows."""
    exports = Sources(spark, source_dir).exports()
    QC.require_exports(exports, expected)
    return QC.export_row_audit(exports)


def export_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that cannot be typed, one per failed rule; writes them and the clean rows to their own tables."""
    exports = Sources(spark, source_dir).exports()
    reasons = replace_table(QC.quarantine_reasons(exports), stored(spark, source_dir, "bronze", "export_quarantine"))
    replace_table(QC.clean_export_rows(exports), stored(spark, source_dir, "bronze", "export_clean"))
    return reasons


def typed_table_smoke_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the typed rows and their tickets as a table, then drop that table with its files, counted or not."""
    name = f"{SMOKE_TABLE}_{uuid.uuid4().hex[:12]}"
    try:
        typed_rows_of(Sources(spark, source_dir).history()).write.saveAsTable(name)
        return materialize(
            spark.table(name).agg(
                F.count(F.lit(1)).alias("typed_rows"), F.countDistinct("TCK_ID").alias("distinct_tickets")
            ),
            "typed_counts",
        )
    finally:
        drop_table(spark, name)


def history_upsert_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the 2024-07-01 export into the history of the exports before it (NULL-safe, checked)."""
    exports = Sources(spark, source_dir).exports()
    target = history_from_exports(exports.where(F.col("export_date") <= F.lit(MERGE_TARGET_UNTIL)))
    source = prepare_exports(exports.where(F.col("export_date") == F.lit(MERGE_SOURCE_EXPORT)))
    merged = upsert_export(target, source)
    first = ["issue_key", "updated", "status", "sprint", "summary", "Extracted_At"]
    return merged.select(*first, *[c for c in merged.columns if c not in first])


def history_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the history up to date, then rewrite it in place toward 128 MB files, visible all at once."""
    ticket_history_load(spark, source_dir)
    store = history_store(spark, stored(spark, source_dir, "bronze", "ticket_history"))
    store.fold(128 << 20)
    return store.read("history")


EXPORT_HEADER_CLEAN_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name AS raw_name, column_name AS clean_name
FROM (SELECT row_number() OVER () AS column_index, column_name
      FROM (DESCRIBE SELECT * FROM ticket_export))"""

EXPORT_ROW_AUDIT_SQL = """
WITH pairs AS (SELECT DISTINCT export_date, issue_key, updated FROM ticket_export),
first_seen AS (SELECT issue_key, updated, min(export_date) AS export_date FROM pairs GROUP BY ALL),
per AS (
  SELECT export_date, count(*) AS rows_in, count(*) FILTER (WHERE issue_key IS NULL) AS null_keys
  FROM ticket_export GROUP BY 1),
dp AS (SELECT export_date, count(*) AS distinct_pairs FROM pairs GROUP BY 1),
np AS (SELECT export_date, count(*) AS new_pairs FROM first_seen GROUP BY 1)
SELECT per.export_date, rows_in, null_keys, distinct_pairs, COALESCE(new_pairs, 0) AS new_pairs,
       CAST(sum(COALESCE(new_pairs, 0)) OVER (ORDER BY per.export_date) AS BIGINT) AS history_rows
FROM per JOIN dp USING (export_date) LEFT JOIN np USING (export_date)"""

_STRICT_TS = (
    "(CASE WHEN regexp_matches(updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') "
    "THEN TRY_CAST(replace(updated, 'T', ' ') AS TIMESTAMP) END)"
)

_EXPORT_COLS = (
    "export_date, issue_type, summary, assignee, status, sprint, story_points, issue_key, issue_id, parent_key, "
    "created, issue_start_date, issue_end_date, updated, assignee_account_id, priority, labels"
)

EXPORT_VALIDATION_QUARANTINE_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_EXPORT_COLS}) AS copy_no FROM ticket_export),
reasons AS (
  SELECT export_date, issue_key, updated, 'null_key' AS reason FROM numbered WHERE issue_key IS NULL
  UNION ALL SELECT export_date, issue_key, updated, 'bad_updated' FROM numbered WHERE {_STRICT_TS} IS NULL
  UNION ALL SELECT export_date, issue_key, updated, 'bad_points' FROM numbered
    WHERE story_points IS NOT NULL AND NOT regexp_matches(trim(story_points), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
  UNION ALL SELECT export_date, issue_key, updated, 'unknown_status' FROM numbered
    WHERE status IS NULL OR status NOT IN ('Backlog', 'TO DO', 'In Progress', 'In Review', 'Testing', 'Done', 'Cancelled')
  UNION ALL SELECT export_date, issue_key, updated, 'repeat' FROM numbered WHERE copy_no > 1)
SELECT * FROM reasons"""

TYPED_TABLE_SMOKE_CHECK_SQL = Q.with_ctes(Q.TYPED) + """
SELECT count(*) AS typed_rows, count(DISTINCT TCK_ID) AS distinct_tickets FROM typed"""

HISTORY_UPSERT_MERGE_SQL = """
WITH target AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, CAST(e.export_date AS TIMESTAMP) AS Extracted_At,
           row_number() OVER (PARTITION BY issue_key, updated ORDER BY export_date DESC, status DESC NULLS LAST,
             sprint DESC NULLS LAST, story_points DESC NULLS LAST,
             parent_key DESC NULLS LAST, assignee_account_id DESC NULLS LAST, assignee DESC NULLS LAST,
             issue_type DESC NULLS LAST, issue_start_date DESC NULLS LAST, issue_end_date DESC NULLS LAST,
             summary DESC NULLS LAST, created DESC NULLS LAST, issue_id DESC NULLS LAST, priority DESC NULLS LAST,
             labels DESC NULLS LAST) AS rn
    FROM ticket_export e WHERE export_date <= DATE '2024-06-24') WHERE rn = 1),
source AS (
  SELECT DISTINCT *, CAST(export_date AS TIMESTAMP) AS Extracted_At
  FROM ticket_export WHERE export_date = DATE '2024-07-01'),
merged AS (
  SELECT * FROM target t
  WHERE NOT EXISTS (SELECT 1 FROM source s
                    WHERE s.issue_key IS NOT DISTINCT FROM t.issue_key AND s.updated IS NOT DISTINCT FROM t.updated)
  UNION ALL SELECT * FROM source)
SELECT issue_key, updated, status, sprint, summary, Extracted_At, export_date, issue_type, assignee, story_points,
       issue_id, parent_key, created, issue_start_date, issue_end_date, assignee_account_id, priority, labels
FROM merged"""

HISTORY_COMPACTION_SQL = Q.with_ctes(Q.HISTORY) + " SELECT * FROM hist"


def roster_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignee accounts on ticket rows without a valid roster line."""
    src = Sources(spark, source_dir)
    return QC.roster_coverage_report(src.typed(), src.developers())


def sprint_label_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sprint labels on ticket rows that match no calendar sprint."""
    src = Sources(spark, source_dir)
    return QC.sprint_label_check(src.typed(), src.calendar())


def duplicate_roster_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Developer ids listed on several differing lines or with differing blanks."""
    return QC.duplicate_roster_ids(Sources(spark, source_dir).table("developer_roster"))


def product_name_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped product names that do not exactly match the catalog."""
    src = Sources(spark, source_dir)
    return QC.product_name_mismatch(src.table("ticket_product"), src.table("product_catalog"))


def assignee_load_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each assignee account's share of typed rows and tickets, with its rank."""
    return QC.assignee_load_share(Sources(spark, source_dir).typed())


ROSTER_COVERAGE_REPORT_SQL = Q.with_ctes(Q.TYPED, Q.DEVELOPERS) + """
SELECT DEV_ID, count(*) AS rows, count(DISTINCT TCK_ID) AS tickets, min(ASN_NM) AS any_name
FROM typed WHERE DEV_ID <> 'Undefined' AND DEV_ID NOT IN (SELECT DEV_ID FROM developers)
GROUP BY DEV_ID"""

SPRINT_LABEL_CHECK_SQL = Q.with_ctes(Q.TYPED, Q.calendar()) + """,
labels AS (SELECT DISTINCT 'DDE ' || PI_ID AS label FROM calendar WHERE PI_ID IS NOT NULL)
SELECT PI_ID, count(*) AS rows, count(DISTINCT TCK_ID) AS tickets,
       trim(PI_ID) IN (SELECT label FROM labels) AS trimmed_match
FROM typed WHERE PI_ID <> 'Undefined' AND PI_ID NOT IN (SELECT label FROM labels)
GROUP BY PI_ID"""

DUPLICATE_ROSTER_IDS_SQL = """
WITH lines AS (SELECT *, trim(JIRA_ID) AS trimmed_id FROM developer_roster WHERE JIRA_ID IS NOT NULL AND JIRA_ID <> ''),
d AS (SELECT DISTINCT * FROM lines)
SELECT trimmed_id, (SELECT count(*) FROM lines l WHERE l.trimmed_id = g.trimmed_id) AS lines,
       count(*) AS distinct_lines, count(DISTINCT JIRA_ID) AS raw_ids, count(DISTINCT SPOKE_NAME) AS spokes
FROM d g GROUP BY trimmed_id
HAVING count(*) > 1 OR count(DISTINCT JIRA_ID) > 1"""

PRODUCT_NAME_MISMATCH_SQL = """
SELECT m.PRD_NM, count(*) AS rows,
       (SELECT min(c.PRD_NM) FROM product_catalog c WHERE lower(trim(c.PRD_NM)) = lower(trim(m.PRD_NM))) AS normalized_match
FROM ticket_product m
WHERE m.PRD_NM IS NOT NULL AND m.PRD_NM NOT IN (SELECT PRD_NM FROM product_catalog WHERE PRD_NM IS NOT NULL)
GROUP BY m.PRD_NM"""

ASSIGNEE_LOAD_SHARE_SQL = Q.with_ctes(Q.TYPED) + """,
per AS (SELECT DEV_ID, count(*) AS rows, count(DISTINCT TCK_ID) AS tickets FROM typed GROUP BY DEV_ID)
SELECT DEV_ID, rows, tickets, rows / (SELECT count(*) FROM typed) AS row_share,
       CAST(dense_rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
FROM per"""
