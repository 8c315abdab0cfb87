"""Jobs on planned against delivered work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sprintlake.jobs import sql as Q
from sprintlake.jobs.core import Sources, stored
from sprintlake.plans import delivery as P
from sprintlake.plans.dimensions import dim_ticket_latest
from sprintlake.plans.typed import history_versions
from sprintlake.sources.tables import replace_table


def sprint_commitment_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team and sprint, which share of the points planned at the sprint's start was completed in it."""
    src = Sources(spark, source_dir, stage=True)
    plan = P.sprint_plan(history_versions(src.history()), src.calendar())
    return P.sprint_commitment_accuracy(plan, src.typed(), src.fact(), src.developers())


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ticket row per sprint: in the effort report, or why not."""
    src = Sources(spark, source_dir, stage=True)
    return P.report_reconciliation(src.fact(), dim_ticket_latest(src.typed()), src.developers())


def work_during_leave(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets that stayed in progress while their assignee was on leave."""
    src = Sources(spark, source_dir)
    return P.work_during_leave(history_versions(src.history()), src.table("developer_leave"))


def tickets_over_any_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct tickets per product over the last month, quarter and year, at every week.

    The weekly sketches are stored, and answer any other span of weeks without the tickets.
    """
    src = Sources(spark, source_dir)
    weekly = P.weekly_ticket_sketches(history_versions(src.history()), src.table("ticket_product"))
    return P.tickets_over_any_weeks(replace_table(weekly, stored(spark, source_dir, "silver", "weekly_ticket_sketches")))


# Versions with the time at which the next one replaced them; those of zero length never held.
_HELD = """
held AS (
  SELECT * FROM (
    SELECT *, lead(UPD_DT) OVER (PARTITION BY issue_key ORDER BY UPD_DT, status NULLS FIRST, summary NULLS FIRST,
                                 updated NULLS FIRST) AS ends
    FROM versions)
  WHERE ends IS NULL OR ends > UPD_DT)"""

_VERSIONS_ONLY = Q.VERSIONS[len(Q.HISTORY) + 1 :]

SPRINT_COMMITMENT_ACCURACY_SQL = Q.with_ctes(Q.TYPED, Q.calendar(), Q.CREDIT, Q.DEVELOPERS, _VERSIONS_ONLY, _HELD) + """,
starts AS (
  SELECT PI_ID, CAST(min(STR_DT) + 1 AS TIMESTAMP) AS fixed FROM calendar WHERE PI_ID IS NOT NULL GROUP BY PI_ID),
planned AS (
  SELECT s.PI_ID, h.issue_key, h.assignee_account_id AS DEV_ID, h.STR_PNT,
         EXISTS (SELECT 1 FROM fact f WHERE f.TCK_ID = h.issue_key AND f.PI_RP_ID = 'DDE ' || s.PI_ID
                 AND f.CMP_DT IS NOT NULL) AS done
  FROM starts s JOIN held h ON h.UPD_DT < s.fixed AND (h.ends IS NULL OR h.ends >= s.fixed)
  WHERE list_contains(string_split(h.sprint, ';'), 'DDE ' || s.PI_ID)
    AND COALESCE(h.status NOT IN ('Done', 'Cancelled'), true)
    AND h.issue_key NOT IN (SELECT parent FROM parents)),
teams AS (SELECT DISTINCT DEV_ID, SPK_NM FROM developers)
SELECT SPK_NM, PI_ID, count(*) AS planned_tickets, sum(STR_PNT) AS planned_points,
       COALESCE(sum(STR_PNT) FILTER (WHERE done), 0) AS completed_points,
       COALESCE(sum(STR_PNT) FILTER (WHERE done), 0) / NULLIF(sum(STR_PNT), 0) AS accuracy
FROM planned JOIN teams USING (DEV_ID) GROUP BY 1, 2"""

REPORT_RECONCILIATION_SQL = Q.with_ctes(Q.TYPED, Q.calendar(), Q.CREDIT, Q.TICKET_LATEST, Q.DEVELOPERS) + """
SELECT f.PI_ID,
       CASE WHEN t.TCK_STS IN ('Backlog', 'Cancelled') THEN 'status' WHEN f.PI_RP_ID = 'Undefined' THEN 'sprint'
            WHEN f.PRN_FLG THEN 'parent' WHEN f.DEV_ID NOT IN (SELECT DEV_ID FROM developers) THEN 'roster'
            ELSE 'reported' END AS outcome,
       count(*) AS rows, count(DISTINCT f.TCK_ID) AS tickets
FROM fact f JOIN ticket_latest t ON f.TCK_ID = t.TCK_ID GROUP BY 1, 2"""

WORK_DURING_LEAVE_SQL = Q.with_ctes(Q.VERSIONS, _HELD) + """,
away AS (SELECT DISTINCT DEV_ID, LEAVE_DT FROM developer_leave
         WHERE DEV_ID IS NOT NULL AND LEAVE_DT IS NOT NULL AND dayofweek(LEAVE_DT) BETWEEN 1 AND 5)
SELECT a.DEV_ID, h.issue_key, count(DISTINCT a.LEAVE_DT) AS leave_days, min(a.LEAVE_DT) AS first_day,
       max(a.LEAVE_DT) AS last_day
FROM away a JOIN held h ON h.assignee_account_id = a.DEV_ID AND h.UPD_DT < CAST(a.LEAVE_DT + 1 AS TIMESTAMP)
  AND (h.ends IS NULL OR h.ends > CAST(a.LEAVE_DT AS TIMESTAMP))
WHERE COALESCE(h.status, 'Undefined') NOT IN ('Done', 'TO DO', 'Backlog', 'Cancelled')
GROUP BY 1, 2"""

# The exact counts that the estimates are held against.
TICKETS_OVER_ANY_WEEKS_SQL = Q.with_ctes(Q.VERSIONS) + """,
products AS (SELECT DISTINCT TCK_ID AS issue_key, upper(trim(PRD_NM)) AS PRODUCT FROM ticket_product
             WHERE TCK_ID IS NOT NULL AND PRD_NM IS NOT NULL),
active AS (SELECT DISTINCT PRODUCT, issue_key, CAST(date_trunc('week', UPD_DT) AS DATE) AS seen
           FROM versions JOIN products USING (issue_key)),
weeks AS (SELECT DISTINCT seen AS week FROM active)
SELECT PRODUCT, week, count(DISTINCT issue_key) FILTER (WHERE seen > week - 28) AS tickets_4w,
       count(DISTINCT issue_key) FILTER (WHERE seen > week - 91) AS tickets_13w, count(DISTINCT issue_key) AS tickets_52w
FROM weeks JOIN active ON seen <= week AND seen > week - 364 GROUP BY 1, 2"""
