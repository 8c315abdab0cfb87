"""Reporting jobs: products, capacity, effort, status, velocity and leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sprintlake.jobs import sql as Q
from sprintlake.jobs.core import Sources, stored
from sprintlake.plans import dimensions as D
from sprintlake.plans import gold as G
from sprintlake.plans import reports as R
from sprintlake.plans.upkeep import ProductReport


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension: distinct catalog lines with NULL read as 'Undefined'."""
    return D.dim_product(Sources(spark, source_dir).table("product_catalog"))


def dim_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each developer's project working days with an on-leave flag."""
    src = Sources(spark, source_dir)
    return D.dim_capacity(src.table("developer_roster"), src.calendar(), src.table("developer_leave"))


def effort_by_developer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effort per developer within iteration within PI, with subtotals and a grand total."""
    return R.effort_by_developer(Sources(spark, source_dir).wide())


def status_by_iteration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets and points by status bucket within each listed sprint."""
    return R.status_by_iteration(G.gold_fct_dev_effort(Sources(spark, source_dir).effort_rows()))


def weekly_product_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets per product, week and status from the latest row of each ticket in each week."""
    src = Sources(spark, source_dir)
    return R.weekly_product_status(src.typed(), src.table("ticket_product"))


def velocity_by_spoke(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed points per spoke, PI and iteration."""
    return R.velocity_by_spoke(Sources(spark, source_dir).wide())


def product_sprint_effort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported and completed points per product and PI."""
    src = Sources(spark, source_dir)
    return R.product_sprint_effort(src.wide(), src.table("ticket_product"))


def report_upkeep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored product report up to date and return which published figures each export changed."""
    src = Sources(spark, source_dir)
    report = ProductReport(spark, stored(spark, source_dir, "gold", "product_report"))
    report.update(src.exports(), *(src.table(n) for n in ("developer_roster", "sprint_period", "ticket_product")))
    return report.changes()


def developer_leave_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct weekday leave days per developer and sprint."""
    src = Sources(spark, source_dir)
    return R.developer_leave_days(src.table("developer_leave"), src.calendar())


def capacity_vs_effort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Available working days against completed points per developer and sprint."""
    src = Sources(spark, source_dir)
    cal = src.calendar()
    capacity = D.dim_capacity(src.table("developer_roster"), cal, src.table("developer_leave"))
    return R.capacity_vs_effort(capacity, cal, src.fact())


WIDE_BASE = (Q.TYPED, Q.calendar(), Q.CREDIT, Q.TICKET_LATEST, Q.DEVELOPERS, Q.WIDE)

DIM_PRODUCT_SQL = """
SELECT DISTINCT COALESCE(PRD_NM, 'Undefined') AS PRD_NM, COALESCE(SPK, 'Undefined') AS SPK,
       COALESCE(PRD_TYPE, 'Undefined') AS PRD_TYPE
FROM product_catalog"""

CAPACITY = """
workdays AS (SELECT DISTINCT CAL_DT AS WORK_DT FROM calendar WHERE dayofweek(CAL_DT) BETWEEN 1 AND 5),
lines AS (
  SELECT JIRA_ID AS DEV_ID, COALESCE(ENGLISH_NAME, 'Undefined') AS ENG_NM,
         COALESCE(PROJECT_START_DATE, DATE '1900-01-01') AS PJC_SRT_DT, PJC_END_DT
  FROM developer_roster WHERE JIRA_ID IS NOT NULL AND JIRA_ID <> ''),
leave_days AS (SELECT DISTINCT DEV_ID, LEAVE_DT FROM developer_leave WHERE DEV_ID IS NOT NULL AND LEAVE_DT IS NOT NULL),
capacity AS (
  SELECT c.DEV_ID, n.DEV_NM, c.WORK_DT, l.DEV_ID IS NOT NULL AS ON_LEAVE_FLG
  FROM (SELECT DISTINCT l.DEV_ID, w.WORK_DT FROM lines l JOIN workdays w
          ON l.PJC_SRT_DT <= w.WORK_DT AND (l.PJC_END_DT IS NULL OR w.WORK_DT <= l.PJC_END_DT)) c
  JOIN (SELECT DEV_ID, min(ENG_NM) AS DEV_NM FROM lines GROUP BY DEV_ID) n ON c.DEV_ID = n.DEV_ID
  LEFT JOIN leave_days l ON c.DEV_ID = l.DEV_ID AND c.WORK_DT = l.LEAVE_DT)"""

DIM_CAPACITY_SQL = Q.with_ctes(Q.calendar(), CAPACITY) + " SELECT * FROM capacity"

EFFORT_BY_DEVELOPER_SQL = Q.with_ctes(*WIDE_BASE) + """,
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TCK_ID, PI_RP_ID, DEV_NM
                     ORDER BY UPD_DT DESC, STR_PNT DESC, PRN_ID DESC, CMP_DT DESC NULLS LAST, PRN_FLG DESC,
                              SPK_NM DESC, ROLE DESC, PI_NUM DESC, ITR_ID DESC, ACT_FLG DESC, TCK_STS DESC) rn
                 FROM wide) WHERE rn = 1)
SELECT PI_NUM, ITR_ID, DEV_NM,
       CAST(GROUPING(PI_NUM) + GROUPING(ITR_ID) + GROUPING(DEV_NM) AS INTEGER) AS level,
       count(DISTINCT TCK_ID) AS tickets, sum(STR_PNT) AS points,
       COALESCE(sum(CASE WHEN CMP_DT IS NOT NULL THEN STR_PNT END), 0.0) AS done_points
FROM one GROUP BY ROLLUP (PI_NUM, ITR_ID, DEV_NM)"""

STATUS_BY_ITERATION_SQL = Q.with_ctes(Q.TYPED) + """,
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TCK_ID, PI_ID
        ORDER BY UPD_DT DESC, TCK_STS DESC, STR_PNT DESC, DEV_ID DESC) rn FROM typed) WHERE rn = 1)
SELECT PI_ID, CASE WHEN TCK_STS IN ('Done', 'TO DO', 'Backlog', 'Cancelled') THEN TCK_STS ELSE 'In Progress' END AS status,
       count(*) AS tickets, sum(STR_PNT) AS points
FROM g GROUP BY 1, 2"""

WEEKLY_PRODUCT_STATUS_SQL = Q.with_ctes(Q.TYPED) + """,
wk AS (SELECT *, CAST(date_trunc('week', UPD_DT) AS DATE) AS week FROM typed WHERE UPD_DT > TIMESTAMP '1900-01-01'),
lt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TCK_ID, week
        ORDER BY UPD_DT DESC, TCK_STS DESC, STR_PNT DESC, DEV_ID DESC) rn FROM wk) WHERE rn = 1),
tp AS (SELECT DISTINCT TCK_ID, PRD_NM FROM ticket_product WHERE PRD_NM IS NOT NULL)
SELECT tp.PRD_NM, lt.week, lt.TCK_STS, count(DISTINCT lt.TCK_ID) AS tickets
FROM lt JOIN tp ON lt.TCK_ID = tp.TCK_ID GROUP BY 1, 2, 3"""

VELOCITY_BY_SPOKE_SQL = Q.with_ctes(*WIDE_BASE) + """,
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TCK_ID, PI_RP_ID, SPK_NM
                     ORDER BY UPD_DT DESC, STR_PNT DESC, PRN_ID DESC, CMP_DT DESC NULLS LAST, PRN_FLG DESC,
                              DEV_NM DESC, ROLE DESC, PI_NUM DESC, ITR_ID DESC, ACT_FLG DESC, TCK_STS DESC) rn
                 FROM wide WHERE CMP_DT IS NOT NULL) WHERE rn = 1)
SELECT SPK_NM, PI_NUM, ITR_ID, sum(STR_PNT) AS done_points, count(DISTINCT TCK_ID) AS tickets
FROM one GROUP BY 1, 2, 3"""

PRODUCT_SPRINT_EFFORT_SQL = Q.with_ctes(*WIDE_BASE) + """,
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TCK_ID, PI_RP_ID
                     ORDER BY UPD_DT DESC, STR_PNT DESC, CMP_DT DESC NULLS LAST, PRN_ID DESC, PRN_FLG DESC,
                              DEV_NM DESC, SPK_NM DESC, ROLE DESC, PI_NUM DESC, ITR_ID DESC, ACT_FLG DESC,
                              TCK_STS DESC) rn
                 FROM wide) WHERE rn = 1),
tp AS (SELECT DISTINCT TCK_ID, upper(trim(PRD_NM)) AS PRODUCT FROM ticket_product WHERE PRD_NM IS NOT NULL)
SELECT tp.PRODUCT, one.PI_NUM, sum(STR_PNT) AS points,
       COALESCE(sum(CASE WHEN CMP_DT IS NOT NULL THEN STR_PNT END), 0.0) AS done_points,
       count(DISTINCT one.TCK_ID) AS tickets
FROM one JOIN tp ON one.TCK_ID = tp.TCK_ID GROUP BY 1, 2"""

DEVELOPER_LEAVE_DAYS_SQL = Q.with_ctes(Q.calendar()) + """,
ld AS (SELECT DISTINCT DEV_ID, LEAVE_DT FROM developer_leave
       WHERE DEV_ID IS NOT NULL AND LEAVE_DT IS NOT NULL AND dayofweek(LEAVE_DT) BETWEEN 1 AND 5),
sd AS (SELECT DISTINCT PI_ID, CAL_DT FROM calendar WHERE PI_ID IS NOT NULL)
SELECT ld.DEV_ID, sd.PI_ID, count(*) AS leave_days FROM ld JOIN sd ON ld.LEAVE_DT = sd.CAL_DT GROUP BY 1, 2"""

CAPACITY_VS_EFFORT_SQL = Q.with_ctes(Q.TYPED, Q.calendar(), Q.CREDIT, CAPACITY) + """,
sd AS (SELECT DISTINCT PI_ID, CAL_DT FROM calendar WHERE PI_ID IS NOT NULL),
days AS (
  SELECT c.DEV_ID, sd.PI_ID, count(*) AS work_days, count(*) FILTER (WHERE c.ON_LEAVE_FLG) AS leave_days
  FROM capacity c JOIN sd ON c.WORK_DT = sd.CAL_DT GROUP BY 1, 2),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TCK_ID, PI_RP_ID
                     ORDER BY UPD_DT DESC, STR_PNT DESC, DEV_ID DESC, PRN_ID DESC, PI_ID DESC,
                              CMP_DT DESC NULLS LAST, PRN_FLG DESC) rn FROM fact) WHERE rn = 1),
done AS (
  SELECT DEV_ID, substr(PI_RP_ID, 5) AS PI_ID, sum(STR_PNT) AS done_points
  FROM one WHERE CMP_DT IS NOT NULL AND starts_with(PI_RP_ID, 'DDE ') GROUP BY 1, 2)
SELECT d.DEV_ID, d.PI_ID, d.work_days, d.leave_days, COALESCE(x.done_points, 0.0) AS done_points
FROM days d LEFT JOIN done x ON d.DEV_ID = x.DEV_ID AND d.PI_ID = x.PI_ID
WHERE d.work_days > 0"""
