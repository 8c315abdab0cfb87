"""Gold publishing jobs: four NOT NULL-checked tables, each with a view of the same content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlake.jobs import sql as Q
from sprintlake.jobs.core import Sources, stored
from sprintlake.plans import gold as G
from sprintlake.plans.dimensions import valid_roster
from sprintlake.sources.tables import check_not_null, publish_view, replace_counted


TABLES = ("gold_fct_dev_effort", "gold_dim_ticket", "gold_dim_developer", "gold_dim_sprint_date")


def _publish(spark: SparkSession, source_dir: str, names: Sequence[str]) -> dict[str, tuple[DataFrame, int]]:
    """Check the key columns of the inputs, then compute and write each table once and publish its view.

    Returns each table with its number of rows. Picking a latest row or renaming a column cannot make a key NULL, so the keys of the typed rows, the
    valid roster lines and the calendar settle the check before anything is written.
    """
    src = Sources(spark, source_dir, stage=True)
    calendar = src.calendar()
    inputs = {
        "gold_fct_dev_effort": lambda: src.typed().select("DEV_ID", "TCK_ID", "PI_ID"),
        "gold_dim_ticket": lambda: src.typed().select("TCK_ID"),
        "gold_dim_developer": lambda: valid_roster(src.table("developer_roster")).select(F.col("JIRA_ID").alias("DEV_ID")),
        "gold_dim_sprint_date": lambda: calendar.select("PI_ID"),
    }
    for name in names:
        check_not_null(inputs[name](), G.NOT_NULL[name], name)
    build = {
        "gold_fct_dev_effort": lambda: G.gold_fct_dev_effort(src.typed()),
        "gold_dim_ticket": lambda: G.gold_dim_ticket(src.typed()),
        "gold_dim_developer": lambda: G.gold_dim_developer(src.table("developer_roster")),
        "gold_dim_sprint_date": lambda: G.gold_dim_sprint_date(calendar),
    }
    written = {name: replace_counted(build[name](), stored(spark, source_dir, "gold", name)) for name in names}
    for name, (table, _) in written.items():
        publish_view(table, name)
    return written


def gold_fct_dev_effort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of each ticket in each listed sprint, checked and written as the gold fact."""
    return _publish(spark, source_dir, ["gold_fct_dev_effort"])["gold_fct_dev_effort"][0]


def gold_dim_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per ticket from its latest version, checked and written as the gold ticket table."""
    return _publish(spark, source_dir, ["gold_dim_ticket"])["gold_dim_ticket"][0]


def gold_dim_developer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Developers with project end date and current flag, checked and written."""
    return _publish(spark, source_dir, ["gold_dim_developer"])["gold_dim_developer"][0]


def gold_dim_sprint_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sprint calendar, checked and written as the gold calendar."""
    return _publish(spark, source_dir, ["gold_dim_sprint_date"])["gold_dim_sprint_date"][0]


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("null_keys", T.LongType()),
    ]
)


def gold_star_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and write all four gold tables with their views; report rows and NULL keys.

    Every table is checked before any is written, so a NULL key leaves the gold
    layer untouched.
    """
    written = _publish(spark, source_dir, TABLES)
    return spark.createDataFrame([(name, rows, 0) for name, (_, rows) in written.items()], REPORT_SCHEMA)


GOLD_ORDER_SQL = "UPD_DT DESC, TCK_STS DESC, STR_PNT DESC, DEV_ID DESC"

GOLD_FCT_DEV_EFFORT_SQL = Q.with_ctes(Q.TYPED) + f"""
SELECT DEV_ID, TCK_ID, TCK_STS, PI_ID, UPD_DT, CASE WHEN TCK_STS = 'Done' THEN UPD_DT END AS CMP_DT, STR_PNT
FROM (SELECT *, row_number() OVER (PARTITION BY TCK_ID, PI_ID ORDER BY {GOLD_ORDER_SQL}) AS rn FROM typed)
WHERE rn = 1"""

GOLD_DIM_TICKET_SQL = Q.with_ctes(Q.TYPED) + f"""
SELECT TCK_ID, TCK_NM, PRN_ID, TCK_STS, STR_DT, CAST(UPD_DT AS DATE) AS UPD_DT
FROM (SELECT *, row_number() OVER (PARTITION BY TCK_ID ORDER BY {GOLD_ORDER_SQL}, PRN_ID DESC, PI_ID DESC,
                                   ASN_NM DESC, TCK_NM DESC, TCK_TP DESC, STR_DT DESC, END_DT DESC) AS rn
      FROM typed)
WHERE rn = 1"""

GOLD_DIM_DEVELOPER_SQL = """
SELECT DISTINCT JIRA_ID AS DEV_ID, COALESCE(ENGLISH_NAME, 'Undefined') AS ENG_NM, Name AS VIE_NM,
       COALESCE(SPOKE_NAME, 'Undefined') AS SPK_NM,
       COALESCE(PROJECT_START_DATE, DATE '1900-01-01') AS PJC_SRT_DT, PJC_END_DT,
       COALESCE(COALESCE(PROJECT_START_DATE, DATE '1900-01-01') <= DATE '2025-06-16'
                AND (PJC_END_DT IS NULL OR PJC_END_DT >= DATE '2025-06-16'), false) AS CUR_FLG
FROM developer_roster WHERE JIRA_ID IS NOT NULL AND JIRA_ID <> ''"""

GOLD_DIM_SPRINT_DATE_SQL = Q.with_ctes(Q.calendar()) + """
SELECT PI_ID, PI_NUM, ITR_ID, STR_DT, END_DT, CAL_DT, ACT_FLG FROM calendar"""

GOLD_STAR_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows, CAST(0 AS BIGINT) AS null_keys"
    for name, sql in [
        ("gold_fct_dev_effort", GOLD_FCT_DEV_EFFORT_SQL),
        ("gold_dim_ticket", GOLD_DIM_TICKET_SQL),
        ("gold_dim_developer", GOLD_DIM_DEVELOPER_SQL),
        ("gold_dim_sprint_date", GOLD_DIM_SPRINT_DATE_SQL),
    ]
)
