"""Gold star schema: typed, NOT NULL-checked tables for the BI layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings
from sprintlake.operators.latest import latest_by
from sprintlake.plans.dimensions import valid_roster

# Latest-version order of the gold tables: update time, then status, points, developer.
GOLD_ORDER = ["UPD_DT", "TCK_STS", "STR_PNT", "DEV_ID"]

NOT_NULL = {
    "gold_fct_dev_effort": ["DEV_ID", "TCK_ID", "PI_ID"],
    "gold_dim_ticket": ["TCK_ID"],
    "gold_dim_developer": ["DEV_ID"],
    "gold_dim_sprint_date": ["PI_ID"],
}


def gold_fct_dev_effort(rows: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Latest typed row of each (ticket, listed sprint), with its completion time."""
    latest = latest_by(rows, ["TCK_ID", "PI_ID"], GOLD_ORDER, keep=GOLD_ORDER)
    return latest.select(
        "DEV_ID", "TCK_ID", "TCK_STS", "PI_ID", "UPD_DT",
        F.when(F.col("TCK_STS") == s.done_status, F.col("UPD_DT")).alias("CMP_DT"),
        "STR_PNT",
    )


def gold_dim_ticket(rows: DataFrame) -> DataFrame:
    """One row per ticket from its latest typed row; UPD_DT as a date."""
    latest = latest_by(rows, ["TCK_ID"], GOLD_ORDER)
    return latest.select("TCK_ID", "TCK_NM", "PRN_ID", "TCK_STS", "STR_DT", F.to_date("UPD_DT").alias("UPD_DT"))


def gold_dim_developer(roster: DataFrame, as_of: dt.date | None = None, s: Settings = DEFAULTS) -> DataFrame:
    """Distinct developer rows with project end date and a current flag as of `as_of`."""
    as_of = F.lit(as_of or s.as_of)
    start = F.coalesce("PROJECT_START_DATE", F.lit(s.sentinel_date))
    end = F.col("PJC_END_DT")
    current = (start <= as_of) & (end.isNull() | (end >= as_of))
    return valid_roster(roster).select(
        F.col("JIRA_ID").alias("DEV_ID"),
        F.coalesce("ENGLISH_NAME", F.lit(s.undefined)).alias("ENG_NM"),
        F.col("Name").alias("VIE_NM"),
        F.coalesce("SPOKE_NAME", F.lit(s.undefined)).alias("SPK_NM"),
        start.alias("PJC_SRT_DT"),
        end.alias("PJC_END_DT"),
        F.coalesce(current, F.lit(False)).alias("CUR_FLG"),
    ).distinct()


def gold_dim_sprint_date(calendar: DataFrame) -> DataFrame:
    return calendar.select("PI_ID", "PI_NUM", "ITR_ID", "STR_DT", "END_DT", "CAL_DT", "ACT_FLG")
