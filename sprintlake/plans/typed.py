"""Silver input: typed ticket rows, one per version and listed sprint.

Renames and types the history's text, fills sentinels before the explode (so a
ticket without sprint keeps a row under 'Undefined'), splits the sprint list
and drops keyless rows. Pure projection and generation: no shuffle beyond the
history it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings
from sprintlake.functions.parse import ntz, parse_date, parse_points, sentinel_date, timestamp_or_sentinel

TYPED_COLUMNS = [
    "TCK_ID", "PRN_ID", "DEV_ID", "PI_ID", "ASN_NM", "TCK_NM", "TCK_TP", "TCK_STS",
    "STR_PNT", "STR_DT", "END_DT", "UPD_DT",
]


def typed_versions(history: DataFrame, s: Settings = DEFAULTS, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per history row with a key, sprint list still unsplit (column SPRINTS).

    A history restricted to some columns gives the typed columns that stem from them. Columns in `keep` are
    passed on as they are.
    """
    texts = {
        "parent_key": "PRN_ID", "assignee_account_id": "DEV_ID", "sprint": "SPRINTS", "assignee": "ASN_NM",
        "summary": "TCK_NM", "issue_type": "TCK_TP", "status": "TCK_STS",
    }
    typed = {
        "story_points": F.coalesce(parse_points("story_points"), F.lit(0.0)).alias("STR_PNT"),
        "issue_start_date": F.coalesce(parse_date("issue_start_date"), sentinel_date(s)).alias("STR_DT"),
        "issue_end_date": timestamp_or_sentinel("issue_end_date", s).alias("END_DT"),
    }
    return history.where(F.col("issue_key").isNotNull()).select(
        F.col("issue_key").alias("TCK_ID"),
        *(F.coalesce(c, F.lit(s.undefined)).alias(name) for c, name in texts.items() if c in history.columns),
        *(column for c, column in typed.items() if c in history.columns),
        timestamp_or_sentinel("updated", s).alias("UPD_DT"),
        *keep,
    )


def ticket_sprint_rows(history: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Typed rows: one per history row with a key and per ';'-separated sprint token.

    Tokens are not trimmed; empty tokens (a trailing ';') and repeats are kept.
    """
    v = typed_versions(history, s)
    listed = v.withColumn("PI_ID", F.explode(F.split(F.col("SPRINTS"), ";", -1)))
    return listed.select(*(c for c in TYPED_COLUMNS if c in listed.columns))


def history_versions(history: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """History rows with a key and a parseable update time (the sentinel left out), typed.

    Adds UPD_DT and STR_PNT (points parsed, 0 otherwise) to the raw columns; the
    input of the version analytics.
    """
    return (
        history.where(F.col("issue_key").isNotNull())
        .withColumn("UPD_DT", timestamp_or_sentinel(F.col("updated"), s))
        .where(F.col("UPD_DT") != ntz(s.sentinel_ts))
        .withColumn("STR_PNT", F.coalesce(parse_points(F.col("story_points")), F.lit(0.0)))
    )
