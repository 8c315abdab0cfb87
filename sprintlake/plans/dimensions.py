"""Silver dimensions: tickets, developers, the sprint calendar, products and capacity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings
from sprintlake.functions.parse import is_weekday, previous_increment
from sprintlake.operators.joins import expand_days

TICKET_ATTRS = ["TCK_ID", "PRN_ID", "TCK_NM", "TCK_STS", "STR_DT", "END_DT"]


def dim_ticket(rows: DataFrame, count: str = "rows") -> DataFrame:
    """Distinct ticket attribute combinations with the delay flag.

    `count="rows"` flags a ticket with more than one typed row (two versions in
    one sprint count twice); `count="sprints"` needs more than one distinct
    sprint. Rows are counted per combination first, so both sides of the join come
    from one pass over them, and a ticket with very many combinations can be split
    between tasks.
    """
    combos = rows.groupBy(*TICKET_ATTRS).agg(F.count(F.lit(1)).alias("_n"))
    if count == "sprints":
        delayed = rows.groupBy("TCK_ID").agg((F.countDistinct("PI_ID") > 1).alias("DLAY_FLG"))
        return combos.join(delayed, "TCK_ID").select(*TICKET_ATTRS, "DLAY_FLG")
    per_ticket = combos.groupBy("TCK_ID").agg(F.sum("_n").alias("_all"))
    # Using a combination's own count too keeps both sides alike, so Spark computes them once.
    delayed = (F.col("_n") > 1) | (F.col("_all") > 1)
    return combos.join(per_ticket, "TCK_ID").select(*TICKET_ATTRS, delayed.alias("DLAY_FLG"))


def dim_ticket_latest(rows: DataFrame) -> DataFrame:
    """One row per ticket from its latest typed row, with the delay flag.

    Latest: greatest UPD_DT, then TCK_STS, TCK_NM, PRN_ID, STR_DT, END_DT.
    """
    order = ["UPD_DT", "TCK_STS", "TCK_NM", "PRN_ID", "STR_DT", "END_DT"]
    picked = rows.groupBy("TCK_ID").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("p"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return picked.select(
        "TCK_ID",
        *[F.col("p")[c].alias(c) for c in ["PRN_ID", "TCK_NM", "TCK_STS", "STR_DT", "END_DT"]],
        (F.col("n_rows") > 1).alias("DLAY_FLG"),
    )


def valid_roster(roster: DataFrame) -> DataFrame:
    """Roster lines whose JIRA_ID is neither NULL nor empty (ids are not trimmed)."""
    return roster.where(F.col("JIRA_ID").isNotNull() & (F.col("JIRA_ID") != ""))


def dim_developer(roster: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Renamed and filled roster lines; repeated lines stay, date of birth is never output."""
    u = F.lit(s.undefined)
    return valid_roster(roster).select(
        F.col("JIRA_ID").alias("DEV_ID"),
        F.col("Name").alias("VIE_NM"),
        F.coalesce("ENGLISH_NAME", u).alias("ENG_NM"),
        F.coalesce("SPOKE_NAME", u).alias("SPK_NM"),
        F.coalesce("ROLE", u).alias("ROLE"),
        F.coalesce("CLV_START_DATE", F.lit(s.sentinel_date)).alias("CLV_SRT_DT"),
        F.coalesce("PROJECT_START_DATE", F.lit(s.sentinel_date)).alias("PJC_SRT_DT"),
    )


def dim_sprint_date(periods: DataFrame, as_of: dt.date | None = None, s: Settings = DEFAULTS) -> DataFrame:
    """The daily sprint calendar with Extended and Planning Week days folded into iteration 5.

    Each period line generates its own days (no day-in-period join); lines with
    no iteration or a reversed range give none. STR_DT and END_DT widen over the
    output PI_ID, and ACT_FLG tests `as_of` against the widened range.
    """
    as_of = as_of or s.as_of
    itr, num, label = F.col("ITERATION_NUMBER"), F.col("PI_NUMBER"), F.col("PI_Iteration")
    prev = previous_increment(num, s.increment_width)
    last = F.lit(" " + s.last_iteration)
    lines = periods.where(itr.isNotNull())
    days = expand_days(lines, "Start_Date", "End_Date", "CAL_DT")
    relabelled = days.select(
        F.when(itr == s.extended_label, F.concat(num, last))
        .when(itr == s.planning_label, F.concat(prev, last))
        .otherwise(label)
        .alias("PI_ID"),
        F.when(itr == s.planning_label, prev).otherwise(num).alias("PI_NUM"),
        F.when(itr == s.planning_label, F.lit(s.last_iteration)).otherwise(itr).alias("ITR_ID"),
        "CAL_DT",
        "Start_Date",
        "End_Date",
    )
    w = Window.partitionBy("PI_ID")
    widened = relabelled.select(
        "PI_ID", "PI_NUM", "ITR_ID", "CAL_DT",
        F.min("Start_Date").over(w).alias("STR_DT"),
        F.max("End_Date").over(w).alias("END_DT"),
    )
    active = F.coalesce(F.lit(as_of).between(F.col("STR_DT"), F.col("END_DT")), F.lit(False))
    return widened.withColumn("ACT_FLG", active)


def sprint_bounds(calendar: DataFrame) -> DataFrame:
    """One row per calendar sprint: least start and greatest end."""
    return (
        calendar.where(F.col("PI_ID").isNotNull())
        .groupBy("PI_ID")
        .agg(F.min("STR_DT").alias("s"), F.max("END_DT").alias("e"))
    )


def dim_product(catalog: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Distinct (PRD_NM, SPK, PRD_TYPE) with NULL read as 'Undefined'; text kept as is."""
    u = F.lit(s.undefined)
    return catalog.select(
        F.coalesce("PRD_NM", u).alias("PRD_NM"),
        F.coalesce("SPK", u).alias("SPK"),
        F.coalesce("PRD_TYPE", u).alias("PRD_TYPE"),
    ).distinct()


def work_days(calendar: DataFrame) -> DataFrame:
    """Distinct Monday-to-Friday calendar days."""
    return calendar.select(F.col("CAL_DT").alias("WORK_DT")).where(is_weekday("WORK_DT")).distinct()


def dim_capacity(roster: DataFrame, calendar: DataFrame, leave: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Each developer's working days on the project, flagged when on leave.

    A day counts for an id when one of its roster lines covers it (project start
    filled with the sentinel, open end when NULL). Every line's project span is
    clipped to the calendar and expanded to days, then equi-joined to the
    (bounded, broadcast) weekday list: no range join.
    """
    days = work_days(calendar)
    span = calendar.agg(F.min("CAL_DT").alias("lo"), F.max("CAL_DT").alias("hi"))
    lines = valid_roster(roster).select(
        F.col("JIRA_ID").alias("DEV_ID"),
        F.coalesce("ENGLISH_NAME", F.lit(s.undefined)).alias("ENG_NM"),
        F.coalesce("PROJECT_START_DATE", F.lit(s.sentinel_date)).alias("PJC_SRT_DT"),
        F.col("PJC_END_DT"),
    )
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    clipped = lines.select(
        "DEV_ID",
        F.greatest(F.col("PJC_SRT_DT"), lo).alias("a"),
        F.least(F.coalesce(F.col("PJC_END_DT"), hi), hi).alias("b"),
    )
    covered = expand_days(clipped, "a", "b", "WORK_DT").select("DEV_ID", "WORK_DT").distinct()
    on_days = covered.join(F.broadcast(days), "WORK_DT")
    names = lines.groupBy("DEV_ID").agg(F.min("ENG_NM").alias("DEV_NM"))
    off = (
        leave.where(F.col("DEV_ID").isNotNull() & F.col("LEAVE_DT").isNotNull())
        .select("DEV_ID", F.col("LEAVE_DT").alias("WORK_DT"), F.lit(True).alias("ON_LEAVE_FLG"))
        .distinct()
    )
    return (
        on_days.join(names, "DEV_ID")
        .join(off, ["DEV_ID", "WORK_DT"], "left")
        .select("DEV_ID", "DEV_NM", "WORK_DT", F.coalesce("ON_LEAVE_FLG", F.lit(False)).alias("ON_LEAVE_FLG"))
    )
