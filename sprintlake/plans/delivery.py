"""Planned against delivered work: sprint commitments, rows that reports leave out, work during leave, reach of products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings
from sprintlake.functions.parse import is_weekday, week_start
from sprintlake.operators.joins import overlapping_days
from sprintlake.operators.sequence import ordered_neighbors
from sprintlake.plans.analytics import VERSION_ORDER
from sprintlake.plans.effort import parent_ids
from sprintlake.plans.flow import ticket_products

# Buckets of HyperLogLog sketches: 2^14 keep the usual error below 1 %.
SKETCH_BITS = 14


def _with_end(versions: DataFrame) -> DataFrame:
    """Versions with `ends`, the time of the ticket's next version, without those that never held."""
    n = ordered_neighbors(versions, "issue_key", VERSION_ORDER, F.to_date("UPD_DT"), ["UPD_DT"])
    return n.withColumnRenamed("next_UPD_DT", "ends").where(F.col("ends").isNull() | (F.col("ends") > F.col("UPD_DT")))


def sprint_plan(versions: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """(PI_ID, TCK_ID, DEV_ID, STR_PNT): open tickets listed for a sprint at the end of its first day.

    An as-of join of every ticket with every sprint's start. Only a version that lists the sprint can put the
    ticket on its plan, so versions meet the sprints they list instead of all, and a version counts if it held
    when the first day ended.
    """
    starts = calendar.where(F.col("PI_ID").isNotNull()).groupBy("PI_ID").agg(
        (F.min("STR_DT") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz").alias("fixed")
    ).withColumn("label", F.concat(F.lit(s.sprint_prefix), "PI_ID"))
    closed = F.coalesce(F.col("status").isin(s.done_status, "Cancelled"), F.lit(False))
    listed = _with_end(versions.select("issue_key", "UPD_DT", "status", "summary", "updated", "sprint",
                                       "assignee_account_id", "STR_PNT"))
    labels = F.explode(F.array_distinct(F.split("sprint", ";", -1)))
    return (
        listed.where(~closed).select("*", labels.alias("label")).join(starts, "label")
        .where((F.col("UPD_DT") < F.col("fixed")) & (F.col("ends").isNull() | (F.col("ends") >= F.col("fixed"))))
        .select("PI_ID", F.col("issue_key").alias("TCK_ID"), F.col("assignee_account_id").alias("DEV_ID"), "STR_PNT")
    )


def sprint_commitment_accuracy(plan: DataFrame, typed: DataFrame, fact: DataFrame, developers: DataFrame,
                               s: Settings = DEFAULTS) -> DataFrame:
    """Share of the points planned at a sprint's start that were completed in it, per team.

    Parent tickets are left out. A ticket counts once in each team of its assignee, and in none without one.
    """
    parents = parent_ids(typed, s).withColumnRenamed("_parent", "TCK_ID")
    done = fact.where(F.col("CMP_DT").isNotNull() & (F.col("PI_RP_ID") != s.undefined)).select(
        "TCK_ID", F.substr("PI_RP_ID", F.lit(len(s.sprint_prefix) + 1)).alias("PI_ID"), F.lit(True).alias("_done")
    ).distinct()
    teams = developers.select("DEV_ID", "SPK_NM").distinct()
    judged = plan.join(parents, "TCK_ID", "left_anti").join(done, ["TCK_ID", "PI_ID"], "left").join(teams, "DEV_ID")
    sums = judged.groupBy("SPK_NM", "PI_ID").agg(
        F.count("*").alias("planned_tickets"), F.sum("STR_PNT").alias("planned_points"),
        F.sum(F.when(F.col("_done"), F.col("STR_PNT")).otherwise(0.0)).alias("completed_points"),
    )
    share = F.when(F.col("planned_points") != 0, F.col("completed_points") / F.col("planned_points"))
    return sums.withColumn("accuracy", share)


def report_reconciliation(fact: DataFrame, tickets_latest: DataFrame, developers: DataFrame,
                          s: Settings = DEFAULTS) -> DataFrame:
    """Every fact row once, as reported or with the first reason that keeps it out of the wide table."""
    latest = tickets_latest.select("TCK_ID", F.col("TCK_STS").alias("_latest"))
    known = developers.select("DEV_ID", F.lit(True).alias("_known")).distinct()
    outcome = (
        F.when(F.col("_latest").isin(*s.excluded_statuses), "status")
        .when(F.col("PI_RP_ID") == s.undefined, "sprint")
        .when(F.col("PRN_FLG"), "parent")
        .when(F.col("_known").isNull(), "roster")
        .otherwise("reported")
    )
    return fact.join(latest, "TCK_ID", "left").join(known, "DEV_ID", "left").groupBy("PI_ID", outcome.alias("outcome")).agg(
        F.count("*").alias("rows"), F.countDistinct("TCK_ID").alias("tickets")
    )


def work_during_leave(versions: DataFrame, leave: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Tickets in progress on their assignee's leave days (Mondays to Fridays), with how many and which."""
    waiting = F.coalesce(F.col("status").isin(s.done_status, "TO DO", *s.excluded_statuses), F.lit(False))
    held = _with_end(versions.select("issue_key", "UPD_DT", "status", "summary", "updated", "assignee_account_id")).where(
        ~waiting & F.col("assignee_account_id").isNotNull()
    ).select(
        F.col("assignee_account_id").alias("DEV_ID"), "issue_key", F.to_date("UPD_DT").alias("from_day"),
        F.to_date(F.col("ends") - F.expr("INTERVAL 1 MICROSECOND")).alias("to_day"),
    )
    away = leave.where(F.col("DEV_ID").isNotNull() & F.col("LEAVE_DT").isNotNull() & is_weekday("LEAVE_DT")).select(
        "DEV_ID", F.col("LEAVE_DT").alias("day")
    ).distinct()
    return overlapping_days(held, away, "DEV_ID", "from_day", "to_day", "day").groupBy("DEV_ID", "issue_key").agg(
        F.countDistinct("day").alias("leave_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def weekly_ticket_sketches(versions: DataFrame, mapping: DataFrame) -> DataFrame:
    """(PRODUCT, week, tickets): a mergeable sketch of the tickets that got a version in each week."""
    active = versions.select("issue_key", week_start("UPD_DT").alias("week")).distinct()
    return active.join(ticket_products(mapping), "issue_key").groupBy("PRODUCT", "week").agg(
        F.hll_sketch_agg("issue_key", SKETCH_BITS).alias("tickets")
    )


def _joined_spans(*spans: tuple[DataFrame, int]) -> DataFrame:
    """Union of the sketches of several spans, each ending the given number of weeks before the result's week."""
    moved = [sketches.select("PRODUCT", F.date_add("week", 7 * back).alias("week"), "tickets") for sketches, back in spans]
    return reduce(DataFrame.union, moved).groupBy("PRODUCT", "week").agg(F.hll_union_agg("tickets").alias("tickets"))


def tickets_over_any_weeks(weekly: DataFrame) -> DataFrame:
    """Estimated distinct tickets per product over the last 4, 13 and 52 weeks, at every week with any activity.

    Spans are joined from shorter ones, so a week's sketch is copied about a dozen times, not 69 times.
    """
    month = _joined_spans(*((weekly, back) for back in range(4)))
    quarter = _joined_spans((month, 0), (month, 4), (month, 8), (weekly, 12))
    year = _joined_spans(*((quarter, 13 * back) for back in range(4)))
    spans = {"tickets_4w": month, "tickets_13w": quarter, "tickets_52w": year}
    out = weekly.select("week").distinct()
    for name, sketches in reversed(spans.items()):
        found = sketches.select("PRODUCT", "week", F.hll_sketch_estimate("tickets").alias(name))
        out = out.join(found, "week") if name == "tickets_52w" else out.join(found, ["PRODUCT", "week"], "left")
    return out.select("PRODUCT", "week", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in spans))
