"""Reports over the star: effort, status, products, capacity and leave.

Every report reduces its input with partial-aggregating groupBys before any
join; the only broadcasts are of the sprint calendar, which holds one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings
from sprintlake.functions.parse import is_weekday, ntz, week_start
from sprintlake.operators.latest import latest_by
from sprintlake.plans.gold import GOLD_ORDER


def _done_points(points="STR_PNT", done="CMP_DT"):
    return F.coalesce(F.sum(F.when(F.col(done).isNotNull(), F.col(points))), F.lit(0.0))


def effort_by_developer(wide: DataFrame) -> DataFrame:
    """Effort per developer within iteration within PI, with subtotals up to a grand total.

    One row per (ticket, reporting sprint, developer name) first: its latest
    update, ties to the greatest points. Then a rollup; `level` counts the
    rolled-up columns (0 = per developer ... 3 = overall).
    """
    one = latest_by(wide, ["TCK_ID", "PI_RP_ID", "DEV_NM"], ["UPD_DT", "STR_PNT"])
    agg = one.rollup("PI_NUM", "ITR_ID", "DEV_NM").agg(
        F.grouping_id().alias("_g"),
        F.countDistinct("TCK_ID").alias("tickets"),
        F.sum("STR_PNT").alias("points"),
        _done_points().alias("done_points"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return agg.select("PI_NUM", "ITR_ID", "DEV_NM", level.cast("int").alias("level"), "tickets", "points",
                      "done_points")


def status_by_iteration(gold_fact: DataFrame) -> DataFrame:
    """Tickets and points per listed sprint and status bucket, cancelled and backlog included."""
    st = F.col("TCK_STS")
    bucket = F.when(st.isin("Done", "TO DO", "Backlog", "Cancelled"), st).otherwise(F.lit("In Progress"))
    return gold_fact.groupBy("PI_ID", bucket.alias("status")).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("STR_PNT").alias("points")
    )


def ticket_product_pairs(ticket_product: DataFrame) -> DataFrame:
    return ticket_product.where(F.col("PRD_NM").isNotNull()).select("TCK_ID", "PRD_NM").distinct()


def normalised_products(ticket_product: DataFrame) -> DataFrame:
    """Distinct (TCK_ID, PRODUCT) with the product's name trimmed and in upper case."""
    named = ticket_product.where(F.col("PRD_NM").isNotNull())
    return named.select("TCK_ID", F.upper(F.trim("PRD_NM")).alias("PRODUCT")).distinct()


def weekly_product_status(rows: DataFrame, ticket_product: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Tickets per product, week and status from each ticket's latest row in each week."""
    dated = rows.where(F.col("UPD_DT") > ntz(s.sentinel_ts)).withColumn(
        "week", week_start("UPD_DT")
    )
    latest = latest_by(dated, ["TCK_ID", "week"], GOLD_ORDER, keep=["TCK_STS"])
    joined = latest.join(ticket_product_pairs(ticket_product), "TCK_ID")
    return joined.groupBy("PRD_NM", "week", "TCK_STS").agg(F.countDistinct("TCK_ID").alias("tickets"))


def velocity_by_spoke(wide: DataFrame) -> DataFrame:
    """Completed points per spoke, PI and iteration."""
    done = wide.where(F.col("CMP_DT").isNotNull())
    one = latest_by(done, ["TCK_ID", "PI_RP_ID", "SPK_NM"], ["UPD_DT", "STR_PNT"])
    return one.groupBy("SPK_NM", "PI_NUM", "ITR_ID").agg(
        F.sum("STR_PNT").alias("done_points"), F.countDistinct("TCK_ID").alias("tickets")
    )


def product_sprint_effort(wide: DataFrame, ticket_product: DataFrame) -> DataFrame:
    """Reported and completed points per product (trimmed, upper-cased name) and PI.

    A ticket counts per sprint as its latest update has it; ties go to more points, then to completed work.
    """
    one = latest_by(wide, ["TCK_ID", "PI_RP_ID"], ["UPD_DT", "STR_PNT", "CMP_DT"])
    return one.join(normalised_products(ticket_product), "TCK_ID").groupBy("PRODUCT", "PI_NUM").agg(
        F.sum("STR_PNT").alias("points"),
        _done_points().alias("done_points"),
        F.countDistinct("TCK_ID").alias("tickets"),
    )


def sprint_days(calendar: DataFrame) -> DataFrame:
    """Distinct (PI_ID, CAL_DT) of the calendar: which days belong to which sprint."""
    return calendar.where(F.col("PI_ID").isNotNull()).select("PI_ID", "CAL_DT").distinct()


def developer_leave_days(leave: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Distinct weekday leave days per developer and sprint."""
    days = (
        leave.where(F.col("DEV_ID").isNotNull() & F.col("LEAVE_DT").isNotNull() & is_weekday("LEAVE_DT"))
        .select("DEV_ID", F.col("LEAVE_DT").alias("CAL_DT"))
        .distinct()
    )
    cal = F.broadcast(sprint_days(calendar))
    return days.join(cal, "CAL_DT").groupBy("DEV_ID", "PI_ID").agg(F.count(F.lit(1)).alias("leave_days"))


def capacity_vs_effort(capacity: DataFrame, calendar: DataFrame, fact: DataFrame,
                       s: Settings = DEFAULTS) -> DataFrame:
    """Working and leave days against completed points, per developer and calendar sprint."""
    cal = F.broadcast(sprint_days(calendar))
    days = capacity.join(cal, capacity["WORK_DT"] == cal["CAL_DT"]).groupBy("DEV_ID", "PI_ID").agg(
        F.count(F.lit(1)).alias("work_days"),
        F.count(F.when(F.col("ON_LEAVE_FLG"), 1)).alias("leave_days"),
    )
    one = latest_by(fact, ["TCK_ID", "PI_RP_ID"], ["UPD_DT", "STR_PNT"])
    done = (
        one.where(F.col("CMP_DT").isNotNull() & F.col("PI_RP_ID").startswith(s.sprint_prefix))
        .groupBy("DEV_ID", F.substr("PI_RP_ID", F.lit(len(s.sprint_prefix) + 1)).alias("PI_ID"))
        .agg(F.sum("STR_PNT").alias("done_points"))
    )
    return days.where(F.col("work_days") > 0).join(done, ["DEV_ID", "PI_ID"], "left").select(
        "DEV_ID", "PI_ID", "work_days", "leave_days", F.coalesce("done_points", F.lit(0.0)).alias("done_points")
    )
