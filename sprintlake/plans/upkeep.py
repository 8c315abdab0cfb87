"""The product report, kept current export by export, with a log of the published figures each export changed.

Every figure is a sum over tickets, so an export changes it by what its tickets count for afterwards, less what
they counted for before. What a ticket counts for can only change at exports that hold the ticket or one of its
children. Those moments are worked out for any number of exports in one pass: a first load takes the whole
backlog at once, and a weekly one only the tickets that the new export can reach.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings
from sprintlake.operators.latest import latest_by
from sprintlake.plans import dimensions as D
from sprintlake.plans import effort as E
from sprintlake.plans.history import EFFORT_SOURCE_COLUMNS, PAIR, export_dates
from sprintlake.plans.reports import normalised_products
from sprintlake.plans.typed import typed_versions
from sprintlake.sources.tables import EmptyExtractError, VersionedTable

GROUP = ["PRODUCT", "PI_NUM"]
FIGURES = ["points", "done_points", "tickets"]
# Sums of points are exact to six decimals, so taking a contribution back leaves no rounding error behind.
POINTS = "decimal(28,6)"


def versions_over_time(exports: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Typed ticket versions with the exports between which the history held them: from `since` until before `until`.

    A version stays (`until` is NULL) unless a later export holds the same ticket and update text with other values.
    """
    rows = exports.where(F.col("issue_key").isNotNull()).select("export_date", *PAIR, *EFFORT_SOURCE_COLUMNS)
    rows = latest_by(rows, [*PAIR, "export_date"], EFFORT_SOURCE_COLUMNS)
    in_order = Window.partitionBy(*PAIR).orderBy("export_date")
    values = F.struct(*EFFORT_SOURCE_COLUMNS)
    changed = rows.withColumn("_new", ~values.eqNullSafe(F.lag(values).over(in_order))).where("_new")
    held = changed.withColumns({"since": F.col("export_date"), "until": F.lead("export_date").over(in_order)})
    return typed_versions(held, s, keep=["since", "until"])


def greatest_over_time(rows: DataFrame, keys: Sequence[str], value: Column, dates: Sequence[dt.date]) -> DataFrame:
    """The greatest `value` per key among the rows held at a time, at every export (`at`) where it can change.

    NULL where no row is held. Rows that stay need a running maximum only; one that was replaced is spread over the
    exports that held it, mostly one or two. Rows of a key are first reduced to one per export, so a key with very
    many rows does not burden one task.
    """
    stays = F.col("until").isNull()
    moments = F.filter(F.lit(list(dates)), lambda d: d.between(F.col("since"), F.col("until")))
    spread = rows.withColumns({"_value": value, "at": F.explode(F.when(stays, F.array("since")).otherwise(moments))})
    per_export = spread.groupBy(*keys, "at").agg(
        F.max(F.when(stays, F.col("_value"))).alias("_stays"),
        F.max(F.when(F.col("at") < F.col("until"), F.col("_value"))).alias("_passes"),
    )
    so_far = F.max("_stays").over(Window.partitionBy(*keys).orderBy("at"))
    return per_export.select(*keys, "at", F.greatest(so_far, "_passes").alias("value"))


def _last(column: str, keys: Sequence[str]) -> Column:
    return F.last(column, ignorenulls=True).over(Window.partitionBy(*keys).orderBy("at"))


def reportable_over_time(versions: DataFrame, dates: Sequence[dt.date], s: Settings = DEFAULTS) -> DataFrame:
    """Exports at which a ticket enters or leaves the report as a whole: by its latest status, or as a parent."""
    status = greatest_over_time(versions, ["TCK_ID"], F.struct("UPD_DT", "TCK_STS"), dates)
    children = versions.where(F.col("PRN_ID") != s.undefined).select(F.col("PRN_ID").alias("TCK_ID"), "since", "until")
    parent = greatest_over_time(children, ["TCK_ID"], F.lit(True), dates)
    both = status.select("TCK_ID", "at", (~F.col("value.TCK_STS").isin(*s.excluded_statuses)).alias("_open"),
                         F.lit(None).cast("boolean").alias("_parent"))
    both = both.union(parent.select("TCK_ID", "at", F.lit(None).cast("boolean"), F.col("value").isNotNull()))
    both = both.groupBy("TCK_ID", "at").agg(F.max("_open").alias("_open"), F.max("_parent").alias("_parent"))
    counts = F.coalesce(_last("_open", ["TCK_ID"]), F.lit(False)) & ~F.coalesce(_last("_parent", ["TCK_ID"]), F.lit(False))
    before = F.lag("counts", 1, False).over(Window.partitionBy("TCK_ID").orderBy("at"))
    return both.select("TCK_ID", "at", counts.alias("counts")).withColumn("_before", before).where(
        "counts <> _before").select("TCK_ID", "at", "counts")


def product_changes(exports: DataFrame, dates: Sequence[dt.date], developers: DataFrame, calendar: DataFrame,
                    products: DataFrame, s: Settings = DEFAULTS, tickets: DataFrame | None = None) -> DataFrame:
    """By how much each export changes the figures of each product and increment.

    `exports` holds every export of the tickets concerned and of their children; `tickets` (TCK_ID) names those
    concerned, if not all.
    """
    versions = versions_over_time(exports, s)
    reportable = reportable_over_time(versions, dates, s)
    if tickets is not None:
        versions, reportable = (df.join(tickets, "TCK_ID", "left_semi") for df in (versions, reportable))
    listed = versions.withColumn("PI_ID", F.explode(F.split("SPRINTS", ";", -1)))
    credited = E.with_reporting_sprint(listed, calendar, s).where(F.col("PI_RP_ID") != s.undefined)
    credited = credited.join(developers.select("DEV_ID").distinct(), "DEV_ID", "left_semi")
    per_sprint = ["TCK_ID", "PI_RP_ID"]
    done = F.col("TCK_STS") == s.done_status
    work = greatest_over_time(credited, per_sprint, F.struct("UPD_DT", "STR_PNT", done.alias("done")), dates)
    work = work.select(*per_sprint, "at", F.struct(
        F.col("value").isNotNull().alias("held"), F.col("value.STR_PNT").try_cast(POINTS).alias("points"), "value.done",
    ).alias("work"), F.lit(None).cast("boolean").alias("counts"))
    switches = reportable.join(work.select(*per_sprint).distinct(), "TCK_ID")
    moments = work.unionByName(switches, allowMissingColumns=True).groupBy(*per_sprint, "at").agg(
        F.max("work").alias("work"), F.max("counts").alias("counts"))
    moments = moments.select(*per_sprint, "at", _last("work", per_sprint).alias("work"), _last("counts", per_sprint).alias("counts"))

    there = F.coalesce(F.col("counts") & F.col("work.held"), F.lit(False))
    no_points = F.lit(0).cast(POINTS)
    share = moments.select(
        *per_sprint, "at", there.cast("int").alias("held"),
        F.when(there, F.coalesce("work.points", no_points)).otherwise(no_points).alias("points"),
        F.when(there & F.col("work.done"), F.coalesce("work.points", no_points)).otherwise(no_points).alias("done_points"),
    )
    in_order = Window.partitionBy(*per_sprint).orderBy("at")
    parts = ["held", "points", "done_points"]
    share = share.select(*per_sprint, "at", *(
        (F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0))).alias(c) for c in parts))

    increments = E.sprint_lookup(calendar, s).groupBy("_rp").agg(F.max("PI_NUM").alias("PI_NUM"))
    share = share.join(F.broadcast(increments), share["PI_RP_ID"] == increments["_rp"])
    share = share.groupBy("TCK_ID", "PI_NUM", "at").agg(*(F.sum(c).alias(c) for c in parts))
    # A ticket counts once per increment, in however many of its sprints it is reported.
    sprints = F.sum("held").over(Window.partitionBy("TCK_ID", "PI_NUM").orderBy("at"))
    share = share.withColumn("_sprints", sprints)
    ticket = (F.col("_sprints") > 0).cast("int") - (F.col("_sprints") - F.col("held") > 0).cast("int")
    share = share.withColumn("tickets", ticket).where("points <> 0 OR done_points <> 0 OR tickets <> 0")
    return share.join(products, "TCK_ID").groupBy(*GROUP, F.col("at").alias("export_date")).agg(
        *(F.sum(c).alias(c) for c in FIGURES))


def figures_over_time(changes: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """The figures of each changed group before and after each export, starting from a stored `report`.

    A group without tickets is not in the report: its figures are NULL. Exports that leave a group as it was are left out.
    """
    if report is not None:
        start = report.select(F.lit(None).cast("date").alias("export_date"), *GROUP,
                              *(F.col(c).cast(changes.schema[c].dataType).alias(c) for c in FIGURES))
        changes = changes.unionByName(start)
    so_far = Window.partitionBy(*GROUP).orderBy(F.col("export_date").asc_nulls_first())
    sums = changes.select("export_date", *GROUP, *(F.sum(c).over(so_far).alias(f"_new_{c}") for c in FIGURES),
                          *(F.col(c).alias(f"_by_{c}") for c in FIGURES))

    def figure(c: str, old: bool) -> Column:
        before = F.lit(1 if old else 0)
        there = F.col("_new_tickets") - before * F.col("_by_tickets") > 0
        value = F.col(f"_new_{c}") - before * F.col(f"_by_{c}")
        return F.when(there, value.cast("bigint" if c == "tickets" else "double")).alias(f"{'old' if old else 'new'}_{c}")

    log = sums.where("export_date IS NOT NULL").select("export_date", *GROUP, *(figure(c, old) for c in FIGURES for old in (True, False)))
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in FIGURES]
    return log.where(~(same[0] & same[1] & same[2]))


def reach(exports: DataFrame, pending: Sequence[dt.date]) -> tuple[DataFrame, DataFrame]:
    """Tickets whose figures the `pending` exports can change, and all export rows that decide about them.

    These are the tickets in them and all parents that those tickets ever named.
    """
    own = exports.where(F.col("export_date").isin(*pending) & F.col("issue_key").isNotNull()).select("issue_key").distinct()
    parents = exports.join(own, "issue_key", "left_semi").where("parent_key IS NOT NULL").select("parent_key")
    tickets = own.union(parents).distinct().withColumnRenamed("issue_key", "TCK_ID")
    children = exports.join(tickets, exports["parent_key"] == tickets["TCK_ID"], "left_semi").select("issue_key")
    needed = tickets.union(children).distinct()
    return tickets, exports.join(needed, exports["issue_key"] == needed["TCK_ID"], "left_semi")


class ProductReport:
    """The stored product report at `root` and the log of what every export changed in it."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULTS):
        self.spark, self.s = spark, settings
        self.table = VersionedTable(spark, root)

    def _part(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table.path(self.table.current_version(), name))

    def read(self) -> DataFrame:
        """PRODUCT, PI_NUM, points, done_points and tickets, after the latest export."""
        return self._part("report")

    def changes(self) -> DataFrame:
        """One row per export and group whose figures it changed, with the figures before and after."""
        commits = self.table.commits()
        full = max(i for i, c in enumerate(commits) if c["kind"] == "full")
        return self.spark.read.parquet(*(self.table.path(c["version"], "changes") for c in commits[full:]))

    def update(self, exports: DataFrame, roster: DataFrame, periods: DataFrame, ticket_product: DataFrame) -> list[dt.date]:
        """Take the exports that the report lacks, in date order; returns their dates.

        `exports` holds all exports so far. Report and log are replaced together, so a stopped update can be repeated,
        and a finished one changes nothing. An export dated before one already taken, or another roster, period
        sheet or product map, changes figures of the past: then report and log are built anew.
        """
        dates = export_dates(exports)
        if not dates:
            raise EmptyExtractError("no export holds any rows")
        developers, calendar = D.dim_developer(roster, self.s).select("DEV_ID").distinct(), D.dim_sprint_date(periods, s=self.s)
        products = normalised_products(ticket_product)
        sheets = self.spark.createDataFrame(
            [(i, df.distinct().agg(F.bit_xor(F.xxhash64(*df.columns))).first()[0])
             for i, df in enumerate((developers, calendar, products))], "sheet int, digest long")
        taken = self.table.committed_exports() if self.table.exists() else set()
        pending = [d for d in dates if d not in taken]
        anew = not taken or any(d < max(taken) for d in pending) or not self._part("sheets").exceptAll(sheets).isEmpty()
        if anew:
            pending, report, tickets = dates, None, None
        elif not pending:
            return []
        else:
            report = self.read()
            tickets, exports = reach(exports, pending)
        by = product_changes(exports, dates, developers, calendar, products, self.s, tickets)
        log = figures_over_time(by.where(F.col("export_date") >= F.lit(pending[0])), report)
        version = self.table.new_version()
        log.write.parquet(self.table.path(version, "changes"))
        log = self.spark.read.parquet(self.table.path(version, "changes"))
        now = latest_by(log, GROUP, ["export_date"], keep=["export_date", *(f"new_{c}" for c in FIGURES)])
        rows = now.where("new_tickets IS NOT NULL").select(*GROUP, *(F.col(f"new_{c}").alias(c) for c in FIGURES))
        if report is not None:
            same_group = report["PRODUCT"].eqNullSafe(now["PRODUCT"]) & report["PI_NUM"].eqNullSafe(now["PI_NUM"])
            rows = rows.unionByName(report.join(now, same_group, "left_anti"))
        rows.write.parquet(self.table.path(version, "report"))
        sheets.write.parquet(self.table.path(version, "sheets"))
        self.table.commit(version, "full" if anew else "change", pending, rows=-1)
        return pending
