"""Silver fact and gold wide table: sprint attribution of ticket updates.

An update counts toward the sprint listed on its row when the row's label is
the project prefix plus a calendar sprint and the update time lies in
[(start + 1 day) 00:00:00, (end + 1 day) cutoff], both ends included. The
sprint bounds are one row per sprint and broadcast: lookups derived from the
calendar never hold more rows than it has days. So attribution is a map-side join
with no shuffle of ticket rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings
from sprintlake.functions.parse import date_at_time, status_bucket
from sprintlake.plans.dimensions import sprint_bounds

FACT_COLUMNS = ["DEV_ID", "TCK_ID", "PRN_ID", "PI_ID", "PI_RP_ID", "UPD_DT", "CMP_DT", "STR_PNT", "PRN_FLG"]
WIDE_COLUMNS = [
    "TCK_ID", "PRN_ID", "PI_RP_ID", "UPD_DT", "CMP_DT", "STR_PNT", "PRN_FLG",
    "DEV_NM", "SPK_NM", "ROLE", "PI_NUM", "ITR_ID", "ACT_FLG", "TCK_STS",
]


def credit_windows(calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per calendar sprint: the ticket-side label and the credited update interval."""
    b = sprint_bounds(calendar)
    return b.select(
        F.concat(F.lit(s.sprint_prefix), F.col("PI_ID")).alias("_label"),
        F.date_add("s", 1).cast("timestamp_ntz").alias("_lo"),
        date_at_time(F.date_add("e", 1), s.cutoff_hour, s.cutoff_minute, s.cutoff_second).alias("_hi"),
    )


def broadcast_credit_windows(calendar: DataFrame, s: Settings = DEFAULTS, close_gap: bool = False) -> DataFrame:
    """Credit windows marked for broadcast; build once and reuse across batches."""
    w = credit_windows(calendar, s)
    if close_gap:
        w = w.withColumn("_lo", F.col("_lo") - F.expr("INTERVAL 1 DAY") + F.make_dt_interval(
            F.lit(0), F.lit(s.cutoff_hour), F.lit(s.cutoff_minute), F.lit(s.cutoff_second)))
    return F.broadcast(w)


def with_reporting_sprint(rows: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS,
                          close_gap: bool = False, windows: DataFrame | None = None) -> DataFrame:
    """Add PI_RP_ID: the row's own sprint when its update is credited to it, else 'Undefined'.

    `close_gap` also credits updates after the cutoff on a sprint's first day,
    which otherwise count toward no sprint. `windows` takes prebuilt
    `broadcast_credit_windows` (same `close_gap`) to skip rebuilding them.
    """
    w = windows if windows is not None else broadcast_credit_windows(calendar, s, close_gap)
    joined = rows.join(w, rows["PI_ID"] == w["_label"], "left")
    if close_gap:
        hit = (F.col("UPD_DT") > F.col("_lo")) & (F.col("UPD_DT") <= F.col("_hi"))
    else:
        hit = F.col("UPD_DT").between(F.col("_lo"), F.col("_hi"))
    credited = F.when(F.col("_label").isNotNull() & hit, F.col("PI_ID")).otherwise(F.lit(s.undefined))
    return joined.withColumn("PI_RP_ID", credited).drop("_label", "_lo", "_hi")


def reporting_sprint(rows: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    return with_reporting_sprint(rows, calendar, s).select("TCK_ID", "PI_ID", "UPD_DT", "PI_RP_ID")


def parent_ids(rows: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Distinct tickets named as parent by some typed row (each parent once)."""
    return rows.where(F.col("PRN_ID") != s.undefined).select(F.col("PRN_ID").alias("_parent")).distinct()


def fct_dev_effort(rows: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """One fact row per typed row: reporting sprint, completion time and parent flag.

    The parent list is distinct, so a parent is flagged once however many
    children name it; adaptive execution broadcasts it when it turns out small
    and otherwise shuffles both sides on the ticket id.
    """
    return flagged_fact(with_reporting_sprint(rows, calendar, s), parent_ids(rows, s), s)


def flagged_fact(attributed: DataFrame, parents: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Fact rows from attributed typed rows and the distinct parents (column _parent) among their tickets."""
    flagged = attributed.join(parents, attributed["TCK_ID"] == parents["_parent"], "left")
    return flagged.select(
        "DEV_ID", "TCK_ID", "PRN_ID", "PI_ID", "PI_RP_ID", "UPD_DT",
        F.when(F.col("TCK_STS") == s.done_status, F.col("UPD_DT")).alias("CMP_DT"),
        "STR_PNT",
        F.col("_parent").isNotNull().alias("PRN_FLG"),
    )


def sort_by_recency(fact: DataFrame) -> DataFrame:
    """Serve the fact newest update first (applied when reading, not when writing)."""
    return fact.orderBy(F.col("UPD_DT").desc())


def sprint_lookup(calendar: DataFrame, s: Settings = DEFAULTS, fold_extended: bool = True) -> DataFrame:
    """Distinct (label, PI_NUM, ITR_ID, ACT_FLG) per calendar sprint for the wide table.

    With `fold_extended`, Extended days read as the last iteration so each sprint
    has one lookup row.
    """
    itr = F.col("ITR_ID")
    if fold_extended:
        itr = F.when(itr == s.extended_label, F.lit(s.last_iteration)).otherwise(itr)
    return calendar.select(
        F.concat(F.lit(s.sprint_prefix), F.col("PI_ID")).alias("_rp"),
        "PI_NUM",
        itr.alias("ITR_ID"),
        "ACT_FLG",
    ).distinct()


def obt_dev_performance(fact: DataFrame, developers: DataFrame, calendar: DataFrame, tickets_latest: DataFrame,
                        s: Settings = DEFAULTS) -> DataFrame:
    """The wide table of reportable work.

    Keeps credited rows of non-parent tickets whose latest status is not
    excluded and whose developer is on the roster; a developer with several
    distinct dimension rows repeats the fact row once per row.
    """
    f = fact.where((F.col("PI_RP_ID") != s.undefined) & (F.col("PRN_FLG") == F.lit(False)))
    t = tickets_latest.select("TCK_ID", F.col("TCK_STS").alias("_sts")).where(
        ~F.col("_sts").isin(*s.excluded_statuses)
    )
    d = developers.distinct().select("DEV_ID", F.col("ENG_NM").alias("DEV_NM"), "SPK_NM", "ROLE")
    c = F.broadcast(sprint_lookup(calendar, s))
    wide = f.join(t, "TCK_ID").join(d, "DEV_ID").join(c, f["PI_RP_ID"] == c["_rp"])
    return wide.select(
        "TCK_ID", "PRN_ID", "PI_RP_ID", "UPD_DT", "CMP_DT", "STR_PNT", "PRN_FLG",
        "DEV_NM", "SPK_NM", "ROLE", "PI_NUM", "ITR_ID", "ACT_FLG",
        status_bucket(F.col("_sts"), s.kept_statuses, s.other_status).alias("TCK_STS"),
    )


def fct_dev_effort_as_written(rows: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """The effort fact as the original joins produce it, as a multiset with multiplicities.

    The original joins each typed row to every row naming its ticket as parent
    (not de-duplicated) and to the attribution of every row sharing its ticket
    and sprint, so a ticket's rows multiply. Materialising those copies grows
    with the square of a ticket's versions; instead each distinct output row is
    emitted once with `fanout`, the number of copies the joins produce. Equal
    rows are counted first, and all factors of a ticket's sprint meet before they
    join the rows: these are then sorted once, and nothing has to be grouped after
    the join. Per row there are at most two reporting sprints (its own or
    'Undefined'), so the output is bounded by twice the typed rows.
    """
    children = rows.where(F.col("PRN_ID") != s.undefined).groupBy(F.col("PRN_ID").alias("_p")).agg(
        F.count(F.lit(1)).alias("_m")
    )
    attribution = (
        with_reporting_sprint(rows.select("TCK_ID", "PI_ID", "UPD_DT"), calendar, s)
        .groupBy(F.col("TCK_ID").alias("_t"), F.col("PI_ID").alias("_s"), "PI_RP_ID")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    copies = attribution.join(children, attribution["_t"] == children["_p"], "left").select(
        "_t", "_s", "PI_RP_ID", F.col("_p").isNotNull().alias("PRN_FLG"),
        (F.col("_c") * F.coalesce("_m", F.lit(1))).alias("_f"),
    )
    done = F.when(F.col("TCK_STS") == s.done_status, F.col("UPD_DT"))
    counted = rows.groupBy("DEV_ID", "TCK_ID", "PRN_ID", "PI_ID", "UPD_DT", done.alias("CMP_DT"), "STR_PNT").agg(
        F.count(F.lit(1)).alias("_n")
    )
    out = counted.join(copies, (counted["TCK_ID"] == copies["_t"]) & (counted["PI_ID"] == copies["_s"]))
    return out.select(*FACT_COLUMNS, (F.col("_n") * F.col("_f")).alias("fanout"))


def obt_dev_performance_as_written(fact_as_written: DataFrame, developers: DataFrame, calendar: DataFrame,
                                   ticket_dim: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """The wide table as the original joins produce it, as a multiset with multiplicities.

    Joins to every developer line, every ticket-dimension row (one per past
    status and name) and a calendar lookup that still carries Extended next to
    Iteration 5. Each side is first reduced to its distinct values with counts,
    and the counts multiply into `fanout`.
    """
    f = fact_as_written.where((F.col("PI_RP_ID") != s.undefined) & (F.col("PRN_FLG") == F.lit(False)))
    devs = developers.groupBy("DEV_ID", F.col("ENG_NM").alias("DEV_NM"), "SPK_NM", "ROLE").agg(
        F.count(F.lit(1)).alias("_dn")
    )
    tickets = ticket_dim.where(~F.col("TCK_STS").isin(*s.excluded_statuses)).groupBy(
        "TCK_ID", F.col("TCK_STS").alias("_sts")
    ).agg(F.count(F.lit(1)).alias("_tn"))
    lookup = F.broadcast(
        calendar.select(F.concat(F.lit(s.sprint_prefix), F.col("PI_ID")).alias("_rp"), "PI_NUM", "ITR_ID",
                        "ACT_FLG").distinct()
    )
    wide = f.join(tickets, "TCK_ID").join(devs, "DEV_ID").join(lookup, f["PI_RP_ID"] == lookup["_rp"], "left")
    u = F.lit(s.undefined)
    out = wide.select(
        "TCK_ID", "PRN_ID", "PI_RP_ID", "UPD_DT", "CMP_DT", "STR_PNT", "PRN_FLG", "DEV_NM", "SPK_NM", "ROLE",
        F.coalesce("PI_NUM", u).alias("PI_NUM"), F.coalesce("ITR_ID", u).alias("ITR_ID"),
        F.coalesce("ACT_FLG", F.lit(False)).alias("ACT_FLG"),
        status_bucket(F.col("_sts"), s.kept_statuses, s.other_status).alias("TCK_STS"),
        (F.col("fanout") * F.col("_dn") * F.col("_tn")).alias("_f"),
    )
    # Rows are dealt anew, so no task holds the joins' sorted rows and the groups at once.
    return out.repartition("TCK_ID", "PI_RP_ID").groupBy(*WIDE_COLUMNS).agg(F.sum("_f").alias("fanout"))


def unattributed_updates(rows: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Why rows listing a calendar sprint were not credited to it, per sprint and reason.

    Reasons: 'no_update_time' (unparsable update, the sentinel), 'before_sprint'
    (at or before the cutoff on the first day), 'first_day_gap' (after the cutoff
    on the first day, before midnight), 'after_sprint' (after the cutoff on the
    day after the last day).
    """
    b = sprint_bounds(calendar).select(
        F.concat(F.lit(s.sprint_prefix), F.col("PI_ID")).alias("_label"),
        "PI_ID",
        date_at_time(F.col("s"), s.cutoff_hour, s.cutoff_minute, s.cutoff_second).alias("_cut"),
        F.date_add("s", 1).cast("timestamp_ntz").alias("_lo"),
        date_at_time(F.date_add("e", 1), s.cutoff_hour, s.cutoff_minute, s.cutoff_second).alias("_hi"),
    )
    r = rows.select("TCK_ID", F.col("PI_ID").alias("_label"), "UPD_DT")
    joined = r.join(F.broadcast(b), "_label")
    upd = F.col("UPD_DT")
    reason = (
        F.when(upd == F.lit(s.sentinel_ts.isoformat(sep=" ")).cast("timestamp_ntz"), "no_update_time")
        .when(upd <= F.col("_cut"), "before_sprint")
        .when(upd < F.col("_lo"), "first_day_gap")
        .when(upd > F.col("_hi"), "after_sprint")
    )
    missed = joined.select("PI_ID", "TCK_ID", reason.alias("reason")).where(F.col("reason").isNotNull())
    return missed.groupBy("PI_ID", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("TCK_ID").alias("tickets")
    )
