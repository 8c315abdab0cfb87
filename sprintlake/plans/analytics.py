"""Version analytics over the history: intervals, state as of an instant, transitions,
re-estimates, cycle times, burndown, export diffs, late versions and rollups.

Ordering of a ticket's versions: parsed update time, then status, then
summary (binary order, NULL first), then the raw update text; the last key
only makes full ties deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings
from sprintlake.functions.parse import ntz, padded, parse_points, parse_timestamp
from sprintlake.functions.text import normalized_title
from sprintlake.operators.components import connected_components
from sprintlake.operators.groups import shared_buckets, similar_sets, similar_small_sets, small_set_limit
from sprintlake.operators.latest import latest_by
from sprintlake.operators.sequence import ordered_neighbors
from sprintlake.plans.dimensions import sprint_bounds
from sprintlake.sources.tables import materialize

VERSION_ORDER = ["UPD_DT", "status", "summary", "updated"]
BLOCK_TITLES = 4096


def _neighbors(versions: DataFrame, payload) -> DataFrame:
    """Previous and next versions of each ticket, split by update day so a hot ticket spreads out."""
    return ordered_neighbors(versions, "issue_key", VERSION_ORDER, F.to_date("UPD_DT"), payload)


def version_intervals(versions: DataFrame) -> DataFrame:
    """Each version's validity interval [own update, next version's update), numbered per ticket."""
    n = _neighbors(versions, ["UPD_DT"])
    return n.select(
        "issue_key", "updated", "status",
        F.col("UPD_DT").alias("valid_from"),
        F.col("next_UPD_DT").alias("valid_to"),
        F.col("_seq").cast("int").alias("version_no"),
        F.col("next_UPD_DT").isNull().alias("is_current"),
    )


def state_as_of(versions: DataFrame, as_of_ts: dt.datetime) -> DataFrame:
    """Every ticket's last version at or before `as_of_ts` (a partial-aggregating pick)."""
    past = versions.where(F.col("UPD_DT") <= ntz(as_of_ts))
    return latest_by(past, ["issue_key"], VERSION_ORDER)


def ticket_state_as_of(versions: DataFrame, as_of_ts: dt.datetime) -> DataFrame:
    st = state_as_of(versions, as_of_ts)
    return st.select("issue_key", "status", "sprint", "assignee_account_id", "STR_PNT", "UPD_DT")


def status_transitions(versions: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Counts of status changes between consecutive versions (equal neighbours collapse)."""
    v = versions.withColumn("status", F.coalesce("status", F.lit(s.undefined)))
    steps = _neighbors(v, ["status"]).select(
        "issue_key", F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")
    ).where(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status"))
    )
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("issue_key").alias("tickets")
    )


def points_change_log(history: DataFrame) -> DataFrame:
    """Consecutive versions of a ticket whose story points differ."""
    v = (
        history.where(F.col("issue_key").isNotNull())
        .withColumn("UPD_DT", parse_timestamp(F.col("updated")))
        .where(F.col("UPD_DT").isNotNull())
        .withColumn("points", F.coalesce(parse_points(F.col("story_points")), F.lit(0.0)))
    )
    return _neighbors(v, ["points"]).select(
        "issue_key", F.col("UPD_DT").alias("changed_at"), F.col("prev_points").alias("old_points"),
        F.col("points").alias("new_points"),
    ).where(F.col("old_points").isNotNull() & (F.col("old_points") != F.col("new_points")))


def stale_open_tickets(versions: DataFrame, as_of_ts: dt.datetime, days: int = 30,
                       closed=("Done", "Cancelled", "Backlog")) -> DataFrame:
    """Open tickets whose last version before `as_of_ts` is older than `days` days."""
    st = state_as_of(versions, as_of_ts)
    limit = ntz(as_of_ts) - F.make_dt_interval(F.lit(days))
    is_closed = F.coalesce(F.col("status").isin(*closed), F.lit(False))
    return st.where(~is_closed & (F.col("UPD_DT") < limit)).select(
        "issue_key", "status", "assignee_account_id", "UPD_DT",
        F.datediff(F.lit(as_of_ts.date()), F.to_date("UPD_DT")).cast("int").alias("idle_days"),
    )


def hours_between(a: Column, b: Column) -> Column:
    """(b - a) in hours as a double, by the wall clock: no time zone adds or takes an hour."""

    def seconds(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)

    days = F.datediff(F.to_date(b), F.to_date(a)).cast("bigint")
    return (days * 86400 + (seconds(b) - seconds(a))).cast("double") / F.lit(3600.0)


def cycle_time_by_ticket(versions: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Creation, first work start and first completion per finished ticket, with lead and cycle hours."""
    per = versions.groupBy("issue_key").agg(
        F.min(parse_timestamp(F.col("created"))).alias("created"),
        F.min(F.when(F.col("status") == "In Progress", F.col("UPD_DT"))).alias("started_at"),
        F.min(F.when(F.col("status") == s.done_status, F.col("UPD_DT"))).alias("done_at"),
    )
    return per.where(F.col("done_at").isNotNull()).select(
        "issue_key", "created", "started_at", "done_at",
        hours_between(F.col("created"), F.col("done_at")).alias("lead_hours"),
        hours_between(F.col("started_at"), F.col("done_at")).alias("cycle_hours"),
    )


def sprint_burndown(versions: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Open and done points per sprint and day, from each ticket's state at the end of that day.

    A version is a ticket's end-of-day state on days [date(own update), date(next
    update) - 1]; each version expands only over those days inside the sprints it
    lists, so no ticket-by-day as-of join is needed.
    """
    v = _neighbors(versions, ["UPD_DT"]).select(
        "issue_key", "status", "STR_PNT", "sprint",
        F.to_date("UPD_DT").alias("first_day"),
        F.date_sub(F.to_date("next_UPD_DT"), 1).alias("last_day"),
    )
    listed = v.select("*", F.explode(F.array_distinct(F.split(F.coalesce("sprint", F.lit("")), ";", -1))).alias("_p"))
    sprints = calendar.select("PI_ID", "STR_DT", "END_DT").distinct()
    labelled = sprints.select(F.concat(F.lit(s.sprint_prefix), F.col("PI_ID")).alias("_p"), "PI_ID", "STR_DT", "END_DT")
    joined = listed.join(F.broadcast(labelled.where(F.col("_p").isNotNull())), "_p")
    spans = joined.select(
        "PI_ID", "STR_DT", "END_DT", "status", "STR_PNT",
        F.greatest("first_day", "STR_DT").alias("a"),
        F.least(F.coalesce("last_day", "END_DT"), "END_DT").alias("b"),
    ).where(F.col("a") <= F.col("b"))
    daily = spans.select("*", F.explode(F.sequence("a", "b")).alias("CAL_DT"))
    open_ = ~F.coalesce(F.col("status").isin(s.done_status, "Cancelled"), F.lit(False))
    sums = daily.groupBy("PI_ID", "STR_DT", "END_DT", "CAL_DT").agg(
        F.sum(F.when(open_, F.col("STR_PNT")).otherwise(0.0)).alias("open_points"),
        F.sum(F.when(F.col("status") == s.done_status, F.col("STR_PNT")).otherwise(0.0)).alias("done_points"),
    )
    days = sprints.where(F.col("STR_DT") <= F.col("END_DT")).select(
        "PI_ID", "STR_DT", "END_DT", F.explode(F.sequence("STR_DT", "END_DT")).alias("CAL_DT")
    )
    keys = ["STR_DT", "END_DT", "CAL_DT"]
    cond = [days[k] == sums[k] for k in keys] + [days["PI_ID"].eqNullSafe(sums["PI_ID"])]
    return days.join(sums, cond, "left").select(
        days["PI_ID"], days["CAL_DT"],
        F.coalesce(sums["open_points"], F.lit(0.0)).alias("open_points"),
        F.coalesce(sums["done_points"], F.lit(0.0)).alias("done_points"),
    )


def export_state_fingerprints(exports: DataFrame) -> DataFrame:
    """Per (export, ticket): a fingerprint of the set of distinct rows.

    XOR of two independent 64/32-bit row hashes over distinct rows plus the row
    count: order-free, combinable map-side, and never materialises a ticket's rows.
    Hashes skip NULLs, so each column's NULL flag is hashed too; a value that moves
    to a neighbouring empty column changes the fingerprint.
    """
    values = [c for c in exports.columns if c != "export_date"]
    cols = [*values, *(F.col(c).isNull() for c in values)]
    rows = exports.where(F.col("issue_key").isNotNull()).distinct()
    return rows.groupBy("export_date", "issue_key").agg(
        F.bit_xor(F.xxhash64(*cols)).alias("h1"),
        F.bit_xor(F.hash(*cols).cast("bigint")).alias("h2"),
        F.count(F.lit(1)).alias("n"),
    )


def export_diff(exports: DataFrame) -> DataFrame:
    """Tickets added, changed, unchanged and vanished between each export and the previous one."""
    fp = export_state_fingerprints(exports)
    dates = exports.select("export_date").distinct()
    # One row per export: ordering this small table in one window is cheap.
    nxt = dates.select("export_date", F.lead("export_date").over(Window.orderBy("export_date")).alias("next_export"))
    prev = fp.join(nxt, "export_date").where(F.col("next_export").isNotNull()).select(
        F.col("next_export").alias("export_date"), "issue_key",
        F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("n").alias("pn"),
    )
    firsts = dates.agg(F.min("export_date").alias("d")).select("d").scalar()
    cur = fp.where(F.col("export_date") > firsts)
    both = cur.join(prev, ["export_date", "issue_key"], "full_outer")
    kind = (
        F.when(F.col("pn").isNull(), "added")
        .when(F.col("n").isNull(), "vanished")
        .when((F.col("h1") == F.col("p1")) & (F.col("h2") == F.col("p2")) & (F.col("n") == F.col("pn")), "unchanged")
        .otherwise("changed")
    )
    return both.groupBy("export_date", kind.alias("kind")).agg(F.count(F.lit(1)).alias("tickets"))


def late_version_report(exports: DataFrame) -> DataFrame:
    """Versions first exported after a newer version of the same ticket, per export.

    A pair (u, f) is late when some pair of its ticket with an earlier first
    export has a greater update time. The newest update per (ticket, first
    export) is a partial-aggregating groupBy; the running maximum then walks at
    most one row per export for each ticket.
    """
    pairs = (
        exports.where(F.col("issue_key").isNotNull())
        .withColumn("UPD_DT", parse_timestamp(F.col("updated")))
        .where(F.col("UPD_DT").isNotNull())
        .groupBy("issue_key", "updated")
        .agg(F.min("export_date").alias("first_seen"), F.max("UPD_DT").alias("UPD_DT"))
    )
    per_first = pairs.groupBy("issue_key", "first_seen").agg(F.max("UPD_DT").alias("newest"))
    earlier = Window.partitionBy("issue_key").orderBy("first_seen").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_first.select("issue_key", "first_seen", F.max("newest").over(earlier).alias("newest_before"))
    late = pairs.join(marks, ["issue_key", "first_seen"]).where(F.col("newest_before") > F.col("UPD_DT"))
    return late.groupBy(F.col("first_seen").alias("export_date")).agg(
        F.count(F.lit(1)).alias("late_versions"),
        F.countDistinct("issue_key").alias("tickets"),
        F.max(F.datediff("first_seen", F.to_date("UPD_DT"))).cast("int").alias("max_lag_days"),
    )


def sprint_carry_over(fact: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Tickets listed in more than one sprint, with sprints reported, last points and completion."""
    u = s.undefined
    per = fact.groupBy("TCK_ID").agg(
        F.countDistinct(F.when(F.col("PI_ID") != u, F.col("PI_ID"))).alias("sprints_listed"),
        F.countDistinct(F.when(F.col("PI_RP_ID") != u, F.col("PI_RP_ID"))).alias("sprints_reported"),
        F.max(F.struct("UPD_DT", "STR_PNT")).alias("_last"),
        F.max(F.col("CMP_DT").isNotNull()).alias("done"),
    )
    return per.where(F.col("sprints_listed") > 1).select(
        "TCK_ID", "sprints_listed", "sprints_reported", F.col("_last.STR_PNT").alias("last_points"), "done"
    )


def latest_points_per_ticket(gold_fact: DataFrame) -> DataFrame:
    """Points of each ticket's latest gold fact row (greatest update, ties to greatest points)."""
    return gold_fact.groupBy("TCK_ID").agg(F.max(F.struct("UPD_DT", "STR_PNT")).alias("_l")).select(
        "TCK_ID", F.col("_l.STR_PNT").alias("points")
    )


def epic_progress(gold_tickets: DataFrame, gold_fact: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Children, finished and cancelled children and child points per direct parent."""
    children = gold_tickets.where(F.col("PRN_ID") != s.undefined).join(latest_points_per_ticket(gold_fact), "TCK_ID",
                                                                      "left")
    per = children.groupBy("PRN_ID").agg(
        F.count(F.lit(1)).alias("children"),
        F.count(F.when(F.col("TCK_STS") == s.done_status, 1)).alias("done_children"),
        F.count(F.when(F.col("TCK_STS") == "Cancelled", 1)).alias("cancelled_children"),
        F.sum("points").alias("child_points"),
    )
    status = gold_tickets.select(F.col("TCK_ID").alias("PRN_ID"), F.col("TCK_STS").alias("parent_status"))
    return per.join(status, "PRN_ID", "left")


def ticket_parent_flags(rows: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Every ticket named as a parent, with its distinct children and whether it exists itself."""
    named = rows.where(F.col("PRN_ID") != s.undefined).groupBy("PRN_ID").agg(
        F.countDistinct("TCK_ID").alias("children")
    )
    tickets = rows.select(F.col("TCK_ID").alias("PRN_ID")).distinct().withColumn("parent_exists", F.lit(True))
    return named.join(tickets, "PRN_ID", "left").select(
        "PRN_ID", "children", F.coalesce("parent_exists", F.lit(False)).alias("parent_exists")
    )


def duplicate_ticket_summaries(gold_tickets: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Latest titles shared by several tickets after Unicode, case and blank normalisation."""
    titled = gold_tickets.where(F.col("TCK_NM") != s.undefined).select("TCK_ID", normalized_title("TCK_NM").alias("title"))
    return titled.groupBy("title").agg(F.count(F.lit(1)).alias("tickets"), F.min("TCK_ID").alias("first_key")).where(
        F.col("tickets") >= 2
    )


def approx_distinct_tickets_by_sprint(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickets and developers per listed sprint label (HyperLogLog++)."""
    return rows.groupBy("PI_ID").agg(
        F.approx_count_distinct("TCK_ID", rsd).alias("tickets_est"),
        F.approx_count_distinct("DEV_ID", rsd).alias("devs_est"),
    )


def approx_active_developers_by_week(exports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct assignee accounts and tickets per weekly export."""
    return exports.groupBy("export_date").agg(
        F.approx_count_distinct("assignee_account_id", rsd).alias("devs_est"),
        F.approx_count_distinct("issue_key", rsd).alias("tickets_est"),
    )


def program_increment(ts: Column, origin: dt.date = dt.date(2023, 1, 2), days: int = 84) -> Column:
    """'PI' + two-digit number of the `days`-long block from `origin` holding `ts`."""
    n = F.floor(F.datediff(F.to_date(ts), F.lit(origin)) / F.lit(days)).cast("bigint") + 1
    return F.concat(F.lit("PI"), padded(n))


def approx_lead_time_quantiles(versions: DataFrame, accuracy: int = 10000, s: Settings = DEFAULTS) -> DataFrame:
    """Approximate median and 90th percentile lead hours per issue type and PI of completion."""
    ct = cycle_time_by_ticket(versions, s).where(F.col("lead_hours").isNotNull())
    done_versions = versions.where(F.col("status") == s.done_status).select(
        "issue_key", F.col("UPD_DT").alias("done_at"), F.coalesce("issue_type", F.lit(s.undefined)).alias("issue_type")
    )
    typed = latest_by(done_versions, ["issue_key", "done_at"], ["issue_type"])
    joined = ct.join(typed, ["issue_key", "done_at"]).withColumn("PI", program_increment(F.col("done_at")))
    return joined.groupBy("issue_type", "PI").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lead_hours", 0.5, accuracy).alias("p50"),
        F.percentile_approx("lead_hours", 0.9, accuracy).alias("p90"),
    )


def near_duplicate_titles(gold_tickets: DataFrame, percent: int = 80, bands: int = 20, rows: int = 4,
                          s: Settings = DEFAULTS) -> DataFrame:
    """One row per latest title that has near-duplicates: (cluster, key, title, tickets).

    Titles are linked when the Jaccard similarity of their word sets is at least `percent` / 100, and links
    make clusters, named by the smallest ticket key in them. Identical titles count as one title with
    several tickets. Titles of up to 14 words (at 80 percent) are linked by what dropping a word or two leaves of
    them. Longer titles that agree on a whole band of min-hashes are compared exactly; two titles at a similarity
    of 0.8 agree in none of the bands with a probability of 0.00003. A family of n titles gives n rows, not all
    its pairs.
    """
    titled = gold_tickets.where(F.col("TCK_NM") != s.undefined).select("TCK_ID", normalized_title("TCK_NM").alias("title"))
    words = F.array_distinct(F.array_remove(F.split("title", r"[^\p{L}\p{N}]+"), ""))
    titles = titled.groupBy("title").agg(F.min("TCK_ID").alias("id"), F.count(F.lit(1)).alias("tickets"))
    signed = materialize(titles.withColumn("words", words).where(F.size("words") > 0), "titles")

    items = signed.select("id", F.array_distinct(F.transform("words", lambda word: F.xxhash64(word))).alias("items"))
    limit, size = small_set_limit(percent), F.size("items")
    links = similar_small_sets(items.where(size < limit), percent)

    def least_hash(seed: int) -> Column:
        return F.array_min(F.transform("words", lambda word: F.xxhash64(F.lit(seed), word)))

    # Only titles that can be similar to one beyond the limit.
    long = signed.where(100 * F.size("words") >= percent * limit)
    hashed = [least_hash(i) for i in range(bands * rows)]
    keys = F.array(*(F.xxhash64(F.lit(b), *hashed[b * rows : (b + 1) * rows]) for b in range(bands)))
    marks = materialize(long.select("id", F.explode(keys).alias("band")), "title_bands")
    sets = shared_buckets(marks, "band").join(items, "id").withColumn("blocks", F.ceil(F.col("members") / BLOCK_TITLES))
    clusters = connected_components(links.union(similar_sets(sets, percent))).toDF("id", "cluster")
    return signed.join(clusters, "id").select("cluster", F.col("id").alias("key"), "title", "tickets")


def sprint_scope_change(versions: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per calendar sprint: tickets planned at its start, added after it started, and dropped before it closed.

    A ticket is listed in a sprint by a version whose sprint text has the piece
    prefix + PI_ID. planned: first listed before the end of the sprint's first
    day; added: first listed later but by the close ((end + 1 day) at the
    cutoff); dropped: listed before the close but its last version at the close
    no longer lists it. Each ticket reduces to a few timestamps per sprint with
    partial-aggregating groupBys; no per-day expansion.
    """
    bounds = sprint_bounds(calendar).select(
        "PI_ID",
        F.concat(F.lit(s.sprint_prefix), F.col("PI_ID")).alias("_p"),
        F.col("s").cast("timestamp_ntz").alias("_start"),
        (F.date_add("e", 1).cast("timestamp_ntz") + F.make_dt_interval(
            F.lit(0), F.lit(s.cutoff_hour), F.lit(s.cutoff_minute), F.lit(s.cutoff_second))).alias("_close"),
    )
    b = F.broadcast(bounds)
    v = versions.select(
        "issue_key", "UPD_DT", "status", "summary", "updated",
        F.explode(F.array_distinct(F.split(F.coalesce("sprint", F.lit("")), ";", -1))).alias("_p"),
    )
    listed = v.join(b, "_p").where(F.col("UPD_DT") <= F.col("_close")).groupBy("PI_ID", "issue_key").agg(
        F.min("UPD_DT").alias("first_listed"),
        F.max(F.struct("UPD_DT", "status", "summary", "updated")).alias("_last_listing"),
    )
    # The ticket's last version at each sprint's close, whatever it lists.
    closes = b.select("PI_ID", "_close")
    per_ticket_close = (
        versions.select("issue_key", "UPD_DT", "status", "summary", "updated")
        .join(listed.select("PI_ID", "issue_key"), "issue_key")
        .join(closes, "PI_ID")
        .where(F.col("UPD_DT") <= F.col("_close"))
        .groupBy("PI_ID", "issue_key")
        .agg(F.max(F.struct("UPD_DT", "status", "summary", "updated")).alias("_last"))
    )
    t = listed.join(per_ticket_close, ["PI_ID", "issue_key"]).join(b.select("PI_ID", "_start"), "PI_ID")
    planned = F.col("first_listed") < F.col("_start") + F.expr("INTERVAL 1 DAY")
    dropped = ~F.col("_last").eqNullSafe(F.col("_last_listing"))
    return t.groupBy("PI_ID").agg(
        F.count(F.when(planned, 1)).alias("planned"),
        F.count(F.when(~planned, 1)).alias("added"),
        F.count(F.when(dropped, 1)).alias("dropped"),
    )
