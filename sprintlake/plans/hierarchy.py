"""Parent chains of any depth: top ancestor, depth, and how each chain stops.

Each ticket has at most one parent, so the links form a functional graph.
Chains are resolved by pointer doubling: after level k every ticket knows the
ticket 2^k links up (or the top it stopped at) and the distance, so depth d
needs log2(d) self-joins instead of d. Each level is written out, which keeps
the lineage short. Doubling stops once a level resolves no further ticket;
the tickets left then lead into a cycle and are handled by a second doubling
pass over just them (binary lifting finds where each enters its cycle).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings
from sprintlake.sources.tables import materialize

_counter = itertools.count()


def _persist(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh location under the checkpoint folder and read it back (cuts lineage)."""
    return materialize(df, f"hierarchy-{name}-{next(_counter)}")


def parent_links(tickets: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """(t, p, kind): p is the parent ticket when the latest PRN_ID names an existing ticket.

    kind tells how a chain stops at t when p is NULL: 'root' or 'dangling'.
    """
    ids = tickets.select(F.col("TCK_ID").alias("p")).distinct()
    named = tickets.select(F.col("TCK_ID").alias("t"), "PRN_ID")
    linked = named.join(ids, (named["PRN_ID"] == ids["p"]) & (named["PRN_ID"] != s.undefined), "left")
    kind = F.when(F.col("PRN_ID") == s.undefined, "root").otherwise("dangling")
    return linked.select("t", "p", F.when(F.col("p").isNull(), kind).alias("kind"))


def _double(state: DataFrame, extra_min: bool = False) -> DataFrame:
    """One doubling level: follow j to the row of j and combine."""
    b = state.select(
        F.col("t").alias("_bt"), F.col("j").alias("_bj"), F.col("d").alias("_bd"),
        *([F.col("jterm").alias("_bterm")] if "jterm" in state.columns else []),
        *([F.col("m").alias("_bm")] if extra_min else []),
    )
    joined = state.join(b, state["j"] == b["_bt"])
    cols = [F.col("t"), F.col("_bj").alias("j"), (F.col("d") + F.col("_bd")).alias("d")]
    if "jterm" in state.columns:
        cols.append(F.col("_bterm").alias("jterm"))
    if extra_min:
        cols.append(F.least(F.col("m"), F.col("_bm")).alias("m"))
    return joined.select(*cols)


def root_ancestors(tickets: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """One row per ticket: root_id (last chain element), depth (links followed) and stop."""
    links = _persist(parent_links(tickets, s), "links")
    terminal = links.select(F.col("t").alias("_j"), F.col("p").isNull().alias("jterm"))
    level0 = links.select("t", F.coalesce("p", "t").alias("j"), F.when(F.col("p").isNull(), 0).otherwise(1).alias("d"))
    state = _persist(level0.join(terminal, level0["j"] == terminal["_j"]).drop("_j"), "level")
    unresolved = state.where(~F.col("jterm")).count()
    while unresolved:
        state = _persist(_double(state), "level")
        now = state.where(~F.col("jterm")).count()
        if now == unresolved:
            break
        unresolved = now
    kinds = links.where(F.col("p").isNull()).select(F.col("t").alias("j"), "kind")
    resolved = state.where(F.col("jterm")).join(kinds, "j").select(
        F.col("t").alias("TCK_ID"), F.col("j").alias("root_id"), F.col("d").cast("int").alias("depth"),
        F.col("kind").alias("stop"),
    )
    if not unresolved:
        return resolved
    return resolved.unionByName(_cycle_chains(links, state.where(~F.col("jterm")).select("t"), unresolved))


def _cycle_chains(links: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """Chains of tickets that lead into a cycle: stop at the cycle node just before re-entry."""
    f = links.join(members, "t", "left_semi").select("t", F.col("p").alias("j"))
    levels = [_persist(f.select("t", "j", F.lit(1).alias("d"), F.col("t").alias("m")), "cycle")]
    while (1 << (len(levels) - 1)) < n:
        levels.append(_persist(_double(levels[-1], extra_min=True), "cycle"))
    top = levels[-1]
    on_cycle = top.select(F.col("j").alias("c")).distinct()
    cycle_of = top.join(on_cycle, top["t"] == on_cycle["c"]).select(F.col("t").alias("c"), F.col("m").alias("cid"))
    sizes = cycle_of.groupBy("cid").agg(F.count(F.lit(1)).alias("L"))
    # Binary lifting: the most steps that stay off the cycle, from the largest power down.
    walk = members.select("t", F.col("t").alias("cur"), F.lit(0).alias("a"))
    flags = on_cycle.select(F.col("c").alias("_c"), F.lit(True).alias("_on"))
    walk = walk.join(flags, walk["cur"] == flags["_c"], "left").select(
        "t", "cur", "a", F.coalesce("_on", F.lit(False)).alias("start_on")
    )
    for k in range(len(levels) - 2, -1, -1):
        step = levels[k].select(F.col("t").alias("_s"), F.col("j").alias("_n"))
        w = walk.join(step, walk["cur"] == step["_s"]).join(flags, F.col("_n") == flags["_c"], "left")
        move = ~F.col("start_on") & F.col("_on").isNull()
        walk = _persist(w.select(
            "t", F.when(move, F.col("_n")).otherwise(F.col("cur")).alias("cur"),
            F.when(move, F.col("a") + F.lit(1 << k)).otherwise(F.col("a")).alias("a"), "start_on",
        ), "lift")
    first = f.select(F.col("t").alias("_s"), F.col("j").alias("_n"))
    entered = walk.join(first, walk["cur"] == first["_s"]).select(
        "t",
        F.when(F.col("start_on"), F.col("t")).otherwise(F.col("_n")).alias("entry"),
        F.when(F.col("start_on"), F.lit(0)).otherwise(F.col("a") + 1).alias("a"),
    )
    pred = f.join(on_cycle, f["t"] == on_cycle["c"]).select(F.col("t").alias("pred"), F.col("j").alias("entry"))
    return (
        entered.join(pred, "entry")
        .join(cycle_of.withColumnRenamed("c", "entry"), "entry")
        .join(sizes, "cid")
        .select(
            F.col("t").alias("TCK_ID"), F.col("pred").alias("root_id"),
            (F.col("a") + F.col("L") - 1).cast("int").alias("depth"), F.lit("cycle").alias("stop"),
        )
    )


def root_epic_rollup(ancestors: DataFrame, gold_tickets: DataFrame, ticket_points: DataFrame,
                     s: Settings = DEFAULTS) -> DataFrame:
    """Descendants, finished descendants, points and greatest depth per top ancestor."""
    below = ancestors.where(F.col("depth") >= 1)
    enriched = below.join(gold_tickets.select("TCK_ID", "TCK_STS"), "TCK_ID", "left").join(
        ticket_points, "TCK_ID", "left"
    )
    return enriched.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("descendants"),
        F.count(F.when(F.col("TCK_STS") == s.done_status, 1)).alias("done"),
        F.coalesce(F.sum(F.coalesce("points", F.lit(0.0))), F.lit(0.0)).alias("points"),
        F.max("depth").cast("int").alias("max_depth"),
    )
