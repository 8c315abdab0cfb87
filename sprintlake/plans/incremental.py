"""Incremental maintenance: marks, keyed merges, calendar rebuilds and the weekly refresh.

A refresh applies one export at a time to the history, the typed rows and the
effort fact, touching only tickets in the export and their old and new
parents; all layers of one export are committed together, so a stopped
refresh resumes at the next export. Each commit writes the new rows of what it
touches (`sources/layers.py`), so its cost follows the export, not the tables.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings
from sprintlake.operators.merge import at_or_after_mark, filtered_max, replace_groups
from sprintlake.plans import dimensions as D
from sprintlake.plans import effort as E
from sprintlake.plans.history import (
    PAIR, export_dates, history_from_exports, latest_rows_per_pair, newest_pairs, prepare_exports,
)
from sprintlake.plans.typed import ticket_sprint_rows
from sprintlake.sources.layers import LayerStore, rows_of_few_keys, same_keys
from sprintlake.sources.tables import EmptyExtractError, materialize


def developer_merge(target: DataFrame, source: DataFrame, mark_column: str = "CLV_SRT_DT") -> DataFrame:
    """Merge developer rows at or after the target's start-date mark, by DEV_ID.

    Target rows of an id present among the selected rows are replaced by all
    distinct selected rows of that id; other selected rows are inserted.
    """
    selected = at_or_after_mark(source, mark_column, filtered_max(target, mark_column))
    return replace_groups(target, selected, "DEV_ID")


def fact_reload_rows(target_fact: DataFrame, source_fact: DataFrame) -> DataFrame:
    """Source fact rows updated at or after the latest update among the target's open rows."""
    mark = filtered_max(target_fact, "UPD_DT", F.col("CMP_DT").isNull())
    return at_or_after_mark(source_fact, "UPD_DT", mark)


def calendar_reload_days(target_calendar: DataFrame, source_calendar: DataFrame, periods: DataFrame,
                         s: Settings = DEFAULTS) -> DataFrame:
    """Source days at or after the latest period end beyond the target's last day (rule kept as stated)."""
    m1 = F.coalesce(target_calendar.agg(F.max("CAL_DT").alias("m")).select("m").scalar(), F.lit(s.sentinel_date))
    m2 = periods.where(F.col("End_Date") > m1).agg(F.max("End_Date").alias("mark"))
    return at_or_after_mark(source_calendar, "CAL_DT", m2, null_loads_all=False)


def calendar_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct calendar rows whose multiplicity differs, as 'added' or 'removed' with the count difference."""
    cols = old.columns
    a = old.groupBy(*cols).agg(F.count(F.lit(1)).alias("_old"))
    b = new.groupBy(*cols).agg(F.count(F.lit(1)).alias("_new"))
    cond = [a[c].eqNullSafe(b[c]) for c in cols]
    both = a.join(b, cond, "full_outer").select(
        *[F.coalesce(a[c], b[c]).alias(c) for c in cols],
        (F.coalesce(b["_new"], F.lit(0)) - F.coalesce(a["_old"], F.lit(0))).alias("_d"),
    )
    return both.where(F.col("_d") != 0).select(
        *cols,
        F.when(F.col("_d") > 0, "added").otherwise("removed").alias("change"),
        F.abs("_d").cast("bigint").alias("n"),
    )


KEYS = {"history": PAIR, "typed": ["TCK_ID"], "fact": ["TCK_ID"]}
TICKET_DIMENSIONS = {"dim_ticket": D.dim_ticket, "dim_ticket_latest": D.dim_ticket_latest}


def effort_store(spark: SparkSession, root: str, dimensions: bool = False) -> LayerStore:
    """History, typed rows and effort fact at `root`, and with `dimensions` the ticket dimensions.

    All are committed together per applied export, so none can fall behind.
    """
    return LayerStore(spark, root, KEYS | (dict.fromkeys(TICKET_DIMENSIONS, ["TCK_ID"]) if dimensions else {}))


def build_layers(store: LayerStore, exports: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS,
                 batch_id: int | None = None) -> None:
    """Store all layers in full from `exports`, each written before the next reads it; fails without any rows."""
    dates = export_dates(exports)
    if not dates:
        raise EmptyExtractError("no export holds any rows")
    version = store.table.new_version()
    table = store.table

    def written(layer: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(table.path(version, layer))
        return store.spark.read.parquet(table.path(version, layer))

    typed = written("typed", ticket_sprint_rows(written("history", history_from_exports(exports)), s))
    written("fact", E.fct_dev_effort(typed, calendar, s))
    for layer in store.keys & TICKET_DIMENSIONS.keys():
        written(layer, TICKET_DIMENSIONS[layer](typed))
    table.commit(version, "full", dates, batch_id, rows=-1)


def fact_for(typed: DataFrame, tickets: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS,
             windows: DataFrame | None = None) -> DataFrame:
    """Fact rows of `tickets` (column TCK_ID) computed from the full typed rows."""
    own = typed.join(tickets, "TCK_ID", "left_semi")
    parents = typed.select("PRN_ID").join(tickets.select(F.col("TCK_ID").alias("PRN_ID")), "PRN_ID", "left_semi")
    return E.flagged_fact(E.with_reporting_sprint(own, calendar, s, windows=windows), E.parent_ids(parents, s), s)


def refresh_tickets(store: LayerStore, version: str, touched: DataFrame, calendar: DataFrame,
                    s: Settings = DEFAULTS, windows: DataFrame | None = None, removed: bool = True) -> None:
    """Stage typed rows, dimensions and fact of the `touched` tickets after their history changed.

    The fact also changes for their old and new parents, whose parent flag depends on them. If nothing was
    `removed` from the history, no ticket can have vanished, and none are looked for.
    """
    # Written first, since it is met with every layer.
    touched = materialize(touched, "touched")
    own = store.read("history", version).join(
        touched.select(F.col("TCK_ID").alias("issue_key")), "issue_key", "left_semi"
    )
    # Parents that a ticket had even earlier are among them; their fact rows come out as they were.
    before = store.read_all_changes("typed").join(touched, "TCK_ID", "left_semi")
    gone = touched.join(own.select(F.col("issue_key").alias("TCK_ID")), "TCK_ID", "left_anti") if removed else None
    store.stage(version, "typed", ticket_sprint_rows(own, s), gone)
    now = store.staged(version, "typed")
    changes = {layer: (TICKET_DIMENSIONS[layer](now), gone) for layer in store.keys & TICKET_DIMENSIONS.keys()}
    parents = before.select("PRN_ID").union(now.select("PRN_ID"))
    # Written first: Spark then sees how few they are, and need not shuffle all typed rows to find theirs.
    affected = materialize(touched.union(parents.where(F.col("PRN_ID") != s.undefined)).distinct(), "affected")
    typed = store.read("typed", version)
    vanished = affected.join(typed, "TCK_ID", "left_anti") if removed else None
    changes["fact"] = fact_for(typed, affected, calendar, s, windows), vanished
    # They all follow from the typed rows, so small changes need not wait for each other.
    with ThreadPoolExecutor(len(changes)) as pool:
        for written in [pool.submit(store.stage, version, layer, *change) for layer, change in changes.items()]:
            written.result()


def apply_exports(store: LayerStore, batch: DataFrame, dates: list, calendar: DataFrame, s: Settings = DEFAULTS,
                  windows: DataFrame | None = None, batch_id: int | None = None) -> None:
    """Commit prepared exports to all three layers, writing only what they change."""
    done = store.table.committed_exports()
    overtaken = store.read("history") if done and min(dates) < max(done) else None
    version = store.table.new_version()
    store.stage(version, "history", newest_pairs(batch, overtaken))
    touched = batch.where(F.col("issue_key").isNotNull()).select(F.col("issue_key").alias("TCK_ID")).distinct()
    refresh_tickets(store, version, touched, calendar, s, windows, removed=False)
    store.commit(version, dates, batch_id)


def apply_pending(store: LayerStore, exports: DataFrame, calendar: DataFrame, s: Settings = DEFAULTS) -> list:
    """Apply every export that the store lacks, one commit each, in date order; returns their dates."""
    done = store.table.committed_exports()
    prepared = prepare_exports(exports)
    pending = [d for d in export_dates(exports) if d not in done]
    windows = E.broadcast_credit_windows(calendar, s) if pending else None
    for d in pending:
        apply_exports(store, prepared.where(F.col("export_date") == F.lit(d)), [d], calendar, s, windows)
    return pending


def restate_export(store: LayerStore, exports: DataFrame, day: dt.date, calendar: DataFrame,
                   s: Settings = DEFAULTS) -> str:
    """Bring all layers to what they were if the export of `day` had arrived as `exports` holds it now.

    `exports` holds all exports up to that day, at least; without rows of that day the export is withdrawn. A
    pair that only the old form held goes, one that an earlier export holds too gets that export's row back, and
    what later exports say stays. Everything is committed at once, so a stopped run changes nothing and can
    be repeated. Returns the version that holds the changes.
    """
    stored = store.read("history")
    now = prepare_exports(exports.where(F.col("export_date") <= F.lit(day)))
    hit = stored.where(F.col("export_date") == F.lit(day)).select(*PAIR)
    held = now.where(F.col("export_date") == F.lit(day))
    open_pairs = hit.union(newest_pairs(held, stored).select(*PAIR)).distinct()
    rows = latest_rows_per_pair(rows_of_few_keys(now, open_pairs, PAIR))
    version = store.table.new_version()
    store.stage(version, "history", rows, gone=hit.join(rows, same_keys(hit, rows, PAIR), "left_anti"))
    changes = store.spark.read.parquet(store.table.path(version, "history"))
    touched = changes.where("issue_key IS NOT NULL").select(F.col("issue_key").alias("TCK_ID")).distinct()
    refresh_tickets(store, version, touched, calendar, s)
    kept = store.table.committed_exports() - {day}
    store.commit(version, kept if held.isEmpty() else kept | {day}, kind="withdraw")
    return version


def withdraw_export(store: LayerStore, exports: DataFrame, withdrawn: dt.date, calendar: DataFrame,
                    s: Settings = DEFAULTS) -> DataFrame:
    """Take one export out of all layers and report the history pairs that changed.

    `exports` holds the other loaded exports.
    """
    if withdrawn not in store.table.committed_exports():
        return store.spark.createDataFrame([], "issue_key string, updated string, effect string, restored_from date")
    version = restate_export(store, exports.where(F.col("export_date") != F.lit(withdrawn)), withdrawn, calendar, s)
    return store.spark.read.parquet(store.table.path(version, "history")).select(
        *PAIR, F.when(F.col("_gone"), "removed").otherwise("restored").alias("effect"),
        F.when(~F.col("_gone"), F.col("export_date")).alias("restored_from"),
    )


def credit_changes(typed: DataFrame, old: DataFrame, new: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Typed rows whose update counts differently under two calendars, with both reporting sprints."""
    both = E.with_reporting_sprint(typed, old, s).withColumnRenamed("PI_RP_ID", "OLD_PI_RP_ID")
    both = E.with_reporting_sprint(both, new, s).withColumnRenamed("PI_RP_ID", "NEW_PI_RP_ID")
    return both.where("OLD_PI_RP_ID <> NEW_PI_RP_ID").select(
        "DEV_ID", "TCK_ID", "PI_ID", "UPD_DT", "STR_PNT", "OLD_PI_RP_ID", "NEW_PI_RP_ID"
    )


def refresh_calendar(store: LayerStore, old: DataFrame, new: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Bring the stored fact to a new calendar; returns the rows that now count toward another sprint."""
    changed = materialize(credit_changes(store.read("typed"), old, new, s), "credit_changes")
    tickets = changed.select("TCK_ID").distinct()
    if tickets.limit(1).count():
        version = store.table.new_version()
        untouched = {layer: store.read(layer).limit(0) for layer in store.keys if layer != "fact"}
        for layer, rows in untouched.items():
            store.stage(version, layer, rows)
        store.stage(version, "fact", fact_for(store.read("typed"), tickets, new, s))
        store.commit(version)
    return changed
