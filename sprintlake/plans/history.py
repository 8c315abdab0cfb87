"""Bronze: the version history of tickets, merged from weekly exports.

The history holds one row per (issue_key, updated) pair, compared as raw text
and NULL-safe; each pair carries the values of the latest export containing it
and `Extracted_At`, that export's date at midnight. Pairs never disappear.

Upserting the exports one by one in date order and keeping, for every pair,
the row of its latest export give the same table, so a backfill of many exports
is one aggregate (one shuffle with map-side combining) rather than one rewrite
per export. `load_history` applies pending exports to a stored history and
records each commit, so a stopped load resumes where it stopped.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.parse import ntz, parse_timestamp
from sprintlake.functions.text import clean_headers
from sprintlake.operators.latest import latest_by
from sprintlake.operators.merge import append_new_columns, check_unambiguous, merge_upsert
from sprintlake.sources.layers import LayerStore, rows_of_few_keys, same_keys
from sprintlake.sources.tables import EmptyExtractError, materialize

LOG = logging.getLogger("sprintlake")

PAIR = ["issue_key", "updated"]

# Tie-break order among rows of one pair inside the latest export. A history
# restricted to a prefix of it picks the same values as the full one, so the fact
# reads only its own columns, and the long titles come last but for the columns
# that no layer types.
EFFORT_SOURCE_COLUMNS = ["status", "sprint", "story_points", "parent_key", "assignee_account_id"]
TYPED_SOURCE_COLUMNS = [
    *EFFORT_SOURCE_COLUMNS, "assignee", "issue_type", "issue_start_date", "issue_end_date", "summary",
]
OTHER_COLUMNS = ["created", "issue_id", "priority", "labels"]


def stamp_extracted_at(df: DataFrame, at=None) -> DataFrame:
    """Add the load stamp: a fixed instant, or the row's export date at midnight."""
    stamp = ntz(at) if at is not None else F.col("export_date").cast("timestamp_ntz")
    return df.withColumn("Extracted_At", stamp)


def prepare_exports(exports: DataFrame) -> DataFrame:
    """Clean headers and stamp each row with its export's load time."""
    return stamp_extracted_at(clean_headers(exports))


def _tie_order(columns) -> list[str]:
    known = ["export_date", *TYPED_SOURCE_COLUMNS, *OTHER_COLUMNS]
    return [c for c in known if c in columns] + [c for c in columns if c not in known and c not in PAIR]


def history_from_exports(exports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The history after upserting every export in date order, computed in one pass.

    For each NULL-safe pair, the row of the latest export wins; exact repeats
    collapse; when one export holds differing rows for a pair, the greatest row
    in the tie-break order wins, so the result is deterministic. `columns`
    restricts the output (and the scan) to a prefix of that order.
    """
    rows = prepare_exports(exports)
    if columns is not None:
        rows = rows.select("export_date", *PAIR, *[c for c in columns if c not in PAIR and c != "export_date"],
                           "Extracted_At")
    return latest_rows_per_pair(rows)


def latest_rows_per_pair(batch: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """Collapse several exports into what upserting them in order leaves per pair."""
    order = [c for c in _tie_order(batch.columns) if c not in keys]
    return latest_by(batch, keys, order, keep=[c for c in batch.columns if c not in keys]).select(*batch.columns)


def split_by_export(rows: DataFrame) -> DataFrame:
    """What each export holds per pair, written in one pass with a folder per export.

    Rows are dealt in the order of their exports: a task gets few exports, so there are few files, and a large
    export is shared by several tasks.
    """
    keys = ["export_date", *PAIR]
    return materialize(latest_rows_per_pair(rows.repartitionByRange(*keys), keys), "exports", by="export_date")


def export_dates(exports: DataFrame) -> list:
    """The distinct export dates, ascending (one small value per weekly export)."""
    return sorted(r[0] for r in exports.select("export_date").distinct().collect())


def history_store(spark: SparkSession, root: str) -> LayerStore:
    """The stored history at `root`; changes replace whole (issue_key, updated) pairs."""
    return LayerStore(spark, root, {"history": PAIR}, growth=4)


def newest_pairs(batch: DataFrame, stored: DataFrame | None, collapsed: bool = False) -> DataFrame:
    """What a batch of exports changes in a stored history: its latest row per pair.

    Pairs that a later, already stored export holds too stay as they are. A `collapsed` batch has one row per pair.
    """
    rows = batch if collapsed else latest_rows_per_pair(batch)
    if stored is None:
        return rows
    later = stored.select(*PAIR, F.col("export_date").alias("_stored"))
    return rows.join(later, same_keys(rows, later, PAIR) & (later["_stored"] > rows["export_date"]), "left_anti")


def load_history(spark: SparkSession, exports: DataFrame, root: str, exports_per_commit: int | None = 1,
                 expected: Sequence | None = None) -> LayerStore:
    """Apply every export not yet committed to the history stored at `root`, in date order.

    `exports` may hold just the new ones. Each commit takes `exports_per_commit` exports (None: all pending
    ones) and writes only the pairs they hold. It becomes visible as a whole, so a load that was stopped
    applies exactly the rest when it is run again, and a finished load changes nothing. The first commit
    creates the table. If there are several commits to make, the exports are split first, so that each commit reads
    its own instead of searching all of them. `expected` names export dates that must have rows; a missing one
    stops the load before anything is written.
    """
    store = history_store(spark, root)
    done = store.table.committed_exports()
    found = export_dates(exports)
    empty = sorted(set(expected or []) - set(found) - done)
    if empty or not (found or done):
        raise EmptyExtractError(f"exports without rows: {empty or 'all'}")
    prepared = prepare_exports(exports)
    pending = [d for d in found if d not in done]
    step = exports_per_commit or max(1, len(pending))
    split = len(pending) > step
    if split:
        prepared = split_by_export(prepared.where(F.col("export_date").isin(pending)))
    for i in range(0, len(pending), step):
        group = pending[i : i + step]
        overtaken = store.read("history") if done and group[0] < max(done) else None
        batch = prepared.where(F.col("export_date").isin(group))
        version = store.table.new_version()
        store.stage(version, "history", newest_pairs(batch, overtaken, collapsed=split and len(group) == 1))
        store.commit(version, group)
        done.update(group)
        LOG.info("history took %d exports up to %s", len(group), group[-1])
    return store


def missing_pairs(exports: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct pairs of the exports that the stored history lacks.

    Repeats are dropped last, when few pairs are left; doing it first would shuffle all pairs once more.
    """
    pairs, held = exports.select(*PAIR), stored.select(*PAIR)
    return pairs.join(held, same_keys(pairs, held, PAIR), "left_anti").distinct()


def load_skipped_rows(store: LayerStore, exports: DataFrame) -> DataFrame:
    """Add every version that the stored history lacks, as left behind by loading rows at or after a mark.

    Returns one row per added pair: the latest export that holds it, and how many days its update lies below the
    latest one stored (NULL if it has no readable update time). Only keys are compared; full rows are read for
    what is missing. Running it again adds nothing.
    """
    stored = store.read("history")
    missing = materialize(missing_pairs(exports, stored), "missing_pairs")
    update = parse_timestamp(F.col("updated"))
    mark = stored.agg(F.max(F.to_date(update)).alias("mark")).select("mark").scalar()
    rows = prepare_exports(exports)
    version = store.table.new_version()
    store.stage(version, "history", latest_rows_per_pair(rows_of_few_keys(rows, missing, PAIR)))
    added = store.staged(version, "history")
    report = materialize(added.select(*PAIR, "export_date", F.datediff(mark, F.to_date(update)).alias("days_below")), "skipped")
    if not missing.isEmpty():
        store.commit(version)
    return report


def upsert_export(history: DataFrame, export: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """Generic upsert of one cleaned export into a history, with ambiguity detection."""
    src = export.dropDuplicates()
    check_unambiguous(src, keys)
    return merge_upsert(append_new_columns(history, src), src, keys, null_safe=True, check=False)


def merge_export_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Upsert consecutive groups of exports (oldest first) whose columns may differ.

    A later group may bring columns the history lacks; they are added, NULL on
    pairs the group does not touch, and no column is ever removed.
    """
    history = None
    for batch in batches:
        source = latest_rows_per_pair(prepare_exports(batch))
        history = source if history is None else merge_upsert(history, source, PAIR, null_safe=True, check=False)
    return history
