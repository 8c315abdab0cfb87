"""Jobs of the layered model: history, typed rows, dimensions, fact and wide table."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sprintlake.config import DEFAULTS, Settings
from sprintlake.jobs import sql as Q
from sprintlake.operators.latest import latest_by
from sprintlake.plans import dimensions as D
from sprintlake.plans import effort as E
from sprintlake.plans.history import EFFORT_SOURCE_COLUMNS, TYPED_SOURCE_COLUMNS, history_from_exports, load_history
from sprintlake.plans.typed import ticket_sprint_rows as typed_rows_of
from sprintlake.sources.tables import materialize, publish_view, read_source, replace_table, warehouse_path


LOG = logging.getLogger("sprintlake")


def source_key(source_dir: str) -> str:
    """A short stable name for a source folder, to keep tables of different sources apart."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


class Sources:
    """Readers of the source tables in one folder, and the layers one job derives from them.

    With `stage=True` the history and the typed rows are written once under the
    checkpoint folder and read back, so a job whose branches all read them scans
    the written layer instead of recomputing the merge per branch (and the
    lineage stays short). Jobs with a single consumer leave it off.
    """

    def __init__(self, spark: SparkSession, source_dir: str, stage: bool = False):
        self.spark = spark
        self.dir = source_dir
        self.stage = stage
        self._layers: dict = {}

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.dir, name)

    def exports(self) -> DataFrame:
        return self.table("ticket_export")

    def _materialized(self, name: str, build) -> DataFrame:
        if not self.stage:
            return build()
        if name not in self._layers:
            self._layers[name] = materialize(build(), name)
        return self._layers[name]

    def history(self) -> DataFrame:
        return self._materialized("history", lambda: history_from_exports(self.exports()))

    def typed_history(self) -> DataFrame:
        """The history restricted to the columns the typed rows read."""
        if self.stage and "history" in self._layers:
            return self._layers["history"]
        return history_from_exports(self.exports(), ["issue_key", "updated", *TYPED_SOURCE_COLUMNS])

    def effort_rows(self, s: Settings = DEFAULTS) -> DataFrame:
        """Typed rows with just the columns that the effort fact reads."""
        if self.stage:
            return self.typed(s)
        return typed_rows_of(history_from_exports(self.exports(), EFFORT_SOURCE_COLUMNS), s)

    def typed(self, s: Settings = DEFAULTS) -> DataFrame:
        if s is not DEFAULTS:
            return typed_rows_of(self.typed_history(), s)
        return self._materialized("typed", lambda: typed_rows_of(self.typed_history(), s))

    def calendar(self, as_of: dt.date | None = None, s: Settings = DEFAULTS) -> DataFrame:
        """The daily calendar; one object per job and settings."""
        key = ("calendar", as_of, id(s))
        if key not in self._layers:
            self._layers[key] = D.dim_sprint_date(self.table("sprint_period"), as_of, s)
        return self._layers[key]

    def developers(self, s: Settings = DEFAULTS) -> DataFrame:
        return D.dim_developer(self.table("developer_roster"), s)

    def fact(self, s: Settings = DEFAULTS) -> DataFrame:
        return E.fct_dev_effort(self.effort_rows(s), self.calendar(s=s), s)

    def wide(self, s: Settings = DEFAULTS) -> DataFrame:
        rows = self.effort_rows(s)
        cal = self.calendar(s=s)
        fact = E.fct_dev_effort(rows, cal, s)
        # The wide table needs only the latest status, for which titles and dates are not read.
        latest = latest_by(rows, ["TCK_ID"], ["UPD_DT", "TCK_STS"], keep=["TCK_STS"])
        return E.obt_dev_performance(fact, self.developers(s), cal, latest, s)


def stored(spark: SparkSession, source_dir: str, *name: str) -> str:
    """Where the tables built from a source folder are kept, for every application that names it."""
    return warehouse_path(spark, source_key(source_dir), *name)


def ticket_history_load(spark: SparkSession, source_dir: str, expected: Sequence[dt.date] | None = None) -> DataFrame:
    """Version history of every export, keyed by (issue_key, updated) as raw text.

    The history is a lasting table: the first load creates it, and a later one,
    also of another application, merges the exports it lacks in one pass.
    Running again over the same exports changes nothing. `expected` names export
    dates that must have rows; an empty one stops the load before it writes.
    """
    exports = Sources(spark, source_dir).exports()
    store = load_history(spark, exports, stored(spark, source_dir, "bronze", "ticket_history"), None, expected)
    history = store.read("history")
    LOG.info("history holds %d rows", history.count())
    return history


def ticket_sprint_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ticket rows, one per version and listed sprint; replaces the typed table."""
    return replace_table(Sources(spark, source_dir).typed(), stored(spark, source_dir, "bronze", "ticket_sprint_rows"))


def dim_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ticket attribute combinations with the delay flag; replaces the ticket dimension."""
    out = D.dim_ticket(Sources(spark, source_dir).typed())
    return replace_table(out, stored(spark, source_dir, "silver", "dim_ticket"))


def dim_ticket_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per ticket from its latest version, with the delay flag."""
    return D.dim_ticket_latest(Sources(spark, source_dir).typed())


def dim_developer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renamed and filled roster lines; replaces the developer dimension."""
    return replace_table(Sources(spark, source_dir).developers(), stored(spark, source_dir, "silver", "dim_developer"))


def dim_sprint_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sprint calendar as of the reporting date; replaces the calendar table."""
    return replace_table(Sources(spark, source_dir).calendar(), stored(spark, source_dir, "silver", "dim_sprint_date"))


def reporting_sprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each typed row, the sprint its update is credited to, or 'Undefined'."""
    src = Sources(spark, source_dir)
    return E.reporting_sprint(src.effort_rows(), src.calendar())


def fct_dev_effort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The developer effort fact; written as a table and served newest update first."""
    src = Sources(spark, source_dir)
    written = replace_table(src.fact(), stored(spark, source_dir, "silver", "fct_dev_effort"))
    return E.sort_by_recency(written)


def obt_dev_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide reporting table, published as a gold view."""
    return publish_view(Sources(spark, source_dir).wide(), "obt_dev_performance")


TICKET_HISTORY_LOAD_SQL = Q.with_ctes(Q.HISTORY) + " SELECT * FROM hist"
TICKET_SPRINT_ROWS_SQL = Q.with_ctes(Q.TYPED) + " SELECT * FROM typed"
DIM_TICKET_SQL = Q.with_ctes(Q.TYPED) + """
SELECT DISTINCT TCK_ID, PRN_ID, TCK_NM, TCK_STS, STR_DT, END_DT,
       count(*) OVER (PARTITION BY TCK_ID) > 1 AS DLAY_FLG
FROM typed"""
DIM_TICKET_LATEST_SQL = Q.with_ctes(Q.TYPED, Q.TICKET_LATEST) + " SELECT * FROM ticket_latest"
DIM_DEVELOPER_SQL = Q.with_ctes(Q.DEVELOPERS) + " SELECT * FROM developers"
DIM_SPRINT_DATE_SQL = Q.with_ctes(Q.calendar()) + " SELECT PI_ID, PI_NUM, ITR_ID, CAL_DT, STR_DT, END_DT, ACT_FLG FROM calendar"
REPORTING_SPRINT_SQL = Q.with_ctes(Q.TYPED, Q.calendar(), Q.CREDIT) + " SELECT TCK_ID, PI_ID, UPD_DT, PI_RP_ID FROM fact"
FCT_DEV_EFFORT_SQL = Q.with_ctes(Q.TYPED, Q.calendar(), Q.CREDIT) + " SELECT * FROM fact"
OBT_DEV_PERFORMANCE_SQL = (
    Q.with_ctes(Q.TYPED, Q.calendar(), Q.CREDIT, Q.TICKET_LATEST, Q.DEVELOPERS, Q.WIDE) + " SELECT * FROM wide"
)


def fct_dev_effort_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The effort fact exactly as the original joins produce it, each distinct row with its copy count."""
    src = Sources(spark, source_dir)
    return E.fct_dev_effort_as_written(src.effort_rows(), src.calendar())


def obt_dev_performance_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table exactly as the original joins produce it, each distinct row with its copy count."""
    src = Sources(spark, source_dir)
    typed = src.typed()
    cal = src.calendar()
    fact = E.fct_dev_effort_as_written(typed, cal)
    return E.obt_dev_performance_as_written(fact, src.developers(), cal, D.dim_ticket(typed))


def unattributed_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows listing a calendar sprint whose update was not credited to it, per sprint and reason."""
    src = Sources(spark, source_dir)
    return E.unattributed_updates(src.effort_rows(), src.calendar())


UNATTRIBUTED_UPDATES_SQL = Q.with_ctes(Q.TYPED, Q.calendar()) + """,
b AS (
  SELECT 'DDE ' || PI_ID AS label, PI_ID,
         CAST(min(STR_DT) AS TIMESTAMP) + INTERVAL '13 hours 30 minutes 1 second' AS cut,
         CAST(min(STR_DT) + 1 AS TIMESTAMP) AS lo,
         CAST(max(END_DT) + 1 AS TIMESTAMP) + INTERVAL '13 hours 30 minutes 1 second' AS hi
  FROM calendar WHERE PI_ID IS NOT NULL GROUP BY PI_ID),
m AS (
  SELECT b.PI_ID, t.TCK_ID,
         CASE WHEN t.UPD_DT = TIMESTAMP '1900-01-01 00:00:00' THEN 'no_update_time'
              WHEN t.UPD_DT <= b.cut THEN 'before_sprint'
              WHEN t.UPD_DT < b.lo THEN 'first_day_gap'
              WHEN t.UPD_DT > b.hi THEN 'after_sprint' END AS reason
  FROM typed t JOIN b ON t.PI_ID = b.label)
SELECT PI_ID, reason, count(*) AS rows, count(DISTINCT TCK_ID) AS tickets FROM m WHERE reason IS NOT NULL GROUP BY 1, 2"""
