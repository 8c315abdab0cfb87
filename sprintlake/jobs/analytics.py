"""Version analytics and ticket rollup jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sprintlake.jobs import sql as Q
from sprintlake.jobs.core import Sources
from sprintlake.plans import analytics as A
from sprintlake.plans import gold as G
from sprintlake.plans.dimensions import dim_ticket_latest
from sprintlake.plans.models import delay_risk, story_points_estimate, ticket_features
from sprintlake.plans.typed import history_versions
from sprintlake.sources.tables import fresh_path, materialize

STATE_AS_OF = dt.datetime(2024, 9, 2, 13, 30, 1)
STALE_AS_OF = dt.datetime(2025, 6, 16, 0, 0, 0)
STALE_DAYS = 30


def _versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_versions(Sources(spark, source_dir).history())


def ticket_version_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticket version with its validity interval, as a slowly changing history."""
    return A.version_intervals(_versions(spark, source_dir))


def ticket_state_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ticket's state as it stood on 2024-09-02 at 13:30:01."""
    return A.ticket_state_as_of(_versions(spark, source_dir), STATE_AS_OF)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often tickets move between statuses across consecutive versions."""
    return A.status_transitions(_versions(spark, source_dir))


def points_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every re-estimation of story points between consecutive versions."""
    return A.points_change_log(Sources(spark, source_dir).history())


def stale_open_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open tickets idle for more than 30 days on 2025-06-16."""
    return A.stale_open_tickets(_versions(spark, source_dir), STALE_AS_OF, STALE_DAYS)


def cycle_time_by_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead and cycle hours of every finished ticket."""
    return A.cycle_time_by_ticket(_versions(spark, source_dir))


def sprint_burndown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remaining open and done points per sprint and calendar day."""
    src = Sources(spark, source_dir)
    return A.sprint_burndown(history_versions(src.history()), src.calendar())


def export_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets added, changed, unchanged and vanished between consecutive exports."""
    return A.export_diff(Sources(spark, source_dir).exports())


def late_version_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions that reached the exports after a newer version of the same ticket."""
    return A.late_version_report(Sources(spark, source_dir).exports())


def sprint_carry_over(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets carried across sprints, with sprints listed and reported."""
    return A.sprint_carry_over(Sources(spark, source_dir).fact())


def epic_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct children, finished children and child points per parent ticket."""
    typed = Sources(spark, source_dir).typed()
    return A.epic_progress(G.gold_dim_ticket(typed), G.gold_fct_dev_effort(typed))


def ticket_parent_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets named as parents, with distinct children and whether the parent exists."""
    return A.ticket_parent_flags(Sources(spark, source_dir).typed())


def duplicate_ticket_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest titles shared by several tickets after normalisation."""
    return A.duplicate_ticket_summaries(G.gold_dim_ticket(Sources(spark, source_dir).typed()))


def approx_distinct_tickets_by_sprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct tickets and developers per sprint label."""
    return A.approx_distinct_tickets_by_sprint(Sources(spark, source_dir).typed())


def approx_active_developers_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct accounts and tickets per weekly export."""
    return A.approx_active_developers_by_week(Sources(spark, source_dir).exports())


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lead time per issue type and PI."""
    return A.approx_lead_time_quantiles(_versions(spark, source_dir))


_ORDER = "UPD_DT, status NULLS FIRST, summary NULLS FIRST, updated NULLS FIRST"
_ORDER_DESC = "UPD_DT DESC, status DESC NULLS LAST, summary DESC NULLS LAST, updated DESC NULLS LAST"
_REST_DESC = (
    "export_date DESC, issue_type DESC NULLS LAST, assignee DESC NULLS LAST, sprint DESC NULLS LAST, "
    "story_points DESC NULLS LAST, issue_id DESC NULLS LAST, parent_key DESC NULLS LAST, created DESC NULLS LAST, "
    "issue_start_date DESC NULLS LAST, issue_end_date DESC NULLS LAST, assignee_account_id DESC NULLS LAST, "
    "priority DESC NULLS LAST, labels DESC NULLS LAST"
)

TICKET_VERSION_INTERVALS_SQL = Q.with_ctes(Q.VERSIONS) + f"""
SELECT issue_key, updated, status, UPD_DT AS valid_from,
       lead(UPD_DT) OVER (PARTITION BY issue_key ORDER BY {_ORDER}) AS valid_to,
       CAST(row_number() OVER (PARTITION BY issue_key ORDER BY {_ORDER}) AS INTEGER) AS version_no,
       lead(UPD_DT) OVER (PARTITION BY issue_key ORDER BY {_ORDER}) IS NULL AS is_current
FROM versions"""

TICKET_STATE_AS_OF_SQL = Q.with_ctes(Q.VERSIONS) + f"""
SELECT issue_key, status, sprint, assignee_account_id, STR_PNT, UPD_DT FROM (
  SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY {_ORDER_DESC}, {_REST_DESC}) AS rn
  FROM versions WHERE UPD_DT <= TIMESTAMP '2024-09-02 13:30:01') WHERE rn = 1"""

STATUS_TRANSITIONS_SQL = Q.with_ctes(Q.VERSIONS) + f"""
, s AS (
  SELECT issue_key, COALESCE(status, 'Undefined') AS st,
         lag(COALESCE(status, 'Undefined')) OVER (PARTITION BY issue_key ORDER BY {_ORDER}) AS prev
  FROM versions)
SELECT prev AS from_status, st AS to_status, count(*) AS moves, count(DISTINCT issue_key) AS tickets
FROM s WHERE prev IS NOT NULL AND prev <> st GROUP BY 1, 2"""

POINTS_CHANGE_LOG_SQL = Q.with_ctes(Q.HISTORY) + f"""
, v AS (
  SELECT *, {Q.ts('updated')} AS UPD_DT, COALESCE({Q.pts('story_points')}, 0.0) AS points
  FROM hist WHERE issue_key IS NOT NULL AND {Q.ts('updated')} IS NOT NULL),
c AS (SELECT issue_key, UPD_DT AS changed_at, lag(points) OVER (PARTITION BY issue_key ORDER BY {_ORDER}) AS old_points,
             points AS new_points FROM v)
SELECT * FROM c WHERE old_points IS NOT NULL AND old_points <> new_points"""

STALE_OPEN_TICKETS_SQL = Q.with_ctes(Q.VERSIONS) + f"""
, st AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY {_ORDER_DESC}, {_REST_DESC}) AS rn
    FROM versions WHERE UPD_DT <= TIMESTAMP '2025-06-16 00:00:00') WHERE rn = 1)
SELECT issue_key, status, assignee_account_id, UPD_DT,
       CAST(DATE '2025-06-16' - CAST(UPD_DT AS DATE) AS INTEGER) AS idle_days
FROM st
WHERE NOT COALESCE(status IN ('Done', 'Cancelled', 'Backlog'), false)
  AND UPD_DT < TIMESTAMP '2025-06-16 00:00:00' - INTERVAL 30 DAY"""

CYCLE = f"""
cycle AS (
  SELECT issue_key, created, started_at, done_at,
         (epoch(done_at) - epoch(created)) / 3600.0 AS lead_hours,
         (epoch(done_at) - epoch(started_at)) / 3600.0 AS cycle_hours
  FROM (
    SELECT issue_key, min({Q.ts('created')}) AS created,
           min(CASE WHEN status = 'In Progress' THEN UPD_DT END) AS started_at,
           min(CASE WHEN status = 'Done' THEN UPD_DT END) AS done_at
    FROM versions GROUP BY issue_key)
  WHERE done_at IS NOT NULL)"""

CYCLE_TIME_BY_TICKET_SQL = Q.with_ctes(Q.VERSIONS, CYCLE) + " SELECT * FROM cycle"

SPRINT_BURNDOWN_SQL = Q.with_ctes(Q.VERSIONS, Q.calendar()) + f"""
, sprints AS (SELECT DISTINCT PI_ID, STR_DT, END_DT FROM calendar),
days AS (
  SELECT PI_ID, STR_DT, END_DT, CAST(STR_DT + CAST(i AS INTEGER) AS DATE) AS CAL_DT
  FROM sprints, unnest(range(0, CAST(END_DT - STR_DT AS BIGINT) + 1)) AS t(i) WHERE STR_DT <= END_DT),
v AS (
  SELECT *, lead(UPD_DT) OVER (PARTITION BY issue_key ORDER BY {_ORDER}) AS next_upd FROM versions),
state AS (
  SELECT d.PI_ID, d.STR_DT, d.END_DT, d.CAL_DT, v.status, v.STR_PNT
  FROM days d JOIN v
    ON v.UPD_DT < CAST(d.CAL_DT + 1 AS TIMESTAMP)
   AND (v.next_upd IS NULL OR v.next_upd >= CAST(d.CAL_DT + 1 AS TIMESTAMP))
   AND list_contains(string_split(COALESCE(v.sprint, ''), ';'), 'DDE ' || d.PI_ID))
SELECT d.PI_ID, d.CAL_DT,
       COALESCE(sum(CASE WHEN NOT COALESCE(s.status IN ('Done', 'Cancelled'), false) THEN s.STR_PNT ELSE 0 END), 0.0)
         AS open_points,
       COALESCE(sum(CASE WHEN s.status = 'Done' THEN s.STR_PNT ELSE 0 END), 0.0) AS done_points
FROM days d LEFT JOIN state s
  ON s.PI_ID IS NOT DISTINCT FROM d.PI_ID AND s.STR_DT = d.STR_DT AND s.END_DT = d.END_DT AND s.CAL_DT = d.CAL_DT
GROUP BY d.PI_ID, d.STR_DT, d.END_DT, d.CAL_DT"""

EXPORT_DIFF_SQL = """
WITH rows AS (SELECT DISTINCT * FROM ticket_export WHERE issue_key IS NOT NULL),
states AS (
  SELECT export_date, issue_key,
         list_sort(list(to_json(struct_pack(issue_type, summary, assignee, status, sprint, story_points, issue_key,
           issue_id, parent_key, created, issue_start_date, issue_end_date, updated, assignee_account_id, priority,
           labels)))) AS st
  FROM rows GROUP BY export_date, issue_key),
dates AS (
  SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS prev
  FROM (SELECT DISTINCT export_date FROM ticket_export)),
cur AS (SELECT s.* FROM states s JOIN dates d ON s.export_date = d.export_date WHERE d.prev IS NOT NULL),
old AS (SELECT d.export_date, s.issue_key, s.st FROM states s JOIN dates d ON s.export_date = d.prev),
cmp AS (
  SELECT COALESCE(c.export_date, o.export_date) AS export_date,
         CASE WHEN o.issue_key IS NULL THEN 'added' WHEN c.issue_key IS NULL THEN 'vanished'
              WHEN c.st = o.st THEN 'unchanged' ELSE 'changed' END AS kind
  FROM cur c FULL OUTER JOIN old o ON c.export_date = o.export_date AND c.issue_key = o.issue_key)
SELECT export_date, kind, count(*) AS tickets FROM cmp GROUP BY 1, 2"""

LATE_VERSION_REPORT_SQL = f"""
WITH pairs AS (
  SELECT issue_key, updated, min(export_date) AS first_seen, max({Q.ts('updated')}) AS UPD_DT
  FROM ticket_export WHERE issue_key IS NOT NULL AND {Q.ts('updated')} IS NOT NULL
  GROUP BY issue_key, updated),
late AS (
  SELECT a.* FROM pairs a
  WHERE EXISTS (SELECT 1 FROM pairs b WHERE b.issue_key = a.issue_key AND b.UPD_DT > a.UPD_DT
                AND b.first_seen < a.first_seen))
SELECT first_seen AS export_date, count(*) AS late_versions, count(DISTINCT issue_key) AS tickets,
       CAST(max(first_seen - CAST(UPD_DT AS DATE)) AS INTEGER) AS max_lag_days
FROM late GROUP BY first_seen"""

SPRINT_CARRY_OVER_SQL = Q.with_ctes(Q.TYPED, Q.calendar(), Q.CREDIT) + """
SELECT TCK_ID,
       count(DISTINCT CASE WHEN PI_ID <> 'Undefined' THEN PI_ID END) AS sprints_listed,
       count(DISTINCT CASE WHEN PI_RP_ID <> 'Undefined' THEN PI_RP_ID END) AS sprints_reported,
       arg_max(STR_PNT, struct_pack(u := UPD_DT, p := STR_PNT)) AS last_points,
       bool_or(CMP_DT IS NOT NULL) AS done
FROM fact GROUP BY TCK_ID
HAVING count(DISTINCT CASE WHEN PI_ID <> 'Undefined' THEN PI_ID END) > 1"""

_GOLD = """
gold_ticket AS (
  SELECT TCK_ID, TCK_NM, PRN_ID, TCK_STS FROM (
    SELECT *, row_number() OVER (PARTITION BY TCK_ID ORDER BY UPD_DT DESC, TCK_STS DESC, STR_PNT DESC, DEV_ID DESC,
                                 PRN_ID DESC, PI_ID DESC, ASN_NM DESC, TCK_NM DESC, TCK_TP DESC, STR_DT DESC,
                                 END_DT DESC) AS rn
    FROM typed) WHERE rn = 1),
gold_fact AS (
  SELECT TCK_ID, PI_ID, UPD_DT, STR_PNT FROM (
    SELECT *, row_number() OVER (PARTITION BY TCK_ID, PI_ID ORDER BY UPD_DT DESC, TCK_STS DESC, STR_PNT DESC,
                                 DEV_ID DESC) AS rn FROM typed) WHERE rn = 1),
ticket_points AS (
  SELECT TCK_ID, arg_max(STR_PNT, struct_pack(u := UPD_DT, p := STR_PNT)) AS points FROM gold_fact GROUP BY TCK_ID)"""

EPIC_PROGRESS_SQL = Q.with_ctes(Q.TYPED, _GOLD) + """
SELECT c.PRN_ID, count(*) AS children,
       count(*) FILTER (WHERE c.TCK_STS = 'Done') AS done_children,
       count(*) FILTER (WHERE c.TCK_STS = 'Cancelled') AS cancelled_children,
       sum(tp.points) AS child_points,
       (SELECT p.TCK_STS FROM gold_ticket p WHERE p.TCK_ID = c.PRN_ID) AS parent_status
FROM gold_ticket c LEFT JOIN ticket_points tp ON c.TCK_ID = tp.TCK_ID
WHERE c.PRN_ID <> 'Undefined' GROUP BY c.PRN_ID"""

TICKET_PARENT_FLAGS_SQL = Q.with_ctes(Q.TYPED) + """
SELECT PRN_ID, count(DISTINCT TCK_ID) AS children,
       PRN_ID IN (SELECT TCK_ID FROM typed) AS parent_exists
FROM typed WHERE PRN_ID <> 'Undefined' GROUP BY PRN_ID"""

DUPLICATE_TICKET_SUMMARIES_SQL = Q.with_ctes(Q.TYPED, _GOLD) + r"""
, t AS (SELECT TCK_ID, trim(regexp_replace(lower(nfc_normalize(TCK_NM)), '\s+', ' ', 'g')) AS title
        FROM gold_ticket WHERE TCK_NM <> 'Undefined')
SELECT title, count(*) AS tickets, min(TCK_ID) AS first_key FROM t GROUP BY title HAVING count(*) >= 2"""


def ticket_root_ancestor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticket's top ancestor through its latest parent links, with depth and how the chain stops."""
    from sprintlake.plans.hierarchy import root_ancestors

    return root_ancestors(G.gold_dim_ticket(Sources(spark, source_dir).typed()))


def root_epic_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points and completion over all descendants of each top ancestor."""
    from sprintlake.plans.hierarchy import root_ancestors, root_epic_rollup as rollup

    typed = Sources(spark, source_dir).typed()
    tickets = G.gold_dim_ticket(typed)
    points = A.latest_points_per_ticket(G.gold_fct_dev_effort(typed))
    return rollup(root_ancestors(tickets), tickets, points)


ANCESTORS = """
walk AS (
  SELECT TCK_ID AS start, TCK_ID AS cur, 0 AS depth, [TCK_ID] AS visited FROM gold_ticket
  UNION ALL
  SELECT w.start, p.TCK_ID, w.depth + 1, list_append(w.visited, p.TCK_ID)
  FROM walk w JOIN gold_ticket c ON c.TCK_ID = w.cur JOIN gold_ticket p ON p.TCK_ID = c.PRN_ID
  WHERE c.PRN_ID <> 'Undefined' AND NOT list_contains(w.visited, c.PRN_ID)),
last_step AS (SELECT start, arg_max(cur, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY start),
ancestors AS (
  SELECT l.start AS TCK_ID, l.root_id, CAST(l.depth AS INTEGER) AS depth,
         CASE WHEN r.PRN_ID = 'Undefined' THEN 'root'
              WHEN r.PRN_ID NOT IN (SELECT TCK_ID FROM gold_ticket) THEN 'dangling' ELSE 'cycle' END AS stop
  FROM last_step l JOIN gold_ticket r ON r.TCK_ID = l.root_id)"""

TICKET_ROOT_ANCESTOR_SQL = "WITH RECURSIVE " + Q.with_ctes(Q.TYPED, _GOLD, ANCESTORS)[len("WITH "):] + (
    " SELECT * FROM ancestors"
)

ROOT_EPIC_ROLLUP_SQL = "WITH RECURSIVE " + Q.with_ctes(Q.TYPED, _GOLD, ANCESTORS)[len("WITH "):] + """
SELECT a.root_id, count(*) AS descendants, count(*) FILTER (WHERE g.TCK_STS = 'Done') AS done,
       COALESCE(sum(COALESCE(tp.points, 0.0)), 0.0) AS points, CAST(max(a.depth) AS INTEGER) AS max_depth
FROM ancestors a JOIN gold_ticket g ON a.TCK_ID = g.TCK_ID LEFT JOIN ticket_points tp ON a.TCK_ID = tp.TCK_ID
WHERE a.depth >= 1 GROUP BY a.root_id"""


def _stored_features(src: Sources) -> DataFrame:
    return materialize(ticket_features(src.history(), src.table("developer_roster")), "ticket_features")


def delay_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a ticket created from 2025 on is delayed across sprints; the model is saved."""
    src = Sources(spark, source_dir, stage=True)
    features = _stored_features(src)
    labels = materialize(dim_ticket_latest(src.typed()).select("TCK_ID", "DLAY_FLG"), "delay_labels")
    return delay_risk(features, labels, fresh_path(spark, "models", "delay_risk"))


def story_point_estimator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggested story points of tickets created from 2025 on that were estimated at first; the model is saved."""
    features = _stored_features(Sources(spark, source_dir, stage=True))
    estimates = story_points_estimate(features, fresh_path(spark, "models", "story_points"))
    return estimates.join(features.where("points > 0").select("TCK_ID"), "TCK_ID", "left_semi")


def near_duplicate_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of tickets whose latest titles are highly similar but not identical."""
    return A.near_duplicate_titles(G.gold_dim_ticket(Sources(spark, source_dir).typed()))


def sprint_scope_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets planned, added mid-sprint and dropped before the close, per calendar sprint."""
    src = Sources(spark, source_dir)
    return A.sprint_scope_change(history_versions(src.history()), src.calendar())


_LAST = "UPD_DT DESC, status DESC NULLS LAST, summary DESC NULLS LAST, updated DESC NULLS LAST"

SPRINT_SCOPE_CHANGE_SQL = Q.with_ctes(Q.VERSIONS, Q.calendar()) + f""",
b AS (
  SELECT PI_ID, 'DDE ' || PI_ID AS p, CAST(min(STR_DT) AS TIMESTAMP) AS start,
         CAST(max(END_DT) + 1 AS TIMESTAMP) + INTERVAL '13 hours 30 minutes 1 second' AS close
  FROM calendar WHERE PI_ID IS NOT NULL GROUP BY PI_ID),
lv AS (
  SELECT b.PI_ID, b.start, b.close, v.issue_key, v.UPD_DT, v.status, v.summary, v.updated
  FROM versions v JOIN b ON list_contains(string_split(COALESCE(v.sprint, ''), ';'), b.p)
  WHERE v.UPD_DT <= b.close),
listed AS (
  SELECT * FROM (SELECT *, min(UPD_DT) OVER (PARTITION BY PI_ID, issue_key) AS first_listed,
                        row_number() OVER (PARTITION BY PI_ID, issue_key ORDER BY {_LAST}) AS rn FROM lv)
  WHERE rn = 1),
last_any AS (
  SELECT * FROM (
    SELECT l.PI_ID, v.issue_key, v.UPD_DT, v.status, v.summary, v.updated,
           row_number() OVER (PARTITION BY l.PI_ID, v.issue_key ORDER BY v.{_LAST.replace(", ", ", v.")}) AS rn
    FROM listed l JOIN versions v ON v.issue_key = l.issue_key AND v.UPD_DT <= l.close)
  WHERE rn = 1)
SELECT l.PI_ID,
       count(*) FILTER (WHERE l.first_listed < l.start + INTERVAL 1 DAY) AS planned,
       count(*) FILTER (WHERE NOT (l.first_listed < l.start + INTERVAL 1 DAY)) AS added,
       count(*) FILTER (WHERE a.UPD_DT IS DISTINCT FROM l.UPD_DT OR a.status IS DISTINCT FROM l.status
                        OR a.summary IS DISTINCT FROM l.summary OR a.updated IS DISTINCT FROM l.updated) AS dropped
FROM listed l JOIN last_any a ON a.PI_ID = l.PI_ID AND a.issue_key = l.issue_key
GROUP BY l.PI_ID"""
