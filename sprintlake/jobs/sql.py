"""Shared DuckDB SQL building blocks for the independent result checks.

The source tables are DuckDB views named after them. These common table
expressions restate the history, typed rows and calendar in plain SQL so each
check is self-contained.
"""

# Latest export per NULL-safe (issue_key, updated) pair; ties go to the greatest row.
HISTORY = """
hist AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, CAST(e.export_date AS TIMESTAMP) AS Extracted_At,
           row_number() OVER (
             PARTITION BY e.issue_key, e.updated
             ORDER BY e.export_date DESC, e.status DESC NULLS LAST, e.sprint DESC NULLS LAST, e.story_points DESC NULLS LAST, e.parent_key DESC NULLS LAST,
                      e.assignee_account_id DESC NULLS LAST, e.assignee DESC NULLS LAST,
                      e.issue_type DESC NULLS LAST, e.issue_start_date DESC NULLS LAST,
                      e.issue_end_date DESC NULLS LAST, e.summary DESC NULLS LAST, e.created DESC NULLS LAST, e.issue_id DESC NULLS LAST,
                      e.priority DESC NULLS LAST, e.labels DESC NULLS LAST) AS rn
    FROM ticket_export e) WHERE rn = 1)"""


def ts(expr: str) -> str:
    """Parse 'YYYY-MM-DD[( |T)HH:MM:SS]' text as a timestamp, NULL otherwise."""
    return (
        f"(CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$') "
        f"THEN TRY_CAST(replace({expr}, 'T', ' ') AS TIMESTAMP) END)"
    )


def dt(expr: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({expr} AS DATE) END)"


def pts(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_matches(trim({expr}), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') "
        f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"
    )


SENTINEL_TS = "TIMESTAMP '1900-01-01 00:00:00'"

TYPED = HISTORY + f""",
typed_v AS (
  SELECT issue_key AS TCK_ID,
         COALESCE(parent_key, 'Undefined') AS PRN_ID,
         COALESCE(assignee_account_id, 'Undefined') AS DEV_ID,
         COALESCE(sprint, 'Undefined') AS SPRINTS,
         COALESCE(assignee, 'Undefined') AS ASN_NM,
         COALESCE(summary, 'Undefined') AS TCK_NM,
         COALESCE(issue_type, 'Undefined') AS TCK_TP,
         COALESCE(status, 'Undefined') AS TCK_STS,
         COALESCE({pts('story_points')}, 0.0) AS STR_PNT,
         COALESCE({dt('issue_start_date')}, DATE '1900-01-01') AS STR_DT,
         COALESCE({ts('issue_end_date')}, {SENTINEL_TS}) AS END_DT,
         COALESCE({ts('updated')}, {SENTINEL_TS}) AS UPD_DT
  FROM hist WHERE issue_key IS NOT NULL),
typed AS (
  SELECT TCK_ID, PRN_ID, DEV_ID, unnest(string_split(SPRINTS, ';')) AS PI_ID,
         ASN_NM, TCK_NM, TCK_TP, TCK_STS, STR_PNT, STR_DT, END_DT, UPD_DT
  FROM typed_v)"""

# History versions with a parseable update time (sentinel left out).
VERSIONS = HISTORY + f""",
versions AS (
  SELECT h.*, COALESCE({ts('updated')}, {SENTINEL_TS}) AS UPD_DT,
         COALESCE({pts('story_points')}, 0.0) AS STR_PNT
  FROM hist h
  WHERE issue_key IS NOT NULL AND COALESCE({ts('updated')}, {SENTINEL_TS}) <> {SENTINEL_TS})"""


def calendar(as_of: str = "2025-06-16", source: str = "sprint_period") -> str:
    """Daily sprint calendar CTEs ending in `calendar`."""
    return f"""
cal_days AS (
  SELECT p.*, CAST(p.Start_Date + CAST(i AS INTEGER) AS DATE) AS CAL_DT
  FROM {source} p, unnest(range(0, CAST(p.End_Date - p.Start_Date AS BIGINT) + 1)) AS t(i)
  WHERE p.ITERATION_NUMBER IS NOT NULL AND p.Start_Date <= p.End_Date),
cal_prev AS (
  SELECT *, 'PI' || lpad(n, CAST(greatest(length(n), 2) AS INTEGER), '0') AS prev
  FROM (SELECT *, CAST(TRY_CAST(substr(PI_NUMBER, 3) AS BIGINT) - 1 AS VARCHAR) AS n FROM cal_days)),
cal_rel AS (
  SELECT CASE WHEN ITERATION_NUMBER = 'Extended' THEN PI_NUMBER || ' Iteration 5'
              WHEN ITERATION_NUMBER = 'Planning Week' THEN prev || ' Iteration 5'
              ELSE PI_Iteration END AS PI_ID,
         CASE WHEN ITERATION_NUMBER = 'Planning Week' THEN prev ELSE PI_NUMBER END AS PI_NUM,
         CASE WHEN ITERATION_NUMBER = 'Planning Week' THEN 'Iteration 5' ELSE ITERATION_NUMBER END AS ITR_ID,
         CAL_DT, Start_Date, End_Date
  FROM cal_prev),
cal_w AS (
  SELECT PI_ID, PI_NUM, ITR_ID, CAL_DT,
         min(Start_Date) OVER (PARTITION BY PI_ID) AS STR_DT,
         max(End_Date) OVER (PARTITION BY PI_ID) AS END_DT
  FROM cal_rel),
calendar AS (
  SELECT *, COALESCE(DATE '{as_of}' BETWEEN STR_DT AND END_DT, false) AS ACT_FLG FROM cal_w)"""


CREDIT = """
bounds AS (
  SELECT 'DDE ' || PI_ID AS label,
         CAST(min(STR_DT) + 1 AS TIMESTAMP) AS lo,
         CAST(max(END_DT) + 1 AS TIMESTAMP) + INTERVAL '13 hours 30 minutes 1 second' AS hi
  FROM calendar WHERE PI_ID IS NOT NULL GROUP BY PI_ID),
parents AS (SELECT DISTINCT PRN_ID AS parent FROM typed WHERE PRN_ID <> 'Undefined'),
fact AS (
  SELECT t.DEV_ID, t.TCK_ID, t.PRN_ID, t.PI_ID,
         CASE WHEN b.label IS NOT NULL AND t.UPD_DT BETWEEN b.lo AND b.hi THEN t.PI_ID ELSE 'Undefined' END AS PI_RP_ID,
         t.UPD_DT,
         CASE WHEN t.TCK_STS = 'Done' THEN t.UPD_DT END AS CMP_DT,
         t.STR_PNT,
         p.parent IS NOT NULL AS PRN_FLG
  FROM typed t LEFT JOIN bounds b ON t.PI_ID = b.label LEFT JOIN parents p ON t.TCK_ID = p.parent)"""

TICKET_LATEST = """
ticket_latest AS (
  SELECT TCK_ID, PRN_ID, TCK_NM, TCK_STS, STR_DT, END_DT, n > 1 AS DLAY_FLG FROM (
    SELECT *, row_number() OVER (PARTITION BY TCK_ID ORDER BY UPD_DT DESC, TCK_STS DESC, TCK_NM DESC,
                                 PRN_ID DESC, STR_DT DESC, END_DT DESC) AS rn,
           count(*) OVER (PARTITION BY TCK_ID) AS n
    FROM typed) WHERE rn = 1)"""

DEVELOPERS = """
developers AS (
  SELECT JIRA_ID AS DEV_ID, Name AS VIE_NM, COALESCE(ENGLISH_NAME, 'Undefined') AS ENG_NM,
         COALESCE(SPOKE_NAME, 'Undefined') AS SPK_NM, COALESCE(ROLE, 'Undefined') AS ROLE,
         COALESCE(CLV_START_DATE, DATE '1900-01-01') AS CLV_SRT_DT,
         COALESCE(PROJECT_START_DATE, DATE '1900-01-01') AS PJC_SRT_DT
  FROM developer_roster WHERE JIRA_ID IS NOT NULL AND JIRA_ID <> '')"""

WIDE = """
lookup AS (
  SELECT DISTINCT 'DDE ' || PI_ID AS rp, PI_NUM,
         CASE WHEN ITR_ID = 'Extended' THEN 'Iteration 5' ELSE ITR_ID END AS ITR_ID, ACT_FLG
  FROM calendar),
wide AS (
  SELECT f.TCK_ID, f.PRN_ID, f.PI_RP_ID, f.UPD_DT, f.CMP_DT, f.STR_PNT, f.PRN_FLG,
         d.ENG_NM AS DEV_NM, d.SPK_NM, d.ROLE, c.PI_NUM, c.ITR_ID, c.ACT_FLG,
         CASE WHEN t.TCK_STS IN ('Done', 'TO DO') THEN t.TCK_STS ELSE 'In Progress' END AS TCK_STS
  FROM fact f
  JOIN ticket_latest t ON f.TCK_ID = t.TCK_ID
  JOIN (SELECT DISTINCT * FROM developers) d ON f.DEV_ID = d.DEV_ID
  JOIN lookup c ON f.PI_RP_ID = c.rp
  WHERE f.PI_RP_ID <> 'Undefined' AND NOT f.PRN_FLG AND t.TCK_STS NOT IN ('Backlog', 'Cancelled'))"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts)


def renamed(sql: str, suffix: str, names: tuple[str, ...]) -> str:
    """The same CTE text with the given CTE names suffixed, so two variants can share one query."""
    import re

    for n in sorted(names, key=len, reverse=True):
        sql = re.sub(rf"\b{n}\b", f"{n}{suffix}", sql)
    return sql


def exports_until(sql: str, until: str) -> str:
    """Restrict the history CTE to exports dated on or before `until`."""
    return sql.replace("FROM ticket_export e)", f"FROM ticket_export e WHERE e.export_date <= DATE '{until}')")


CALENDAR_NAMES = ("cal_days", "cal_prev", "cal_rel", "cal_w", "calendar")
TYPED_NAMES = ("hist", "typed_v", "typed")
FACT_NAMES = ("bounds", "parents", "fact")
