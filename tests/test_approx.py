"""Approximate queries against exact brute-force counts, within their stated error."""

import duckdb
import pytest
from pyspark.sql import functions as F

from sprintlake.jobs import analytics
from sprintlake.jobs.core import Sources
from sprintlake.plans.analytics import cycle_time_by_ticket, program_increment
from sprintlake.plans.typed import history_versions
from tests.conftest import data_dir


def within(est, exact):
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_tickets_by_sprint(spark, folder):
    path = data_dir(folder)
    est = {r["PI_ID"]: r for r in analytics.approx_distinct_tickets_by_sprint(spark, path).collect()}
    exact = Sources(spark, path).typed().groupBy("PI_ID").agg(
        F.countDistinct("TCK_ID").alias("t"), F.countDistinct("DEV_ID").alias("d")).collect()
    assert set(est) == {r["PI_ID"] for r in exact}
    for r in exact:
        assert within(est[r["PI_ID"]]["tickets_est"], r["t"])
        assert within(est[r["PI_ID"]]["devs_est"], r["d"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_developers_by_week(spark, folder):
    path = data_dir(folder)
    est = {r["export_date"]: r for r in analytics.approx_active_developers_by_week(spark, path).collect()}
    exact = duckdb.sql(
        f"SELECT export_date, count(DISTINCT assignee_account_id) d, count(DISTINCT issue_key) t "
        f"FROM read_parquet('{path}/ticket_export.parquet') GROUP BY 1").fetchall()
    assert set(est) == {r[0] for r in exact}
    for d, devs, tickets in exact:
        assert within(est[d]["devs_est"], devs)
        assert within(est[d]["tickets_est"], tickets)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lead_time_quantiles_rank_error(spark, folder):
    path = data_dir(folder)
    versions = history_versions(Sources(spark, path).history())
    est = {(r["issue_type"], r["PI"]): r for r in analytics.approx_lead_time_quantiles(spark, path).collect()}
    ct = cycle_time_by_ticket(versions).where(F.col("lead_hours").isNotNull())
    typed = versions.where(F.col("status") == "Done").groupBy("issue_key", F.col("UPD_DT").alias("done_at")).agg(
        F.max(F.coalesce("issue_type", F.lit("Undefined"))).alias("issue_type"))
    rows = ct.join(typed, ["issue_key", "done_at"]).withColumn("PI", program_increment(F.col("done_at")))
    groups = {}
    for r in rows.select("issue_type", "PI", "lead_hours").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(groups) == set(est)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert est[k]["n"] == n
        slack = max(1, int(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = est[k][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - slack <= q * n <= hi + slack, (k, col, v, lo, hi, n)
