import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sprintlake.jobs import reports
from sprintlake.jobs.core import Sources
from sprintlake.jobs.sql import exports_until
from sprintlake.plans.upkeep import ProductReport
from tests.compare import rows_of
from tests.conftest import SOURCE_TABLES, data_dir, duck_for

SHEETS = ("developer_roster", "sprint_period", "ticket_product")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(spark, request, tmp_path_factory):
    """The given tables, with values of repeated versions changed by later exports (made up for the test)."""
    source, changed = Path(data_dir(request.param)), tmp_path_factory.mktemp("changed")
    for name in SOURCE_TABLES[1:]:
        shutil.copy(source / f"{name}.parquet", changed)
    pick = F.pmod(F.xxhash64("issue_key", "export_date"), F.lit(8))
    rows = spark.read.parquet(str(source / "ticket_export.parquet"))
    rows.withColumns({
        "status": F.when(pick == 0, "Cancelled").otherwise(F.col("status")),
        "sprint": F.when(pick == 1, None).otherwise(F.col("sprint")),
        "parent_key": F.when(pick == 2, None).when(pick == 3, F.lit("DDE-7")).otherwise(F.col("parent_key")),
        "story_points": F.when(pick == 4, "0.1").otherwise(F.col("story_points")),
    }).write.parquet(str(changed / "ticket_export"))
    part = next((changed / "ticket_export").glob("part-*"))
    assert len(list((changed / "ticket_export").glob("part-*"))) == 1
    shutil.copy(part, changed / "ticket_export.parquet")
    return str(changed)


def _log(report):
    log = report.changes()
    return sorted(rows_of([r.asDict() for r in log.collect()], log.columns), key=str)


def test_every_export_leaves_the_full_report(spark, folder, tmp_path):
    """At each moment the logged figures are those of the report built from the exports so far."""
    src = Sources(spark, folder)
    report = ProductReport(spark, str(tmp_path / "report"))
    dates = report.update(src.exports(), *(src.table(n) for n in SHEETS))
    log, duck, state, at = _log(report), duck_for(folder), {}, 0
    for day in dates[:30] + dates[30::9] + dates[-1:]:
        while at < len(log) and log[at][0] <= day.isoformat():
            _, product, increment, *figures = log[at]
            assert state.get((product, increment), (None,) * 3) == tuple(figures[0::2])
            assert figures[0::2] != figures[1::2]
            state[product, increment] = tuple(figures[1::2])
            at += 1
        full = duck.execute(exports_until(reports.PRODUCT_SPRINT_EFFORT_SQL, day.isoformat())).fetchall()
        there = {k: v for k, v in state.items() if v[2] is not None}
        assert there == {r[:2]: (round(r[2], 6), round(r[3], 6), r[4]) for r in full}, day
    assert {tuple(r)[:2] for r in report.read().collect()} == there.keys()


def test_weekly_updates_give_the_same_log(spark, folder, tmp_path):
    src = Sources(spark, folder)
    exports, sheets = src.exports(), [src.table(n) for n in SHEETS]
    once, weekly = (ProductReport(spark, str(tmp_path / name)) for name in ("once", "weekly"))
    dates = once.update(exports, *sheets)
    weekly.update(exports.where(F.col("export_date") <= F.lit(dates[-4])), *sheets)
    for day in dates[-3:]:
        assert weekly.update(exports.where(F.col("export_date") <= F.lit(day)), *sheets) == [day]
    weekly = ProductReport(spark, str(tmp_path / "weekly"))
    assert weekly.update(exports, *sheets) == []
    assert _log(weekly) == _log(once)
    assert weekly.read().exceptAll(once.read()).isEmpty() and once.read().exceptAll(weekly.read()).isEmpty()


def test_a_change_of_the_past_builds_the_report_anew(spark, tmp_path):
    src = Sources(spark, data_dir("sf0.001"))
    exports, sheets = src.exports(), [src.table(n) for n in SHEETS]
    late = dt.date(2024, 3, 4)
    report, full = (ProductReport(spark, str(tmp_path / name)) for name in ("report", "full"))
    report.update(exports.where(F.col("export_date") != F.lit(late)), *sheets)
    dates = full.update(exports, *sheets)
    assert report.update(exports, *sheets) == dates
    assert _log(report) == _log(full)
    fewer = sheets[2].where("upper(trim(PRD_NM)) < 'M'")
    assert report.update(exports, *sheets[:2], fewer) == dates
    assert report.read().where("PRODUCT >= 'M'").isEmpty()
