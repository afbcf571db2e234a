"""Physical plans: no Python in the reports, no shuffle in the radar, pruned and filtered scans."""

import inspect

import pytest

from roadwatch.plans import catalog

WRITING = {
    "ingest_with_quarantine_tables", "write_report_csv", "write_report_single_file", "write_partitioned_reports",
    "telematics_reports_batch", "telematics_feed_batch", "telematics_feed_batch_quarantine", "incremental_feed_upsert",
}
QUERIES = sorted(
    name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if fn.__module__ == catalog.__name__ and not name.startswith("_") and name not in WRITING
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_the_plan(spark, data_root, name):
    plan = physical_plan(getattr(catalog, name)(spark, f"{data_root}/sf0.01"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan, name


def test_speed_radar_is_one_scan_stage(spark, data_root):
    plan = physical_plan(catalog.speed_fines(spark, f"{data_root}/sf0.01"))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(spd), GreaterThan(spd,90)]" in plan
    assert "ReadSchema: struct<time_s:int,vid:int,spd:int,xway:int,dir:int,seg:int>" in plan


def test_zone_filter_reaches_the_scan_and_lane_is_not_read(spark, data_root):
    plan = physical_plan(catalog.avg_speed_fines(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(seg,52)" in plan and "LessThanOrEqual(seg,56)" in plan
    assert "lane" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert plan.count("Exchange hashpartitioning") == 2


def test_accidents_shuffle_once(spark, data_root):
    plan = physical_plan(catalog.accidents(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange") == 1
    assert "EqualTo(spd,0)" in plan
