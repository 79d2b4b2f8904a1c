"""Physical plan checks of the main jobs: what stays out of the plan matters at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from cropspark import config, schemas
from cropspark.plans import annual, daily, grid, inputs


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


def test_annual_summary_plan(spark, small_root):
    plan = plan_text(annual.annual_summary(spark, small_root))
    for op in FORBIDDEN:
        assert op not in plan, op
    # every window is partitioned (by site), none gathers all rows in one task
    windows = re.findall(r"^\(\d+\) Window\n(?:.*\n)*?Arguments: .*?, \[(.*?)\], \[", plan, re.M)
    assert windows and all("site_id" in w for w in windows)
    # the analysis span and the cloud limit reach the Parquet scan of the optical pixels
    assert "GreaterThanOrEqual(date,2015-04-01)" in plan and "LessThan(date,2024-10-01)" in plan
    assert "LessThan(cloud_pct,50.0)" in plan


def test_daily_series_reads_only_needed_columns(spark, small_root):
    plan = plan_text(daily.daily_series(spark, small_root))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    site_scans = [s for s in schemas if "site_id" in s and "lon" in s]
    assert site_scans and all("label" not in s and "registered_at" not in s for s in site_scans)


def test_spatial_joins_are_equi_joins(spark, small_root):
    for df in (inputs.county_lookup(spark, small_root), inputs.scenes_in_region(spark, small_root)):
        plan = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [daily.zonal_scene_means, daily.zonal_coverage_weighted_mean, grid.scene_means_at_scale])
def test_pixels_are_shuffled_once_and_their_pairs_with_sites_never(spark, small_root, job):
    exchanges = re.findall(r"^\(\d+\) Exchange\n(?:.*\n)*?Arguments: (.*)", plan_text(job(spark, small_root)), re.M)
    assert len(exchanges) == 1 and re.match(r"hashpartitioning\(sensor#\d+, scene_id#\d+L, date#\d+,", exchanges[0]), exchanges


def test_gate_and_gap_filling_share_a_sort(spark, small_root):
    plan = plan_text(daily.daily_series(spark, small_root))
    assert len(re.findall(r"^\(\d+\) Sort$", plan, re.M)) == 2  # by date, forwards and backwards


def test_more_pixels_and_sites_get_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(config, "PIXELS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(config, "SITES_PER_TASK", 2, raising=False)
    for name, rows in {"field_sites": 5, "optical_pixels": 40, "radar_pixels": 30, "weather_pixels": 25}.items():
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TABLES[name]]
        spark.range(rows).select(*nulls).write.parquet(str(tmp_path / f"{name}.parquet"))
    plan = plan_text(daily.daily_series(spark, str(tmp_path)))
    assert set(re.findall(r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION", plan)) == {("sensor", "11"), ("site_id", "4")}
