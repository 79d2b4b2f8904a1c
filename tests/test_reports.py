"""Report and forecast jobs on made-up site-years, against NumPy and values worked by hand."""

import datetime
import glob
import tempfile

import numpy as np
import pytest

from cropspark import schemas
from cropspark.operators import zonal
from cropspark.operators.spatial import site_regions
from cropspark.plans import annual, daily, inputs, models, studies

COLUMNS = ("site_id bigint, Year int, Location string, Yield double, July_NDVI double, July_RVI double, July_GDD double, "
           "July_Precip double, July_Temp double, Max_NDVI double, Max_RVI double, Max_Temp double")


def site_years(n=24, seed=3):
    random = np.random.default_rng(seed)
    x = random.normal((0.7, 0.4, 300), (0.1, 0.05, 40), (n, 3))
    y = 20 + x @ (120, -60, 0.2) + random.normal(0, 4, n)
    return [(i % 4, 2015 + i // 4, f"{i % 4}.0_5.0", float(v), *map(float, row), 1.0, 20.0, 0.9, 0.5, 30.0)
            for i, (row, v) in enumerate(zip(x, y))], x, y


def fitted(x, y):
    design = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(design, y, rcond=None)[0]


def test_legacy_and_current_names_resolve(spark):
    legacy = spark.createDataFrame([(1.0, 2.0, 3.0)], "USDA_Yield_bu_acre double, Max_NDVI double, Max_Temp_C double")
    row = legacy.select(*models.resolve_columns(legacy, models.PEAK_NAMES)).first()
    assert row.asDict() == {"Yield": 1.0, "Max_NDVI": 2.0, "Max_Temp": 3.0, "Max_RVI": None}
    with pytest.raises(ValueError, match="Max_NDVI"):
        models.resolve_columns(legacy.drop("Max_NDVI"), models.PEAK_NAMES)


def test_changed_features_of_two_builds(spark):
    columns = "site_id bigint, Year int, " + ", ".join(f"{c} double" for c in studies.COMPARED)
    old = spark.createDataFrame([(1, 2020, 1.0, None, None, 4.0, 5.0, 6.0, 7.0)], columns)
    new = spark.createDataFrame([(1, 2020, 1.0 + 1e-12, 2.0, None, 4.5, 5.0, 6.0, 7.0), (1, 2021, *[None] * 7)], columns)
    got = {tuple(r) for r in studies.changed_features(old, new).collect()}
    assert got == {(1, 2020, "July_RVI", None, 2.0, "changed"), (1, 2020, "July_GDD", 4.0, 4.5, "changed"),
                   *((1, 2021, c, None, None, "new") for c in studies.COMPARED)}


def test_monthly_departures_from_the_calendar_month(spark):
    rows = [(1, datetime.date(y, m, 1), v, None, None, 5.0, None) for y, m, v in
            ((2019, 7, 1.0), (2020, 7, 2.0), (2021, 7, 3.0), (2021, 8, 9.0))]
    report = spark.createDataFrame(rows, "site_id bigint, date date, NDVI double, RVI double, VH double, Temp_C double, Precip_mm double")
    got = {(r["metric"], r["date"].isoformat()[:7]): tuple(r)[4:] for r in annual.monthly_departures(report).collect()}
    assert got["NDVI", "2019-07"] == (3, 2.0, 1.0, -1.0) and got["NDVI", "2021-08"] == (1, 9.0, None, None)
    assert got["Temp_C", "2020-07"] == (3, 5.0, 0.0, None) and len(got) == 8


def test_exports_are_compared_day_by_day(spark):
    def body(*days):
        return '{"features": [%s]}' % ",".join('{"id": "x", "properties": {"date": "%s", "NDVI": %s}}' % d for d in days)

    at = datetime.datetime(2024, 1, 1)
    exports = spark.createDataFrame([
        (1, 5, "optical", at, body(("2020-07-01", 0.5), ("2020-07-01", 0.7), ("2020-07-02", 0.4), ("2020-07-03", "null"), ("2014-07-01", 1))),
        (2, 5, "optical", at + datetime.timedelta(1), '{"features": [{"id"'), (3, 5, "radar", at, body())], schemas.FEATURE_EXPORTS)
    aligned = spark.createDataFrame([(5, datetime.date(2020, 7, 1), 0.5), (5, datetime.date(2020, 7, 3), 0.3)], "site_id bigint, date date, NDVI double")
    for band in ("VV", "VH", "Temp_C", "Precip_mm"):
        aligned = aligned.selectExpr("*", f"cast(null as double) {band}")
    got = {r["band"]: tuple(r)[2:] for r in daily.compare_daily_values(exports, aligned).collect()}
    assert got == {"NDVI": (1, 1, 1, pytest.approx(0.1), pytest.approx(0.1)), "VV": (0, 0, 0, None, None), "VH": (0, 0, 0, None, None)}


def test_pixels_on_the_edge_count_by_their_share(spark):
    sites = spark.createDataFrame([(1, 10.0, 50.0)], "site_id bigint, lon double, lat double")
    day = datetime.date(2020, 7, 1)
    pixels = [("weather", 5, day, None, lon, 50.0, None, 273.15 + t, 0.001) for lon, t in ((10.0, 10.0), (10.03, 20.0), (10.04, 90.0))]
    obs = spark.createDataFrame(pixels, "sensor string, scene_id bigint, date date, tile string, lon double, lat double, "
                                        "cloud_pct double, a double, b double")
    got = {r["band"]: r for r in zonal.coverage_weighted_scene_means(obs, site_regions(sites)).collect()}
    assert (got["Temp_C"]["pixels"], got["Temp_C"]["weight"], got["Temp_C"]["value"]) == (2, pytest.approx(1.5), pytest.approx(20 / 1.5))


def test_resampled_interval_is_as_wide_as_the_standard_error_says(spark):
    errors = np.random.default_rng(5).normal(2, 3, 300)
    pred = spark.createDataFrame([("a", i, 2020, float(e)) for i, e in enumerate(errors)], "label string, site_id bigint, Year int, error double")
    (r,) = models.bootstrap_error_by_label(pred).collect()
    width = 2 * 1.96 * errors.std(ddof=1) / np.sqrt(len(errors))
    assert r["boot_low"] < r["mean_error"] < r["boot_high"] and r["boot_high"] - r["boot_low"] == pytest.approx(width, rel=0.25)


def test_records_fill_in_where_no_reply_gives_a_yield(spark, monkeypatch):
    columns = "state string, county string, year int, Yield double"
    replies = spark.createDataFrame([("A", "X", 2019, 150.0), ("A", "X", 2020, 160.0)], columns)
    records = spark.createDataFrame([("A", "X", 2020, 99.0), ("A", "Y", 2020, 120.0)], columns)
    monkeypatch.setattr(inputs, "read_table", lambda *_: None)
    monkeypatch.setattr(inputs.yields, "parse_yield_replies", lambda _: replies)
    monkeypatch.setattr(inputs.yields, "yield_from_rows", lambda _: records)
    assert {tuple(r) for r in inputs.merge_yield_sources(spark, "unused").collect()} == {
        ("A", "X", 2019, 150.0, "reply", 150.0, None), ("A", "X", 2020, 160.0, "reply", 160.0, 99.0),
        ("A", "Y", 2020, 120.0, "record", None, 120.0)}
