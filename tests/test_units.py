"""Hand-worked cases for the column functions and operators, on rows built in the test."""

import datetime as dt
import math
import pathlib

import pytest
from pyspark.sql import functions as F

from cropspark.functions import columns as C
from cropspark.operators import features, polygons, spatial, timeseries, zonal
from cropspark.sources import yields


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_band_maths(spark):
    got = one(spark, C.ndvi(F.col("a"), F.col("b")), "a double, b double",
              [(3000.0, 1000.0), (0.0, 0.0), (-1.0, 5.0), (float("nan"), 1.0), (None, 1.0)])
    assert got[0] == pytest.approx(0.5) and got[1:] == [None, None, None, None]
    assert one(spark, C.kelvin_to_celsius(F.col("t")), "t double", [(293.15,)])[0] == pytest.approx(20)
    assert one(spark, C.metres_to_mm(F.col("p")), "p double", [(0.0125,)])[0] == pytest.approx(12.5)
    got = one(spark, C.rvi(F.col("vv"), F.col("vh")), "vv double, vh double", [(-12.0, -20.0), (20.0, -20.0)])
    assert got[0] == pytest.approx(2.5) and got[1] is None


def test_degree_days(spark):
    got = one(spark, C.gdd(F.col("t")), "t double", [(5.0,), (10.0,), (22.5,), (30.0,), (35.0,), (None,)])
    assert got == [0.0, 0.0, 12.5, 20.0, 20.0, None]


def test_parse_number(spark):
    got = one(spark, C.parse_number(F.col("s")), "s string",
              [("1,234.5",), ("(D)",), ("1d",), (" 202.0 ",), ("164",), ("NaN",), ("-3.5",), (None,)])
    assert got == [1234.5, None, None, 202.0, 164.0, None, -3.5, None]


def test_labels_and_display(spark):
    df = spark.createDataFrame([(-100.60, 41.15, 2016), (-93.5, 42.0, 2017), (0.0005, -0.25, 2018)],
                               "lon double, lat double, y int")
    locs = [r[0] for r in df.select(C.location_key(F.col("lon"), F.col("lat"))).collect()]
    assert locs == ["-100.6_41.15", "-93.5_42.0", "0.0005_-0.25"]
    lbl = df.select(C.year_loc_label(F.col("y"), C.location_key(F.col("lon"), F.col("lat")))).first()[0]
    assert lbl == "2016 (-100.)"
    got = one(spark, C.display_text(F.col("x"), 3), "x double",
              [(0.0625,), (0.5015,), (None,), (float("nan"),), (float("inf"),), (0.5,)])
    assert got == ["0.062", "0.501", "データなし", "データなし", "データなし", "0.5"]
    assert one(spark, C.display_text(F.col("x"), 1), "x double", [(27.81,)]) == ["27.8"]
    assert one(spark, C.finite_or_null(F.col("x")), "x double",
               [(1.5,), (float("nan"),), (float("-inf"),)]) == [1.5, None, None]


def test_span_and_cloud_filters(spark):
    rows = [(1, dt.date(2024, 10, 1), "T", 0.0, 0.0, 10.0, 3.0, 1.0),
            (2, dt.date(2020, 7, 1), "T", 0.0, 0.0, 50.0, 3.0, 1.0),
            (3, dt.date(2020, 7, 1), "T", 0.0, 0.0, None, 3.0, 1.0),
            (4, dt.date(2015, 4, 1), "T", 0.0, 0.0, 49.9, 3.0, 1.0)]
    opt = spark.createDataFrame(rows, "scene_id long, date date, tile string, lon double, lat double, "
                                      "cloud_pct double, B8 double, B4 double")
    kept = [r["scene_id"] for r in zonal.normalize_pixels(opt, None, None).collect()]
    assert kept == [4]


def test_point_in_polygon(spark):
    tri = [[{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}, {"x": 0.0, "y": 4.0}, {"x": 0.0, "y": 0.0}]]
    counties = spark.createDataFrame([(7, "Tri Cöunty", "KANSAS", tri)],
                                     "county_id long, county string, state string, "
                                     "rings array<array<struct<x:double,y:double>>>")
    sites = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 3.0), (3, None, None)],
                                  "site_id long, lon double, lat double")
    got = {r["site_id"]: r for r in polygons.county_lookup(sites, counties).collect()}
    assert (got[1]["county"], got[1]["state"], got[1]["county_id"]) == ("TRI CÖUNTY", "KANSAS", 7)
    assert (got[2]["county"], got[2]["state"]) == ("UNKNOWN", None)
    assert got[3]["county"] == "UNKNOWN"


def test_overlapping_boxes_assign_to_both_sites(spark):
    sites = spark.createDataFrame([(1, -100.55, 41.14), (2, -100.60, 41.15)], "site_id long, lon double, lat double")
    pts = spark.createDataFrame([(-100.575, 41.145)], "lon double, lat double")
    got = sorted(r["site_id"] for r in spatial.points_in_regions(pts, spatial.site_regions(sites)).collect())
    assert got == [1, 2]


def _wide(spark, rows):
    return spark.createDataFrame(rows, "site_id long, sensor string, scene_id long, date date, pixels long, "
                                       "NDVI double, VV double, VH double, Temp_C double, Precip_mm double")


def test_mean_of_scene_means_and_gate(spark):
    d = dt.date(2020, 7, 1)
    assigned = spark.createDataFrame(
        [(1, "optical", 10, d, "T", 0.0, 0.0, 1.0, 0.6, 0.4), (1, "optical", 10, d, "T", 0.1, 0.0, 1.0, 0.7, 0.3),
         (1, "optical", 11, d, "T", 0.0, 0.0, 1.0, 0.95, 0.05), (1, "radar", 20, d, None, 0.0, 0.0, None, -12.0, -20.0),
         (2, "optical", 12, d, "T", 0.0, 0.0, 1.0, 0.6, 0.4), (2, "weather", 30, d, None, 0.0, 0.0, None, 290.0, 0.0)],
        "site_id long, sensor string, scene_id long, date date, tile string, lon double, lat double, "
        "cloud_pct double, a double, b double")
    wide = zonal.scene_means_wide(assigned)
    daily = timeseries.gate_sources(zonal.daily_means(wide)).collect()
    assert [r["site_id"] for r in daily] == [1]
    # scene 10 has NDVI 0.2 and 0.4 (mean 0.3), scene 11 has 0.9: the day is 0.6, not 0.5
    assert daily[0]["NDVI"] == pytest.approx(0.6)


def test_gap_filling(spark):
    days = [1, 2, 3, 10, 12, 13]
    vals = [None, 1.0, None, None, 4.0, None]
    rain = [None, 2.0, None, 4.0, None, None]
    df = spark.createDataFrame([(1, dt.date(2020, 7, d), v, r) for d, v, r in zip(days, vals, rain)],
                               "site_id long, date date, NDVI double, Precip_mm double")
    out = timeseries.fill_linear(df, cols=("NDVI", "Precip_mm")).orderBy("date").collect()
    got = [r["NDVI"] for r in out]
    assert got[0] is None and got[1:] == pytest.approx([1.0, 2.0, 3.0, 4.0, 4.0])
    rain_filled = [r[0] for r in timeseries.finish_daily(
        timeseries.fill_linear(df, cols=("NDVI", "Precip_mm")).withColumns(
            {"VV": F.lit(None).cast("double"), "VH": F.lit(None).cast("double")})).orderBy("date").select(
        "Precip_mm").collect()]
    assert rain_filled[:4] == pytest.approx([0.0, 2.0, 3.0, 4.0])


def _daily(spark, rows):
    return spark.createDataFrame(rows, "site_id long, date date, NDVI double, VV double, VH double, "
                                       "Temp_C double, Precip_mm double, RVI double")


def test_july_rules(spark):
    june_only = [(1, dt.date(2020, 6, d), 0.5, None, None, 20.0, 1.0, 2.5) for d in (1, 2)]
    null_july = [(2, dt.date(2020, 7, d), None, None, None, t, 1.0, 2.5)
                 for d, t in zip(range(1, 7), (5.0, 10.0, 22.5, 30.0, 35.0, None))]
    got = {r["site_id"]: r for r in features.annual_features(_daily(spark, june_only + null_july)).collect()}
    assert (got[1]["July_NDVI"], got[1]["July_RVI"], got[1]["July_Precip"], got[1]["July_GDD"]) == (0, 0, 0, 0)
    assert got[2]["July_NDVI"] is None and got[2]["July_GDD"] == pytest.approx(52.5)
    assert got[2]["July_Precip"] == pytest.approx(6.0)


def test_peak_date_is_earliest(spark):
    rows = [(1, dt.date(2020, 1, d), v, None, None, t, 0.0, None)
            for d, v, t in ((1, 0.2, 1.0), (2, 0.8, 3.0), (3, 0.8, 3.0), (4, None, None))]
    r = features.annual_peaks(_daily(spark, rows)).first()
    assert r["Max_NDVI_Date"] == dt.date(2020, 1, 2) and r["Max_Temp_Date"] == dt.date(2020, 1, 2)
    assert r["Max_RVI"] is None


def test_yield_reply_rules(spark):
    t = dt.datetime(2024, 11, 4, 1, 0, 0)
    later = dt.datetime(2024, 12, 4, 1, 0, 0)
    # replies made up for the test, in the shape the yield service returns
    rows = [
        (1, "NEBRASKA", "A", 2020, t, 200, '{"data": [{"Value": "(D)"}, {"Value": "180"}]}'),
        (2, "NEBRASKA", "B", 2020, t, 200, '{"data": []}'),
        (3, "NEBRASKA", "C", 2020, t, 503, "<html>Gateway timeout</html>"),
        (4, "NEBRASKA", "D", 2020, t, 200, '{"data": [{"Value": " 1,185.5 "}]}'),
        (5, "NEBRASKA", "E", 2020, t, 200, '{"data": [{"Value": "170"}]}'),
        (6, "NEBRASKA", "E", 2020, later, 200, '{"error": ["limit"]}'),
        (7, "NEBRASKA", "F", 2020, t, None, None),
        (8, "NEBRASKA", "G", 2020, t, 200, '{"data": [{"Value": "160", "year": 2020'),
        (9, "NEBRASKA", "H", 2020, t, 200, '{"data": [{"Value": "150"}]}'),
        (10, "NEBRASKA", "H", 2020, t, 200, '{"data": [{"Value": "155"}]}'),
    ]
    replies = spark.createDataFrame(rows, "request_id long, state string, county string, year int, "
                                          "fetched_at timestamp, status int, body string")
    got = {r["county"]: r["Yield"] for r in yields.parse_yield_replies(replies).collect()}
    assert got == {"D": 1185.5, "H": 155.0}
    rej = {r["county"]: (r["request_id"], r["reason"]) for r in yields.yield_reply_rejects(replies).collect()}
    assert rej == {"A": (1, "not_a_number"), "B": (2, "empty_data"), "C": (3, "not_json"),
                   "E": (6, "no_data"), "F": (7, "no_body"), "G": (8, "not_json")}


def test_correlation_of_constant_is_null(spark):
    from cropspark.operators.regression import correlation_matrix
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] == pytest.approx(1.0)
    assert not any(isinstance(v, float) and math.isnan(v) for v in got.values())


def test_filters(spark):
    from cropspark.operators import filters
    rows = [(g, dt.date(2020, m, 1), float(m)) for g, ms in (("a", (4, 5, 7, 9, 10)), ("b", (7,))) for m in ms]
    df = spark.createDataFrame(rows, "g string, date date, v double")
    assert filters.filter_calendar(df, year=2020, months=(5, 9)).count() == 4
    assert filters.filter_calendar(df, months=7).count() == 2
    assert sorted({r["g"] for r in filters.min_rows_gate(df, 2, by=("g",)).collect()}) == ["a"]
    assert filters.min_rows_gate(df, 6).count() == 6
    assert filters.min_rows_gate(df, 7).count() == 0
    nulls = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "x double, y double")
    assert filters.complete_cases(nulls, ["x", "y"]).count() == 1
    assert filters.select_bands(nulls, {"z": "x", "w": F.col("y") * 2}).columns == ["z", "w"]


def test_sinks_round_trip(spark, tmp_path):
    from cropspark.sources.sinks import write_csv, write_json_records
    df = spark.createDataFrame([(2, 1.5, None), (1, float("nan"), "x"), (3, float("inf"), "")],
                               "k long, v double, s string")
    written = pathlib.Path(write_json_records(df, str(tmp_path / "j")))
    lines = sorted(line for p in written.glob("part-*") for line in p.read_text().splitlines())
    assert lines[0] == '{"k":1,"v":null,"s":"x"}' and lines[1] == '{"k":2,"v":1.5,"s":null}'
    table = write_csv(df, str(tmp_path / "c"), order=("k",))
    text = "".join(p.read_text() for p in sorted(pathlib.Path(table).glob("part-*")))
    rows = [r for r in text.splitlines() if r != "k,v,s"]
    assert rows[0].startswith("1,") and rows[1] == "2,1.5,"
