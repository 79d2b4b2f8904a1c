"""Pixels on a common grid, and points in polygons by an index of edges."""

import datetime as dt
import math

import pytest

from cropspark.operators import features, polygons, regrid
from cropspark.plans import annual, grid
from cropspark.schemas import OPTICAL_PIXELS
from cropspark.sources.tables import read_table

DAY = dt.date(2020, 7, 1)
PIXEL = "sensor string, scene_id long, date date, tile string, lon double, lat double, cloud_pct double, a double, b double"


def weather(spark, rows):
    return spark.createDataFrame([("weather", 1, DAY, None, x, y, None, t, p) for x, y, t, p in rows], PIXEL)


def boxes(spark, xmin, ymin, xmax, ymax):
    return spark.createDataFrame([(1, xmin, ymin, xmax, ymax)], "site_id long, xmin double, ymin double, xmax double, ymax double")


def test_pixels_count_by_the_area_in_each_cell(spark):
    # Pixels of 0.01 degrees half a cell off in lon: cell 1 has half of the first and half of the second.
    pixels = weather(spark, [(0.010, 0.005, 283.15, 0.0), (0.020, 0.005, 293.15, None)])
    cells = {r["cell_x"]: r for r in regrid.cell_means(pixels, 0.01).collect()}
    assert {x: r["Temp_C"] for x, r in cells.items()} == pytest.approx({0: 10.0, 1: 15.0, 2: 20.0})
    assert cells[1]["Precip_mm"] == 0.0 and cells[2]["Precip_mm"] is None and {r["cell_y"] for r in cells.values()} == {0}


def test_a_box_between_pixel_centres_has_a_value(spark):
    pixels = weather(spark, [(0.005, 0.005, 283.15, 0.001), (0.015, 0.005, 293.15, 0.001)])
    cells = regrid.cell_means(pixels, 0.01)
    found = {r["band"]: r for r in regrid.box_means(cells, boxes(spark, 0.008, 0.002, 0.016, 0.012), 0.01).collect()}
    assert found["Temp_C"]["value"] == pytest.approx((0.002 * 10 + 0.006 * 20) / 0.008)
    assert found["Precip_mm"]["value"] == pytest.approx(1.0)  # equal pixels give that value
    assert found["Temp_C"]["covered"] == pytest.approx(0.8)


def test_scene_means_at_scale_take_a_scale_and_a_box(spark, small_root):
    usual, coarse = (grid.scene_means_at_scale(spark, small_root, **p) for p in ({}, {"scale": 0.02, "half_width": 0.01}))
    assert usual.agg({"covered": "max"}).first()[0] <= 1 + 1e-9
    assert usual.count() > 0 and coarse.count() > 0


def test_area_map_has_a_row_per_cell_and_month(spark, small_root):
    found = grid.monthly_area_map(spark, small_root)
    assert found.count() == found.select("cell_x", "cell_y", "date").distinct().count() > 0
    assert found.where("day(date) != 1").count() == 0


def ring(points):
    return [{"x": x, "y": y} for x, y in [*points, points[0]]]


def test_a_polygon_of_many_vertices_is_searched_by_bands(spark):
    def star(k):
        angle, radius = 2 * math.pi * k / 100_000, 1 + 0.2 * math.sin(2 * math.pi * k / 1000)
        return radius * math.cos(angle), radius * math.sin(angle)

    hole = ring([(-0.1, -0.1), (0.1, -0.1), (0.1, 0.1), (-0.1, 0.1)])
    shapes = [(7, "Star", "S", [ring([star(k) for k in range(100_000)]), hole]),
              (9, "Square", "S", [ring([(-2.0, -2.0), (0.05, -2.0), (0.05, 2.0), (-2.0, 2.0)])])]
    counties = spark.createDataFrame(shapes, "county_id long, county string, state string, rings array<array<struct<x: double, y: double>>>")
    sites = [(i, 0.07 * (i % 31) - 1.3, 0.09 * (i // 31) - 1.3) for i in range(900)]
    found = polygons.county_lookup(spark.createDataFrame(sites, "site_id long, lon double, lat double"), counties)
    found = {r["site_id"]: r["county_id"] for r in found.collect()}
    for i, x, y in sites:
        angle = math.atan2(y, x) % (2 * math.pi)
        edge = 1 + 0.2 * math.sin(100 * angle)
        if abs(math.hypot(x, y) - edge) > 1e-3:
            inside = math.hypot(x, y) < edge and max(abs(x), abs(y)) > 0.1
            assert found[i] == (7 if inside else 9 if x < 0.05 and abs(y) < 2 else None), (x, y)


def test_county_summary_agrees_with_a_site_that_covers_its_pixels(spark, small_root):
    found = annual.build_county_summary(spark, small_root)
    assert found.count() == found.select("county_id", "Year").distinct().count()
    scenes = annual.county_scene_means(spark, small_root)
    index = polygons.county_index(read_table(spark, small_root, "county_shapes"))
    optical = read_table(spark, small_root, "optical_pixels").where(
        "date >= '2015-04-01' and date < '2024-10-01' and cloud_pct < 50").distinct()
    assert optical.schema.names == OPTICAL_PIXELS.names
    inside = polygons.in_counties(optical, index).count()
    assert scenes.where("sensor = 'optical'").agg({"pixels": "sum"}).first()[0] == inside


def test_season_dates(spark):
    values = [("2020-04-01", 0.2), ("2020-05-01", 0.5), ("2020-06-01", 0.3), ("2020-07-01", 0.8), ("2020-07-05", 0.8),
              ("2020-09-01", 0.5), ("2020-10-01", None), ("2021-05-01", 0.4), ("2021-06-01", 0.4)]
    daily = spark.createDataFrame([(1, dt.date.fromisoformat(d), v) for d, v in values], "site_id long, date date, NDVI double")
    found = {r["Year"]: tuple(r)[2:] for r in features.season_dates(daily).collect()}
    assert found[2020] == (0.5, dt.date(2020, 5, 1), dt.date(2020, 7, 1), dt.date(2020, 9, 1), 124)
    assert found[2021] == (0.4, None, None, None, None)
