"""Declared schemas of every input table.

Inputs are always read with these schemas, never inferred, so that a drifted
file fails loudly or yields nulls instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


POINT = StructType([StructField("x", DoubleType(), True), StructField("y", DoubleType(), True)])

FIELD_SITES = _s(
    ("site_id", LongType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("label", StringType()),
    ("registered_at", TimestampType()),
)

COUNTY_SHAPES = _s(
    ("county_id", LongType()),
    ("county", StringType()),
    ("state", StringType()),
    ("rings", ArrayType(ArrayType(POINT))),
)

SCENE_CATALOG = _s(
    ("scene_id", LongType()),
    ("sensor", StringType()),
    ("platform", StringType()),
    ("tile", StringType()),
    ("acquired_at", TimestampType()),
    ("ingested_at", TimestampType()),
    ("xmin", DoubleType()),
    ("ymin", DoubleType()),
    ("xmax", DoubleType()),
    ("ymax", DoubleType()),
    ("cloud_pct", DoubleType()),
    ("mode", StringType()),
    ("orbit", IntegerType()),
)

OPTICAL_PIXELS = _s(
    ("scene_id", LongType()),
    ("date", DateType()),
    ("tile", StringType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("cloud_pct", DoubleType()),
    ("B8", DoubleType()),
    ("B4", DoubleType()),
)

RADAR_PIXELS = _s(
    ("scene_id", LongType()),
    ("date", DateType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("VV", DoubleType()),
    ("VH", DoubleType()),
)

WEATHER_PIXELS = _s(
    ("scene_id", LongType()),
    ("date", DateType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("temperature_2m", DoubleType()),
    ("total_precipitation_sum", DoubleType()),
)

YIELD_REPLIES = _s(
    ("request_id", LongType()),
    ("state", StringType()),
    ("county", StringType()),
    ("year", IntegerType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

YIELD_ROWS = _s(
    ("ordinal", LongType()),
    ("state", StringType()),
    ("county", StringType()),
    ("year", IntegerType()),
    ("commodity_desc", StringType()),
    ("statisticcat_desc", StringType()),
    ("unit_desc", StringType()),
    ("prodn_practice_desc", StringType()),
    ("value_text", StringType()),
)

FEATURE_EXPORTS = _s(
    ("export_id", LongType()),
    ("site_id", LongType()),
    ("sensor", StringType()),
    ("exported_at", TimestampType()),
    ("body", StringType()),
)

SAVED_REPORTS = _s(
    ("report_id", LongType()),
    ("site_id", LongType()),
    ("saved_at", TimestampType()),
    ("body", StringType()),
)

TABLES = {
    "field_sites": FIELD_SITES,
    "county_shapes": COUNTY_SHAPES,
    "scene_catalog": SCENE_CATALOG,
    "optical_pixels": OPTICAL_PIXELS,
    "radar_pixels": RADAR_PIXELS,
    "weather_pixels": WEATHER_PIXELS,
    "yield_replies": YIELD_REPLIES,
    "yield_rows": YIELD_ROWS,
    "feature_exports": FEATURE_EXPORTS,
    "site_exports": FEATURE_EXPORTS,
    "saved_reports": SAVED_REPORTS,
}

# Pixel table of each sensor and the raw band columns it carries.
PIXEL_TABLES = {
    "optical": ("optical_pixels", ("B8", "B4")),
    "radar": ("radar_pixels", ("VV", "VH")),
    "weather": ("weather_pixels", ("temperature_2m", "total_precipitation_sum")),
}

# Scene-level band columns each sensor yields.
SENSOR_BANDS = {
    "optical": ("NDVI",),
    "radar": ("VV", "VH"),
    "weather": ("Temp_C", "Precip_mm"),
}

DAILY_BANDS = ("NDVI", "VV", "VH", "Temp_C", "Precip_mm")

ANNUAL_SUMMARY_COLUMNS = (
    "site_id", "Location", "Year", "Yield", "July_NDVI", "July_RVI", "July_Precip",
    "July_GDD", "Max_NDVI", "Max_RVI", "Max_Temp",
)
