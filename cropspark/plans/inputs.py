"""Jobs over single input tables: regions, scenes, counties, yields and exports."""

import pyarrow as pa
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import finite_or_null, in_span, utc_date
from ..functions.geometry import regions_overlap
from ..operators import polygons, spatial, timeseries
from ..schemas import DAILY_BANDS
from ..session import path_join, ship_package, store_root
from ..sources import exports as exp
from ..sources import yields
from ..sources.versions import write_table
from ..sources.tables import read_sites, read_table


def site_regions(spark, root):
    """The square region around each site with coordinates."""
    return spatial.site_regions(read_sites(spark, root)).select("site_id", "xmin", "ymin", "xmax", "ymax")


def county_bounds(spark, root):
    """Bounding box, ring count and vertex count of each county."""
    return spatial.county_bounds(read_table(spark, root, "county_shapes")).drop("shape")


def county_lookup(spark, root):
    """Each site's county and state by point in polygon, UNKNOWN when it lies in none."""
    return polygons.county_lookup(read_sites(spark, root), read_table(spark, root, "county_shapes"))


def scene_dates(spark, root):
    """Scene catalog with the UTC date of acquisition."""
    return read_table(spark, root, "scene_catalog").withColumn("date", utc_date(F.col("acquired_at")))


def clear_optical_scenes(spark, root, start=config.SPAN_START, end=config.SPAN_END,
                         cloud_max=config.CLOUD_MAX):
    """Optical scenes within the span and strictly under the cloud limit."""
    s = scene_dates(spark, root).where(F.col("sensor") == "optical")
    s = s.where(in_span(F.col("date"), start, end) & (F.col("cloud_pct") < F.lit(float(cloud_max))))
    return s.select("scene_id", "date", "tile", "cloud_pct")


def scenes_in_region(spark, root, start=config.SPAN_START, end=config.SPAN_END, cloud_max=config.CLOUD_MAX):
    """Pairs of site and scene whose boxes meet, within the span; optical scenes also pass the cloud limit."""
    scenes = scene_dates(spark, root).where(in_span(F.col("date"), start, end))
    scenes = scenes.where((F.col("sensor") != "optical") | (F.col("cloud_pct") < F.lit(float(cloud_max))))
    right = scenes.select("scene_id", "sensor", "date",
                          *[F.col(c).alias(f"r_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    left = spatial.site_regions(read_sites(spark, root)).select("site_id", "xmin", "ymin", "xmax", "ymax")
    pairs = spatial.boxes_overlapping(left, right)
    return pairs.select("site_id", "scene_id", "sensor", "date")


def parse_yield_replies(spark, root, store=None):
    """One corn yield per state, county and year from the latest saved reply.

    Replies that give no yield are stored, with their reason, as table
    ``yield_reply_rejects``.
    """
    store = store or store_root(spark, root)
    replies = read_table(spark, root, "yield_replies")
    write_table(yields.yield_reply_rejects(replies), path_join(store, "yield_reply_rejects"))
    return yields.parse_yield_replies(replies)


def yield_reply_rejects(spark, root):
    """County-years whose latest reply gives no number, with the reply id and the reason."""
    return yields.yield_reply_rejects(read_table(spark, root, "yield_replies"))


def yield_by_county_from_rows(spark, root):
    """Corn grain yield per state, county and year from the flat survey records."""
    return yields.yield_from_rows(read_table(spark, root, "yield_rows"))


def merge_yield_sources(spark, root):
    """County yields from saved replies, completed from flat survey records where no reply gives one."""
    replies = yields.parse_yield_replies(read_table(spark, root, "yield_replies")).withColumnRenamed("Yield", "reply_yield")
    records = yields.yield_from_rows(read_table(spark, root, "yield_rows")).withColumnRenamed("Yield", "record_yield")
    return replies.join(records, list(yields.KEY), "full").select(
        *yields.KEY, F.coalesce("reply_yield", "record_yield").alias("Yield"),
        F.when(F.col("reply_yield").isNotNull(), "reply").otherwise("record").alias("source"), "reply_yield", "record_yield")


def flatten_feature_exports(spark, root, store=None):
    """One row per feature of each saved export; unparsable exports are stored aside."""
    store = store or store_root(spark, root)
    exports = read_table(spark, root, "feature_exports")
    write_table(exp.export_rejects(exports), path_join(store, "export_rejects"))
    return exp.flatten_features(exports)


def daily_from_exports(spark, root, start=config.SPAN_START, end=config.SPAN_END):
    """Filled daily series from the latest export of each site and sensor."""
    exports = exp.latest_exports(read_table(spark, root, "feature_exports"))
    feats = exp.flatten_features(exports).where(in_span(F.col("date"), start, end))
    s = F.col("sensor")
    wanted = {"NDVI": "optical", "VV": "radar", "VH": "radar", "Temp_C": "weather", "Precip_mm": "weather"}
    banded = feats.select("site_id", "sensor", "date", *[
        F.when(s == wanted[b], finite_or_null(F.col(b))).alias(b) for b in DAILY_BANDS])
    daily = banded.repartition("site_id").groupBy("site_id", "date").agg(
        *[F.avg(b).alias(b) for b in DAILY_BANDS],
        F.count_if(s == "optical").alias("optical_scenes"),
        F.count_if(s == "radar").alias("radar_scenes"),
    )
    gated = timeseries.gate_sources(daily)
    filled = timeseries.finish_daily(timeseries.fill_linear(gated))
    return filled.select("site_id", "date", *DAILY_BANDS, "RVI")


def daily_series_from_exports(spark, root):
    """The filled daily series built from saved per-scene exports instead of pixels."""
    return daily_from_exports(spark, root)


def annual_summary_from_exports(spark, root):
    """The annual site-year summary computed from feature exports."""
    from .annual import annual_from_daily
    from ..schemas import ANNUAL_SUMMARY_COLUMNS
    return annual_from_daily(spark, root, daily_from_exports(spark, root)).select(*ANNUAL_SUMMARY_COLUMNS)


def overlapping_counties(spark, root):
    """Pairs of counties whose even-odd regions share positive area (touching does not count).

    Candidate pairs come from an equi-join of bounding-box grid cells, each
    pair kept once in the cell of its boxes' overlap corner; the exact test
    runs per candidate pair in Arrow batches.
    """
    bounds = spatial.county_bounds(read_table(spark, root, "county_shapes"))
    left = bounds.select(F.col("county_id").alias("county_id_a"), "xmin", "ymin", "xmax", "ymax")
    right = bounds.select(F.col("county_id").alias("county_id_b"),
                          *[F.col(c).alias(f"r_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    pairs = spatial.boxes_overlapping(left, right, cell=config.COUNTY_CELL)
    pairs = pairs.where((F.col("county_id_a") < F.col("county_id_b"))
                        & (F.col("xmin") < F.col("r_xmax")) & (F.col("r_xmin") < F.col("xmax"))
                        & (F.col("ymin") < F.col("r_ymax")) & (F.col("r_ymin") < F.col("ymax")))
    for side in ("a", "b"):
        pairs = pairs.join(bounds.select(*[F.col(c).alias(f"{c}_{side}") for c in ("county_id", "county", "shape")]), f"county_id_{side}")
    names = ["county_id_a", "county_id_b", "county_a", "county_b"]
    pairs = pairs.select(*names, "shape_a", "shape_b")
    ship_package(spark)

    def run(batches):
        for batch in batches:
            shapes = zip(batch.column("shape_a").to_pylist(), batch.column("shape_b").to_pylist())
            yield batch.select(names).filter(pa.array([regions_overlap(a, b) for a, b in shapes], pa.bool_()))

    return pairs.mapInArrow(run, pairs.select(*names).schema)


def county_yield_trends(yields):
    """Per state and county: years with a yield, their span, mean yield and the linear trend over years.

    slope is bushels per acre per year from least squares of Yield on year;
    slope and intercept are null with fewer than two years, r2 also when
    yields do not vary.
    """
    g = yields.groupBy("state", "county").agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.avg("Yield").alias("mean_yield"), F.var_pop("year").alias("_vx"), F.var_pop("Yield").alias("_vy"),
        F.covar_pop("year", "Yield").alias("_cxy"), F.avg("year").alias("_mx"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.col("_cxy") / F.col("_vx")
    return g.select(
        "state", "county", F.col("n").cast("long").alias("n"), "first_year", "last_year", "mean_yield",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("mean_yield") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"))


def county_yield_trend(spark, root):
    """Linear trend of county corn yield over the years, from the latest saved replies."""
    return county_yield_trends(yields.parse_yield_replies(read_table(spark, root, "yield_replies")))
