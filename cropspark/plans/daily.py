"""Daily series per site from the optical, radar and weather pixel tables.

Plan: pixel scans with pushed-down span and cloud filters -> grid-cell join
to the site boxes (broadcast while their cells are small in bytes)
-> distinct raw rows -> scene means -> one repartition by site -> day means,
source gate, gap filling windows, RVI.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import in_span
from ..operators import timeseries, zonal
from ..operators.spatial import site_regions
from ..schemas import DAILY_BANDS, SENSOR_BANDS
from ..session import store_root
from ..sources import exports as exp
from ..sources.tables import count_rows, input_fingerprint, read_sites, read_table
from ..sources.versions import publish_current, published, version_key

DAILY_COLUMNS = ("site_id", "date", *DAILY_BANDS, "RVI")

DAILY_INPUTS = ("field_sites", "optical_pixels", "radar_pixels", "weather_pixels")


def scene_means_for_sites(spark, root, half_width=config.HALF_WIDTH, **params):
    """Wide scene means of every site with coordinates."""
    regions = site_regions(read_sites(spark, root), half_width)
    return zonal.scene_means(spark, root, regions, **params)


def scene_means_for_studies(spark, root, studies):
    """Wide scene means of several studies, told apart by column ``study``, from one pass over the pixels.

    ``studies`` maps names to the parameters in which they differ from the default build.  The
    pixels that any study may use are shuffled once; each box then takes those of its own study.
    """
    default = {"start": config.SPAN_START, "end": config.SPAN_END, "cloud_max": config.CLOUD_MAX, "half_width": config.HALF_WIDTH}
    studies = {name: default | parameters for name, parameters in studies.items()}
    sites = read_sites(spark, root)
    regions = reduce(DataFrame.unionByName, [
        site_regions(sites, p["half_width"]).withColumn("site_id", F.struct(F.lit(name).alias("study"), "site_id"))
        for name, p in studies.items()])
    usable = {name: in_span(F.col("date"), p["start"], p["end"])
              & ((F.col("sensor") != "optical") | (F.col("cloud_pct") < F.lit(float(p["cloud_max"])))) for name, p in studies.items()}
    obs = zonal.pixel_observations(
        spark, root, min((p["start"] for p in studies.values()), key=str), max((p["end"] for p in studies.values()), key=str),
        max(float(p["cloud_max"]) for p in studies.values()))
    assigned = zonal.assigned_pixels(obs, regions, tasks=zonal.pixel_tasks(spark, root))
    own = reduce(Column.__or__, [(F.col("site_id.study") == name) & used for name, used in usable.items()])
    wide = zonal.scene_means_wide(assigned.where(own))
    return wide.withColumns({"study": F.col("site_id.study"), "site_id": F.col("site_id.site_id")})


def site_tasks(spark, root):
    """Number of tasks that share the sites, so that none has to hold the days of more sites as they grow."""
    return 2 + count_rows(spark, root, ["field_sites"]) // config.SITES_PER_TASK


def aligned_from_scenes(wide, tasks=None):
    """Gated, unfilled day means: one row per site and date with any pixel left.

    The gate and the first gap-filling window share one sort, so a task holds its days once less.
    """
    return timeseries.gate_sources(zonal.daily_means(wide, tasks).sortWithinPartitions("site_id", "date"))


def daily_from_scenes(wide, tasks=None):
    """Filled daily series from wide scene means."""
    filled = timeseries.fill_linear(aligned_from_scenes(wide, tasks))
    return timeseries.finish_daily(filled).select(*DAILY_COLUMNS)


def aligned_daily(spark, root, **params):
    return aligned_from_scenes(scene_means_for_sites(spark, root, **params), site_tasks(spark, root)).select(
        "site_id", "date", *DAILY_BANDS)


def daily_series(spark, root, **params):
    return daily_from_scenes(scene_means_for_sites(spark, root, **params), site_tasks(spark, root))


def stored_scene_means(spark, root, store=None, **params):
    """Wide scene means, reduced from the pixels once per input and parameters and then read back."""
    store = store or store_root(spark, root)
    key = version_key(input_fingerprint(spark, root, DAILY_INPUTS), **params)
    return published(spark, store, "scene_means", key, lambda: scene_means_for_sites(spark, root, **params))


# Jobs -----------------------------------------------------------------------------------------

def build_daily_series(spark, root, store=None, **params):
    """The filled daily series, stored as table ``daily_series`` once per input and parameters."""
    store = store or store_root(spark, root)
    key = version_key(input_fingerprint(spark, root, DAILY_INPUTS), **params)
    return publish_current(spark, store, "daily_series", key,
                           lambda: daily_from_scenes(stored_scene_means(spark, root, store, **params), site_tasks(spark, root)))


def aligned_daily_raw(spark, root):
    """Day means of all three sources aligned on date, before any gap filling."""
    return aligned_daily(spark, root)


def interpolation_gap_report(spark, root):
    """How many values per site and column were measured, filled between, carried forward or left empty."""
    gated = aligned_daily(spark, root)
    return timeseries.gap_report(gated).select(
        "site_id", "column", "rows", "known", "between", "after", "before")


def zonal_scene_means(spark, root):
    """Mean of each band over each site's box for every scene, with pixel and valid counts."""
    return zonal.scene_means_long(scene_means_for_sites(spark, root))


def pixel_site_assignment(spark, root):
    """Per site, sensor and scene: pixels in the box and how many also lie in another site's box."""
    regions = site_regions(read_sites(spark, root))
    obs = zonal.pixel_observations(spark, root)
    assigned = zonal.assigned_pixels(obs, regions, tasks=zonal.pixel_tasks(spark, root))
    w = Window.partitionBy(*zonal.OBS_COLUMNS)
    shared = assigned.withColumn("_sites", F.count(F.lit(1)).over(w))
    return shared.groupBy("site_id", "sensor", "scene_id", "date").agg(
        F.count(F.lit(1)).alias("pixels"), F.count_if(F.col("_sites") > 1).alias("shared"))


def zonal_coverage_weighted_mean(spark, root):
    """Scene band means with edge pixels weighted by the share of their area inside the site box."""
    regions = site_regions(read_sites(spark, root))
    return zonal.coverage_weighted_scene_means(zonal.pixel_observations(spark, root), regions, tasks=zonal.pixel_tasks(spark, root))


def compare_daily_values(exports, aligned, start=config.SPAN_START, end=config.SPAN_END):
    """Agreement of exported statistics with ``aligned`` day means, per site and band of each exported sensor."""
    latest = exp.latest_valid_exports(exports)
    sensor_bands = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x))
                                  for pair in SENSOR_BANDS.items() for x in pair])
    wanted = latest.select("site_id", F.explode(sensor_bands[F.col("sensor")]).alias("band"))

    def long(df):
        return df.select("site_id", "date", F.explode(F.array(*[
            F.struct(F.lit(b).alias("band"), F.col(b).alias("value")) for b in DAILY_BANDS])).alias("e")).select(
            "site_id", "date", "e.*").where(F.col("value").isNotNull())

    features = exp.explode_features(latest).where(in_span(F.col("date"), start, end))
    own = features.select("site_id", "date", *[
        F.when(F.array_contains(sensor_bands[F.col("sensor")], b), F.col(b)).alias(b) for b in DAILY_BANDS])
    key = ["site_id", "band", "date"]
    exported = long(own).groupBy(*key).agg(F.avg("value").alias("exported"))
    days = exported.join(long(aligned).withColumnRenamed("value", "measured"), key, "full")
    gap = F.col("exported") - F.col("measured")
    found = days.groupBy("site_id", "band").agg(
        F.count(gap).alias("days_both"), F.count_if(F.col("measured").isNull()).alias("days_export_only"),
        F.count_if(F.col("exported").isNull()).alias("days_pixels_only"),
        F.avg(gap).alias("bias"), F.sqrt(F.avg(gap * gap)).alias("rmse"))
    return wanted.join(found, ["site_id", "band"], "left").fillna(0, ["days_both", "days_export_only", "days_pixels_only"])


def compare_exports_with_pixels(spark, root, store=None):
    """Check the imagery service's exported statistics against those computed from pixels."""
    return compare_daily_values(read_table(spark, root, "site_exports"),
                                aligned_from_scenes(stored_scene_means(spark, root, store), site_tasks(spark, root)))
