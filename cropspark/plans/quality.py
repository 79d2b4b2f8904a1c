"""Validation reports over the input tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import in_span, location_key, utc_date
from ..schemas import PIXEL_TABLES
from ..session import path_join, store_root
from ..sources.versions import write_table
from ..sources.tables import read_sites, read_table

SENSORS = ("optical", "radar", "weather")


def coverage_from_scenes(spark, root, scenes):
    """Per site: usable scenes of each sensor, first and last dates, and the source gate.

    ``scenes`` are wide scene means (one row per site, sensor, scene and date).
    """
    aggs = []
    for s in SENSORS:
        is_s = F.col("sensor") == s
        aggs += [
            F.count_distinct(F.when(is_s, F.col("scene_id"))).alias(f"{s}_scenes"),
            F.min(F.when(is_s, F.col("date"))).alias(f"{s}_first"),
            F.max(F.when(is_s, F.col("date"))).alias(f"{s}_last"),
        ]
    per_site = scenes.groupBy("site_id").agg(*aggs)
    sites = read_sites(spark, root).select("site_id")
    out = sites.join(per_site, "site_id", "left")
    cols = ["site_id"]
    for s in SENSORS:
        cols += [F.coalesce(F.col(f"{s}_scenes"), F.lit(0)).cast("long").alias(f"{s}_scenes"),
                 f"{s}_first", f"{s}_last"]
    out = out.select(*cols)
    return out.withColumn("passes_gate", (F.col("optical_scenes") > 0) & (F.col("radar_scenes") > 0))


def source_coverage(spark, root, store=None):
    """Scene coverage per site and sensor, and whether the site passes the source gate.

    The sites that fail the gate are also stored as table ``gate_failures``.
    """
    from . import daily as daily_plan
    store = store or store_root(spark, root)
    scenes = daily_plan.stored_scene_means(spark, root, store)
    cov = coverage_from_scenes(spark, root, scenes)
    write_table(cov.where(~F.col("passes_gate")), path_join(store, "gate_failures"))
    return cov


def _nonfinite(c):
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def pixel_quality(spark, root, store=None, start=config.SPAN_START, end=config.SPAN_END):
    """Row, repeat, span, key, scene and band checks of the three pixel tables.

    Only the count of repeats shuffles rows; all other checks are summed up by scene in one
    scan, so the catalog joins one row for each scene.  Rows with a missing key are stored
    aside in ``quarantine_<table>``.
    """
    store = store or store_root(spark, root)
    catalog = read_table(spark, root, "scene_catalog").select("scene_id", F.lit(True).alias("_known"))
    counts = []
    for sensor in SENSORS:
        name, bands = PIXEL_TABLES[sensor]
        px = read_table(spark, root, name)
        missing = F.lit(False)
        for c in ("scene_id", "date", "lon", "lat"):
            missing = missing | F.col(c).isNull()
        write_table(px.where(missing), path_join(store, f"quarantine_{name}"))
        failing = {"outside_span": F.col("date").isNull() | ~in_span(F.col("date"), start, end), "missing_key": missing}
        for band in (*bands, "cloud_pct") if sensor == "optical" else bands:
            failing |= {f"null_{band}": F.col(band).isNull(), f"nonfinite_{band}": _nonfinite(F.col(band))}
        scenes = px.groupBy("scene_id").agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(k) for k, c in failing.items()])
        scenes = scenes.join(catalog, "scene_id", "left").withColumn("unknown_scene", F.when(F.col("_known").isNull(), F.col("rows")))
        totals = scenes.agg(*[F.sum(k).alias(k) for k in ("rows", "unknown_scene", *failing)])
        entries = [F.struct(F.lit(k).alias("check"), F.col(k).alias("count")) for k in totals.columns]
        entries.append(F.struct(F.lit("repeated").alias("check"), F.col("rows").alias("count")))
        distinct = px.distinct().agg((-F.count(F.lit(1))).alias("count")).select(F.lit("repeated").alias("check"), "count")
        both = totals.select(F.inline(F.array(*entries))).unionByName(distinct)
        counts.append(both.select(F.lit(name).alias("table"), "check", "count"))
    return reduce(DataFrame.unionByName, counts).groupBy("table", "check").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"))


def pixel_scene_date_check(spark, root):
    """Scenes whose pixels carry another date than the catalog, or belong to another sensor."""
    catalog = read_table(spark, root, "scene_catalog").select(
        "scene_id", utc_date(F.col("acquired_at")).alias("catalog_date"),
        F.col("sensor").alias("_cat_sensor"))
    frames = []
    for sensor in SENSORS:
        name, _ = PIXEL_TABLES[sensor]
        px = read_table(spark, root, name).groupBy("scene_id", "date").agg(
            F.count(F.lit(1)).alias("_n"))
        j = px.join(catalog, "scene_id", "left")
        bad = F.col("catalog_date").isNull() | F.col("date").isNull() | (F.col("date") != F.col("catalog_date"))
        per = j.groupBy("scene_id").agg(
            F.first("catalog_date", ignorenulls=True).alias("catalog_date"),
            F.sum(F.when(bad, F.col("_n")).otherwise(0)).cast("long").alias("bad_rows"),
            F.coalesce(F.max(F.col("_cat_sensor") == F.lit(sensor)), F.lit(False)).alias("sensor_ok"),
        )
        frames.append(per.where((F.col("bad_rows") > 0) | ~F.col("sensor_ok")).select(
            F.lit(name).alias("table"), "scene_id", "catalog_date", "bad_rows", "sensor_ok"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_site_locations(spark, root):
    """Location texts shared by two or more sites, with the ascending ids of those sites."""
    sites = read_sites(spark, root).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    loc = sites.select("site_id", location_key(F.col("lon"), F.col("lat")).alias("Location"))
    g = loc.groupBy("Location").agg(F.count(F.lit(1)).alias("sites"),
                                    F.sort_array(F.collect_list("site_id")).alias("site_ids"))
    return g.where(F.col("sites") >= 2)
