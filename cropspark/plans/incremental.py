"""Batch builds that survive a stop: the annual summary in recorded site batches."""

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ..operators import zonal
from ..operators.spatial import site_regions
from ..schemas import ANNUAL_SUMMARY_COLUMNS
from ..session import path_join, store_root
from ..sources.tables import input_fingerprint, read_sites
from ..sources.versions import version_key, write_table
from . import daily as daily_plan
from .annual import annual_from_daily

INPUTS = ("field_sites", "county_shapes", "optical_pixels", "radar_pixels", "weather_pixels", "yield_replies")


def _finished(spark, done_path):
    try:
        return {r["batch"] for r in spark.read.parquet(done_path).select("batch").distinct().collect()}
    except AnalysisException:
        return set()


def site_batch(batches):
    """Stable batch number of a site: a hash of its id modulo the number of batches."""
    return F.pmod(F.xxhash64("site_id"), F.lit(batches)).cast("int")


def resume_annual_summary(spark, root, store=None, batches=4, stop_after=None):
    """Build the annual summary batch by batch of sites, recording each finished batch.

    The pixel tables are reduced to scene means once, as a recorded first
    stage; each site batch then works from that stored stage.  A rerun skips
    recorded batches and rebuilds the unfinished one from
    scratch (its folder is overwritten, so no partial rows survive).  Runs
    are keyed by a fingerprint of the input files and the number of batches, so
    a change of either starts a fresh run.  ``stop_after`` ends the run after that many new batches, as
    a stop would.  Once every batch is recorded the table ``annual_summary``
    is written from the batch outputs and returned.
    """
    store = store or store_root(spark, root)
    run = path_join(store, "resume_annual_summary", "run-" + version_key(input_fingerprint(spark, root, INPUTS), batches=batches))
    done_path = path_join(run, "_finished")
    finished = _finished(spark, done_path)
    scenes_path = path_join(run, "scene_means")
    if -1 not in finished:
        # first stage, recorded as batch -1: one pass over the pixel tables for every site
        zonal.scene_means(spark, root, site_regions(read_sites(spark, root))).write.mode("overwrite").parquet(scenes_path)
        spark.createDataFrame([(-1,)], "batch int").write.mode("append").parquet(done_path)
    scenes = spark.read.parquet(scenes_path)
    sites = read_sites(spark, root).withColumn("_batch", site_batch(batches))
    fresh = 0
    for b in range(batches):
        if b in finished:
            continue
        if stop_after is not None and fresh >= stop_after:
            return None
        chosen = sites.where(F.col("_batch") == b).drop("_batch")
        wide = scenes.join(chosen.select("site_id"), "site_id", "left_semi")
        annual = annual_from_daily(spark, root, daily_plan.daily_from_scenes(wide, daily_plan.site_tasks(spark, root)))
        annual = annual.join(chosen.select("site_id"), "site_id", "left_semi")
        (annual.select(*ANNUAL_SUMMARY_COLUMNS).write.mode("overwrite")
         .parquet(path_join(run, "batches", f"batch={b}")))
        spark.createDataFrame([(b,)], "batch int").write.mode("append").parquet(done_path)
        fresh += 1
    parts = spark.read.parquet(path_join(run, "batches")).select(*ANNUAL_SUMMARY_COLUMNS)
    return spark.read.parquet(write_table(parts, path_join(store, "annual_summary")))
