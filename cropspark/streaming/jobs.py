"""Streaming jobs: scene means, the filled daily series, yields and the annual summary.

Pixel streams keep no state.  Each micro-batch adds its rows inside site boxes to an
archive, and the scenes that it touches are computed again from all their archived rows, so
late and repeated rows give the batch result.  Then the series of the touched sites are
computed again.  The offsets of a stream lie beside the tables that it keeps, so a restarted
job neither loses nor repeats input.
"""

from pyspark.sql import functions as F

from .. import config
from ..operators import features, zonal
from ..operators.spatial import points_in_any_region, points_in_regions, region_cells, site_regions
from ..plans import daily as daily_plan
from ..schemas import ANNUAL_SUMMARY_COLUMNS
from ..session import path_join, store_root
from ..sources.tables import read_sites
from ..sources.versions import write_table
from ..sources.yields import KEY as YIELD_KEY
from ..sources.yields import parse_reply
from .sources import table_stream
from .store import KeyedTable, PixelArchive, listed


def pixel_stream(spark, folder, cells, max_files_per_trigger=None):
    """Rows of the three pixel tables inside any site box, as their files arrive."""
    streams = [table_stream(spark, folder, t, max_files_per_trigger)
               for t in ("optical_pixels", "radar_pixels", "weather_pixels")]
    return points_in_any_region(zonal.normalize_pixels(*streams).select(*zonal.OBS_COLUMNS), cells)


def latest_reply_stream(spark, folder, max_files_per_trigger=None):
    """Streaming latest reply per (state, county, year): later fetched_at wins, ties the larger request_id."""
    replies = table_stream(spark, folder, "yield_replies", max_files_per_trigger)
    order = F.struct("fetched_at", "request_id")
    return replies.groupBy(*YIELD_KEY).agg(
        F.max_by(F.struct("request_id", "fetched_at", "status", "body"), order).alias("r")
    ).select(*YIELD_KEY, "r.request_id", "r.fetched_at", "r.status", "r.body")


def _run(stream_df, handler, checkpoint):
    q = (stream_df.writeStream.outputMode("update").foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


class StreamingTables:
    """The stored tables one streaming job maintains under ``base``.

    A scene is always computed again for all sites, so scene means are settled by scene: that
    list stays small beside the means, which then needn't be shuffled to find the current ones.
    """

    def __init__(self, spark, base):
        self.spark = spark
        self.base = base
        self.pixels = PixelArchive(spark, path_join(base, "pixels"))
        self.scenes = KeyedTable(spark, path_join(base, "scene_means"), zonal.SCENE_COLUMNS)
        self.daily = KeyedTable(spark, path_join(base, "daily_series"), ["site_id"])
        self.replies = KeyedTable(spark, path_join(base, "latest_replies"), YIELD_KEY)
        self.annual = KeyedTable(spark, path_join(base, "annual_summary"), ["site_id"])

    def offsets(self, stream):
        return path_join(self.base, "offsets", stream)

    def refresh_daily(self, sites):
        """Recompute the filled series of ``sites`` from the current scene means."""
        tasks = 2 + sites.count() // config.SITES_PER_TASK
        self.daily.replace(daily_plan.daily_from_scenes(self.scenes.current(sites), tasks), sites)

    def refresh_annual(self, sites, info):
        """Recompute the annual rows of ``sites`` from the current daily series and yields."""
        daily = self.daily.current(sites)
        if daily is None:
            return
        feats = features.annual_features(daily)
        replies = self.replies.current()
        rows = feats.join(info, "site_id", "left")
        if replies is not None:
            yields = replies.where(F.col("Yield").isNotNull()).select(
                "state", "county", F.col("year").alias("Year"), "Yield")
            rows = rows.join(yields, ["state", "county", "Year"], "left")
        else:
            rows = rows.withColumn("Yield", F.lit(None).cast("double"))
        self.annual.replace(rows.select(*ANNUAL_SUMMARY_COLUMNS), sites)


def run_scene_stream(spark, folder, tables, after=None, max_files_per_trigger=None):
    """Bring the scene means up to date; ``after`` gets the sites of each micro-batch."""
    regions = site_regions(read_sites(spark, folder))
    cells = region_cells(regions)

    def handle(batch, batch_id):
        pixels = tables.pixels.scenes_of(tables.pixels.add(batch), batch.schema)
        assigned = points_in_regions(pixels, regions, cells=cells).select("site_id", *zonal.OBS_COLUMNS)
        means = tables.scenes.replace(zonal.scene_means_wide(assigned))
        if after is not None and not means.isEmpty():
            after(listed(means.select("site_id").distinct(), path_join(tables.base, "touched_sites")))

    _run(pixel_stream(spark, folder, cells, max_files_per_trigger), handle, tables.offsets("pixels"))


def run_reply_stream(spark, folder, tables, after=None, max_files_per_trigger=None):
    """Bring the latest replies up to date; ``after`` gets the counties of each micro-batch."""
    def handle(batch, batch_id):
        replies = tables.replies.replace(parse_reply(batch))
        if after is not None and not replies.isEmpty():
            after(replies.select("state", "county").distinct())

    _run(latest_reply_stream(spark, folder, max_files_per_trigger), handle, tables.offsets("replies"))


def stream_zonal_scene_means(spark, root, store=None, max_files_per_trigger=None):
    """Per-scene band means per site, maintained while pixel files stream in."""
    base = path_join(store or store_root(spark, root), "stream_zonal_scene_means")
    tables = StreamingTables(spark, base)
    run_scene_stream(spark, root, tables, max_files_per_trigger=max_files_per_trigger)
    wide = tables.scenes.current()
    if wide is None:
        wide = zonal.scene_means_wide(zonal.assigned_pixels(
            zonal.pixel_observations(spark, root).where(F.lit(False)), site_regions(read_sites(spark, root))))
    return zonal.scene_means_long(wide)


def stream_daily_series(spark, root, store=None, max_files_per_trigger=None):
    """The filled daily series, maintained while pixel files stream in; late rows refill their site."""
    base = path_join(store or store_root(spark, root), "stream_daily_series")
    tables = StreamingTables(spark, base)
    run_scene_stream(spark, root, tables, after=tables.refresh_daily,
                     max_files_per_trigger=max_files_per_trigger)
    out = tables.daily.current()
    if out is None:
        return daily_plan.daily_from_scenes(zonal.scene_means_wide(zonal.assigned_pixels(
            zonal.pixel_observations(spark, root).where(F.lit(False)), site_regions(read_sites(spark, root)))))
    return out.select(*daily_plan.DAILY_COLUMNS)


def stream_yield_replies(spark, root, store=None, max_files_per_trigger=None):
    """County yields kept current as reply files stream in; the latest fetch of each key wins."""
    base = path_join(store or store_root(spark, root), "stream_yield_replies")
    tables = StreamingTables(spark, base)
    run_reply_stream(spark, root, tables, max_files_per_trigger=max_files_per_trigger)
    cur = tables.replies.current()
    if cur is None:
        return spark.createDataFrame([], "state string, county string, year int, Yield double")
    return cur.where(F.col("Yield").isNotNull()).select(*YIELD_KEY, "Yield")


def upsert_annual_summary(spark, root, store=None, max_files_per_trigger=None):
    """Keep a stored annual summary merged by (site_id, Year) as pixel and reply files arrive.

    Reply batches refresh the sites of the counties they touch; pixel batches
    refresh their sites' daily series and then their annual rows.  Every
    refresh recomputes whole sites from the stored tables, so replaying an
    interrupted batch cannot double count.
    """
    from ..plans.annual import site_info
    base = path_join(store or store_root(spark, root), "upsert_annual_summary")
    tables = StreamingTables(spark, base)
    info = spark.read.parquet(write_table(site_info(spark, root), path_join(base, "site_info")))

    def after_replies(counties):
        sites = info.join(counties, ["state", "county"], "left_semi").select("site_id")
        tables.refresh_annual(sites, info)

    def after_scenes(sites):
        tables.refresh_daily(sites)
        tables.refresh_annual(sites, info)

    run_reply_stream(spark, root, tables, after=after_replies,
                     max_files_per_trigger=max_files_per_trigger)
    run_scene_stream(spark, root, tables, after=after_scenes,
                     max_files_per_trigger=max_files_per_trigger)
    out = tables.annual.current()
    if out is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(ANNUAL_SUMMARY_COLUMNS, ["bigint", "string", "int"] + ["double"] * 8)))
    return out.select(*ANNUAL_SUMMARY_COLUMNS)
