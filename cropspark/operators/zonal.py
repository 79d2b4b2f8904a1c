"""Pixels to per-scene and per-day band means for each site.

The three pixel tables are brought to one layout and processed by a single
plan: span and cloud filters (pushed into the Parquet scan), the grid-cell
join to site boxes, removal of exact repeats, then the scene mean and the
day mean.  Only pixels inside some box are shuffled, once and by scene.
Repeats of a row share its scene, and so do the pixels of a scene mean, so
both steps work within that partitioning: pairs of pixels and overlapping
boxes, which outgrow the pixels as sites crowd together, never leave a task.
"""

from pyspark.sql import functions as F

from .. import config
from ..functions.columns import finite_or_null, kelvin_to_celsius, metres_to_mm, ndvi
from ..schemas import DAILY_BANDS, PIXEL_TABLES, SENSOR_BANDS
from ..sources.tables import count_rows, read_pixels
from .filters import filter_cloud, filter_date_range
from .spatial import points_in_any_region, points_in_regions, region_cells

# Common layout of the three pixel tables: a and b are the two raw bands.
OBS_COLUMNS = ("sensor", "scene_id", "date", "tile", "lon", "lat", "cloud_pct", "a", "b")

# What a scene's pixels share; a scene may carry several dates.
SCENE_COLUMNS = ("sensor", "scene_id", "date")


def normalize_pixels(optical, radar, weather, start=config.SPAN_START, end=config.SPAN_END,
                     cloud_max=config.CLOUD_MAX):
    """Bring raw optical, radar and weather pixel frames (batch or streaming) to one layout.

    Rows outside the span are dropped; optical rows also need
    ``cloud_pct < cloud_max`` (a null cloud cover fails).  Any frame may be None.
    """
    parts = []
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    if optical is not None:
        o = filter_cloud(filter_date_range(optical, start, end), cloud_max)
        parts.append(o.select(F.lit("optical").alias("sensor"), "scene_id", "date", "tile", "lon", "lat",
                              "cloud_pct", F.col("B8").alias("a"), F.col("B4").alias("b")))
    if radar is not None:
        r = filter_date_range(radar, start, end)
        parts.append(r.select(F.lit("radar").alias("sensor"), "scene_id", "date", null_s.alias("tile"),
                              "lon", "lat", null_d.alias("cloud_pct"), F.col("VV").alias("a"),
                              F.col("VH").alias("b")))
    if weather is not None:
        w = filter_date_range(weather, start, end)
        parts.append(w.select(F.lit("weather").alias("sensor"), "scene_id", "date", null_s.alias("tile"),
                              "lon", "lat", null_d.alias("cloud_pct"),
                              F.col("temperature_2m").alias("a"),
                              F.col("total_precipitation_sum").alias("b")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pixel_observations(spark, root, start=config.SPAN_START, end=config.SPAN_END,
                       cloud_max=config.CLOUD_MAX, sensors=("optical", "radar", "weather")):
    """The three pixel tables in one layout, restricted to the span (filters reach the scan)."""
    frames = {s: (read_pixels(spark, root, s) if s in sensors else None) for s in ("optical", "radar", "weather")}
    return normalize_pixels(frames["optical"], frames["radar"], frames["weather"], start, end, cloud_max)


def with_bands(obs):
    """Derived bands: NDVI (optical), VV and VH (radar), Temp_C and Precip_mm (weather).

    NaN and infinities become null; bands of the other sensors stay null.
    """
    s = F.col("sensor")
    return obs.withColumns({
        "NDVI": F.when(s == "optical", ndvi(F.col("a"), F.col("b"))),
        "VV": F.when(s == "radar", finite_or_null(F.col("a"))),
        "VH": F.when(s == "radar", finite_or_null(F.col("b"))),
        "Temp_C": F.when(s == "weather", kelvin_to_celsius(F.col("a"))),
        "Precip_mm": F.when(s == "weather", metres_to_mm(F.col("b"))),
    })


def pixel_tasks(spark, root):
    """Number of tasks that share the pixels of the three tables, so that none has to hold more as they grow."""
    return 2 + count_rows(spark, root, [name for name, _ in PIXEL_TABLES.values()]) // config.PIXELS_PER_TASK


def distinct_pixels(pixels, tasks=None):
    """Raw pixel rows without exact repeats, partitioned by scene for the aggregates that follow."""
    return pixels.repartition(*([tasks] if tasks else []), *SCENE_COLUMNS).distinct()


def assigned_pixels(obs, regions, cell=config.PIXEL_CELL, tasks=None):
    """Distinct (site, pixel row) pairs: each raw pixel row counts once per site box holding it.

    Rows outside every box are dropped map-side first; the surviving raw rows
    are de-duplicated once, before they are multiplied by overlapping boxes.
    """
    cells = region_cells(regions, cell)
    kept = distinct_pixels(points_in_any_region(obs.select(*OBS_COLUMNS), cells, cell=cell), tasks)
    joined = points_in_regions(kept, regions, cell=cell, cells=cells)
    return joined.select("site_id", *OBS_COLUMNS)


def scene_means_wide(assigned):
    """Per site, scene and date: pixel count and the mean and count of each non-null band.

    A scene with pixels in the box but only null values still yields a row.
    """
    banded = with_bands(assigned)
    aggs = [F.count(F.lit(1)).alias("pixels")]
    for band in DAILY_BANDS:
        aggs += [F.avg(band).alias(band), F.count(band).alias(f"valid_{band}")]
    return banded.groupBy("site_id", "sensor", "scene_id", "date").agg(*aggs)


def scene_means_long(wide):
    """One row per site, scene and band of its sensor: value, pixels, valid."""
    def entries(sensor):
        return F.array(*[
            F.struct(F.lit(b).alias("band"), F.col(b).alias("value"), F.col(f"valid_{b}").alias("valid"))
            for b in SENSOR_BANDS[sensor]
        ])

    s = F.col("sensor")
    e = F.when(s == "optical", entries("optical")).when(s == "radar", entries("radar")).otherwise(
        entries("weather"))
    return wide.select("site_id", "scene_id", "date", "pixels", F.explode(e).alias("e")).select(
        "site_id", "scene_id", "date", F.col("e.band").alias("band"), F.col("e.value").alias("value"),
        "pixels", F.col("e.valid").alias("valid"),
    )


def daily_means(wide, tasks=None):
    """Per site and date: each band is the mean of that day's non-null scene means.

    Also counts the day's optical and radar scenes for the source gate.  The
    input is repartitioned by site once so that this aggregate, the gap
    filling window and the yearly rollup all reuse one partitioning, of
    ``tasks`` parts if given.
    """
    s = F.col("sensor")
    return wide.repartition(*([tasks] if tasks else []), "site_id").groupBy("site_id", "date").agg(
        *[F.avg(b).alias(b) for b in DAILY_BANDS],
        F.count_if(s == "optical").alias("optical_scenes"),
        F.count_if(s == "radar").alias("radar_scenes"),
    )


def scene_means(spark, root, regions, start=config.SPAN_START, end=config.SPAN_END,
                cloud_max=config.CLOUD_MAX, cell=config.PIXEL_CELL):
    """Wide scene means of all three sensors for the given site regions."""
    obs = pixel_observations(spark, root, start, end, cloud_max)
    return scene_means_wide(assigned_pixels(obs, regions, cell, pixel_tasks(spark, root)))


def coverage_weighted_scene_means(obs, regions, pixel_size=None, cell=config.PIXEL_CELL, tasks=None):
    """Scene band means where each pixel counts by the share of its square footprint inside the box.

    A pixel whose centre lies outside the box but whose square reaches into
    it gets a partial weight, as area-weighted zonal statistics do.  Returns
    one row per site, scene, date and band: the weighted mean of non-null
    values, the number of pixels with positive weight and the summed weight.
    """

    sizes = pixel_size or config.PIXEL_SIZE_DEG
    half_max = max(sizes.values()) / 2.0
    # the key carries the box itself, so that no join by site has to move the pairs
    box = F.struct(*[F.col(c).alias(f"b_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    grown = regions.select(
        F.struct("site_id", box.alias("box")).alias("site_id"),
        (F.col("xmin") - half_max).alias("xmin"), (F.col("ymin") - half_max).alias("ymin"),
        (F.col("xmax") + half_max).alias("xmax"), (F.col("ymax") + half_max).alias("ymax"))
    j = assigned_pixels(obs, grown, cell, tasks).select("site_id.site_id", "site_id.box.*", *OBS_COLUMNS)
    size = F.create_map(*[x for k, v in sizes.items() for x in (F.lit(k), F.lit(float(v)))])[F.col("sensor")]
    h = size / 2
    ox = F.greatest(F.least(F.col("lon") + h, F.col("b_xmax")) - F.greatest(F.col("lon") - h, F.col("b_xmin")),
                    F.lit(0.0))
    oy = F.greatest(F.least(F.col("lat") + h, F.col("b_ymax")) - F.greatest(F.col("lat") - h, F.col("b_ymin")),
                    F.lit(0.0))
    weighted = with_bands(j.withColumn("w", ox * oy / (size * size))).where(F.col("w") > 0)
    aggs = [F.count(F.lit(1)).alias("pixels"), F.sum("w").alias("weight")]
    for b in DAILY_BANDS:
        aggs += [(F.sum(F.col("w") * F.col(b)) / F.sum(F.when(F.col(b).isNotNull(), F.col("w")))).alias(b)]
    wide = weighted.groupBy("site_id", "sensor", "scene_id", "date").agg(*aggs)

    def entries(sensor):
        return F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("value")) for b in SENSOR_BANDS[sensor]])

    s = F.col("sensor")
    e = F.when(s == "optical", entries("optical")).when(s == "radar", entries("radar")).otherwise(
        entries("weather"))
    return wide.select("site_id", "scene_id", "date", "pixels", "weight", F.explode(e).alias("e")).select(
        "site_id", "scene_id", "date", F.col("e.band").alias("band"), F.col("e.value").alias("value"),
        "pixels", "weight")
