"""Pixels of any size brought to one grid, and the grid averaged over boxes.

A pixel is a square around its centre.  It counts in every grid cell that it overlaps, by the
area of the overlap, so coarse and fine sensors give comparable values and a box between the
centres of coarse pixels gets a value too.
"""

from pyspark.sql import functions as F

from .. import config
from ..schemas import DAILY_BANDS, SENSOR_BANDS
from .zonal import with_bands


def _overlaps(df, low, high, scale, cell, width):
    """One row for each grid cell that the interval from ``low`` to ``high`` overlaps, with the ``width`` of the overlap."""
    cells = F.sequence(F.floor(low / scale), F.floor(high / scale))
    df = df.withColumn(cell, F.explode(cells))
    own = F.least(high, (F.col(cell) + 1) * scale) - F.greatest(low, F.col(cell) * scale)
    return df.withColumn(width, own).where(F.col(width) >= config.NARROWEST)


def cell_means(pixels, scale=config.GRID_SCALE, sizes=None):
    """Mean of each band per scene, date and grid cell of ``scale`` degrees, weighted by area.

    ``pixels`` are distinct pixel rows of all sensors in one layout.  A cell without a value of
    any band has no row.
    """
    sizes = sizes or config.PIXEL_SIZE_DEG
    half = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, v / 2)])[F.col("sensor")]
    rows = with_bands(pixels).select("sensor", "scene_id", "date", "lon", "lat", half.alias("half"), *DAILY_BANDS)
    rows = rows.where(F.coalesce(*DAILY_BANDS).isNotNull())
    for axis, cell in (("lon", "cell_x"), ("lat", "cell_y")):
        rows = _overlaps(rows, F.col(axis) - F.col("half"), F.col(axis) + F.col("half"), scale, cell, f"{cell}_width")
    area = F.col("cell_x_width") * F.col("cell_y_width")
    means = [(F.sum(area * F.col(b)) / F.sum(F.when(F.col(b).isNotNull(), area))).alias(b) for b in DAILY_BANDS]
    return rows.groupBy("sensor", "scene_id", "date", "cell_x", "cell_y").agg(*means)


def box_means(cells, regions, scale=config.GRID_SCALE):
    """Mean of grid cells over each box of ``regions`` per scene, date and band, weighted by the area inside.

    ``covered`` is the share of the box that the cells with a value take up.
    """
    boxes = _overlaps(regions, F.col("xmin"), F.col("xmax"), scale, "cell_x", "w")
    boxes = _overlaps(boxes, F.col("ymin"), F.col("ymax"), scale, "cell_y", "h")
    share = F.col("w") * F.col("h") / ((F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin")))
    joined = cells.join(boxes.select("site_id", "cell_x", "cell_y", share.alias("share")), ["cell_x", "cell_y"])
    aggs = []
    for b in DAILY_BANDS:
        own = F.sum(F.when(F.col(b).isNotNull(), F.col("share")))
        aggs += [(F.sum(F.col("share") * F.col(b)) / own).alias(b), own.alias(f"covered_{b}")]
    wide = joined.groupBy("site_id", "sensor", "scene_id", "date").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("value"), F.col(f"covered_{b}").alias("covered"))
                        for bands in SENSOR_BANDS.values() for b in bands])
    return wide.select("site_id", "scene_id", "date", F.explode(entries).alias("e")).where("e.value is not null").select(
        "site_id", "scene_id", "date", "e.*")
