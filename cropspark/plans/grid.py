"""Means on the common grid: over site boxes scene by scene, and over the whole area month by month."""

from pyspark.sql import functions as F

from .. import config
from ..functions.columns import rvi
from ..operators import regrid, zonal
from ..operators.spatial import points_in_any_region, region_cells, site_regions
from ..schemas import DAILY_BANDS
from ..sources.tables import read_sites


def scene_means_at_scale(spark, root, scale=config.GRID_SCALE, half_width=config.HALF_WIDTH, **params):
    """Scene means of all sensors over each site's box, brought to cells of ``scale`` degrees first.

    Only pixels that reach into a cell that the box overlaps are shuffled.
    """
    regions = site_regions(read_sites(spark, root), half_width)
    reach = scale + max(config.PIXEL_SIZE_DEG.values())
    near = region_cells(regions.select("site_id", *(
        (F.col(c) + (reach if c.endswith("max") else -reach)).alias(c) for c in ("xmin", "ymin", "xmax", "ymax"))))
    pixels = zonal.pixel_observations(spark, root, **params).select(*zonal.OBS_COLUMNS)
    kept = zonal.distinct_pixels(points_in_any_region(pixels, near), zonal.pixel_tasks(spark, root))
    return regrid.box_means(regrid.cell_means(kept, scale), regions, scale)


def monthly_cells(cells):
    """Monthly means of the daily means of grid cells, with the radar index of the month."""
    daily = cells.groupBy("cell_x", "cell_y", "date").agg(*(F.avg(b).alias(b) for b in DAILY_BANDS))
    monthly = daily.groupBy("cell_x", "cell_y", F.trunc("date", "month").alias("date")).agg(*(F.avg(b).alias(b) for b in DAILY_BANDS))
    return monthly.select("cell_x", "cell_y", "date", "NDVI", "VV", "VH", rvi(F.col("VV"), F.col("VH")).alias("RVI"),
                          "Temp_C", "Precip_mm")


def monthly_area_map(spark, root, scale=config.GRID_SCALE, **params):
    """Greenness, radar index and weather of every grid cell with a pixel, month by month."""
    pixels = zonal.pixel_observations(spark, root, **params).select(*zonal.OBS_COLUMNS)
    return monthly_cells(regrid.cell_means(zonal.distinct_pixels(pixels, zonal.pixel_tasks(spark, root)), scale))
