"""Spatial operators on degree coordinates.

Spark has no spatial index, and a bare range condition plans as a nested-loop
join.  Every join here is therefore an equi-join on grid-cell keys followed
by the exact geometric test: a box is exploded into the few cells it
touches, a point falls in exactly one cell.
"""

from pyspark.sql import functions as F

from .. import config

#: Coarsest of the grids for boxes of different sizes: 4 ** 5 cells of a degree span the globe.
COARSEST = 5


def site_regions(sites, half_width=config.HALF_WIDTH):
    """The square region lon ± w, lat ± w around each site with coordinates."""
    w = F.lit(float(half_width))
    return sites.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "site_id",
        "lon",
        "lat",
        (F.col("lon") - w).alias("xmin"),
        (F.col("lat") - w).alias("ymin"),
        (F.col("lon") + w).alias("xmax"),
        (F.col("lat") + w).alias("ymax"),
    )


def _cell(c, cell):
    return F.floor(c / F.lit(cell))


def box_cells(boxes, cell, prefix=""):
    """One row per grid cell that a box [xmin, xmax] x [ymin, ymax] touches."""
    p = prefix
    return boxes.withColumn(
        "cx", F.explode(F.sequence(_cell(F.col(p + "xmin"), cell), _cell(F.col(p + "xmax"), cell)))
    ).withColumn(
        "cy", F.explode(F.sequence(_cell(F.col(p + "ymin"), cell), _cell(F.col(p + "ymax"), cell)))
    )


def point_cells(points, x="lon", y="lat", cell=config.PIXEL_CELL):
    return points.withColumns({"cx": _cell(F.col(x), cell), "cy": _cell(F.col(y), cell)})


def region_cells(regions, cell=config.PIXEL_CELL):
    """Grid cells of the region boxes."""
    cells = box_cells(regions.select("site_id", "xmin", "ymin", "xmax", "ymax"), cell).select(
        "site_id", "cx", "cy",
        F.col("xmin").alias("_xmin"), F.col("ymin").alias("_ymin"),
        F.col("xmax").alias("_xmax"), F.col("ymax").alias("_ymax"),
    )
    return cells


def _inside(x, y):
    return ((F.col(x) >= F.col("_xmin")) & (F.col(x) <= F.col("_xmax"))
            & (F.col(y) >= F.col("_ymin")) & (F.col(y) <= F.col("_ymax")))


def points_in_any_region(points, cells, x="lon", y="lat", cell=config.PIXEL_CELL):
    """Keep the points that lie in at least one region box (a semi join, no duplication)."""
    px = point_cells(points, x, y, cell)
    cond = (px["cx"] == cells["cx"]) & (px["cy"] == cells["cy"]) & _inside(x, y)
    return px.join(cells, cond, "left_semi").drop("cx", "cy")


def points_in_regions(points, regions, x="lon", y="lat", cell=config.PIXEL_CELL, cells=None):
    """Pair each point with every region whose closed box contains it.

    Regions may overlap, so a point can pair with several sites.  Spark
    broadcasts the region cells while they are small in bytes; otherwise both
    sides shuffle on the cell key and adaptive execution splits a hot cell.
    """
    if cells is None:
        cells = region_cells(regions, cell)
    px = point_cells(points, x, y, cell)
    joined = px.join(cells, ["cx", "cy"]).where(_inside(x, y))
    return joined.drop("cx", "cy", "_xmin", "_ymin", "_xmax", "_ymax")


def _own_level(cell, prefix=""):
    """The finest grid whose cells are as wide and as high as the box; each grid is four times coarser than the last."""
    extent = F.greatest(F.col(prefix + "xmax") - F.col(prefix + "xmin"), F.col(prefix + "ymax") - F.col(prefix + "ymin"))
    needed = F.ceil(F.log(4.0, extent / F.lit(cell)))  # null for a box without extent
    return F.least(F.greatest(needed, F.lit(0)), F.lit(COARSEST)).cast("int")


def level_cells(boxes, cell, prefix="", larger=False):
    """One row per cell (level, cx, cy) in which a box may meet boxes of another table.

    Two boxes meet on the grid of the larger one, where it touches four cells at most.
    ``meets_larger`` tells apart the rows for larger partners; one table of a join holds
    them for its own boxes, the other (``larger``) for its partners'.
    """
    own = _own_level(cell, prefix)
    coarser = F.sequence(own, F.lit(COARSEST))

    def place(level, flag):
        return F.struct(level.alias("level"), flag.alias("meets_larger"))

    if larger:
        places = F.concat(F.transform(coarser, lambda x: place(x, F.lit(False))), F.array(place(own, F.lit(True))))
    else:
        places = F.transform(coarser, lambda x: place(x, x > own))
    placed = boxes.withColumn("_place", F.explode(places)).select("*", "_place.*").drop("_place")
    return box_cells(placed, _size(cell), prefix)


def _size(cell):
    return F.lit(cell) * F.pow(F.lit(4.0), F.col("level"))


def boxes_overlapping(left, right, cell=config.SCENE_CELL):
    """Pairs of closed boxes that meet (touching counts), each pair once.

    ``left`` has columns xmin..ymax, ``right`` has r_xmin..r_ymax.  Boxes of any size
    take few cells (``level_cells``).  A pair is kept only in the cell holding the
    lower-left corner of the two boxes' intersection, so no pair repeats and no
    de-duplicating shuffle is needed.
    """
    lc = level_cells(left, cell)
    rc = level_cells(right, cell, prefix="r_", larger=True)
    j = lc.join(rc, ["level", "meets_larger", "cx", "cy"]).where(
        (F.col("xmin") <= F.col("r_xmax")) & (F.col("r_xmin") <= F.col("xmax"))
        & (F.col("ymin") <= F.col("r_ymax")) & (F.col("r_ymin") <= F.col("ymax"))
    )
    corner_x = F.greatest(F.col("xmin"), F.col("r_xmin"))
    corner_y = F.greatest(F.col("ymin"), F.col("r_ymin"))
    j = j.where((_cell(corner_x, _size(cell)) == F.col("cx")) & (_cell(corner_y, _size(cell)) == F.col("cy")))
    return j.drop("level", "meets_larger", "cx", "cy")


def county_bounds(counties):
    """Bounding box, ring count and vertex count of each county shape."""
    pts = F.flatten(F.col("rings"))
    return counties.select(
        "county_id", "county", "state",
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("xmin"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("ymin"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("xmax"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("ymax"),
        F.size("rings").cast("int").alias("rings"),
        F.size(pts).cast("int").alias("vertices"),
        F.col("rings").alias("shape"),
    )
