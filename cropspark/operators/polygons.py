"""Points in polygons by an index of edges.

The plane is cut into cells.  For each cell the index holds the counties that reach into its
row, and of those only the edges that a ray from a point of the cell can cross: edges of the
cell's own band of latitude that do not lie wholly to the left.  A point therefore meets a few
edges even if a county has a great many, and its county comes from one lookup.
"""

from pyspark.sql import functions as F

from .. import config
from .spatial import point_cells


def _edges(counties):
    """One row per edge of all rings, level edges left out, as a ray along a parallel never crosses them."""
    ring = F.explode("rings").alias("ring")
    ends = F.explode(F.arrays_zip(F.slice("ring", 1, F.greatest(F.size("ring") - 1, F.lit(0))).alias("p"),
                                  F.slice("ring", 2, F.greatest(F.size("ring") - 1, F.lit(0))).alias("q"))).alias("e")
    return counties.select("county_id", ring).select("county_id", ends).select(
        "county_id", F.col("e.p.x").alias("x0"), F.col("e.p.y").alias("y0"), F.col("e.q.x").alias("x1"), F.col("e.q.y").alias("y1")
    ).where("y0 != y1")


def county_index(counties, cell=config.COUNTY_CELL):
    """Counties and edges for each grid cell that a county may reach: cx, cy and ``near``.

    ``near`` has one struct for each county, in the order of their ids, with its ``edges``.
    """
    def place(value):
        return F.floor(value / cell)

    edges = _edges(counties)
    bands = edges.withColumn("cy", F.explode(F.sequence(place(F.least("y0", "y1")), place(F.greatest("y0", "y1")))))
    bands = bands.groupBy("county_id", "cy").agg(
        F.collect_list(F.struct("x0", "y0", "x1", "y1")).alias("edges"), F.min(F.least("x0", "x1")).alias("left"),
        F.max(F.greatest("x0", "x1")).alias("right"))
    cells = bands.withColumn("cx", F.explode(F.sequence(place(F.col("left")), place(F.col("right")))))
    ahead = F.filter("edges", lambda e: F.greatest(e["x0"], e["x1"]) >= F.col("cx") * cell - config.NARROWEST)
    names = counties.select("county_id", F.upper("county").alias("county"), "state")
    own = cells.select("county_id", "cx", "cy", ahead.alias("edges")).join(names, "county_id")
    near = F.array_sort(F.collect_list(F.struct("county_id", "county", "state", "edges")))
    return own.groupBy("cx", "cy").agg(near.alias("near"))


def _crosses(edge, x, y):
    """Whether a ray from (x, y) towards +x crosses an edge (even-odd rule)."""
    at = (edge["x1"] - edge["x0"]) * (y - edge["y0"]) / (edge["y1"] - edge["y0"]) + edge["x0"]
    return ((edge["y0"] > y) != (edge["y1"] > y)) & (x < at)


def in_counties(points, index, x="lon", y="lat", cell=config.COUNTY_CELL):
    """``points`` inside any county with the county_id, county and state of the lowest id that holds them."""
    def holds(county):
        return F.size(F.filter(county["edges"], lambda e: _crosses(e, F.col(x), F.col(y)))) % 2 == 1

    found = point_cells(points, x, y, cell).join(index, ["cx", "cy"]).withColumn("_in", F.get(F.filter("near", holds), 0))
    return found.where(F.col("_in").isNotNull()).select(
        *points.columns, *(F.col(f"_in.{c}").alias(c) for c in ("county_id", "county", "state")))


def county_lookup(sites, counties, cell=config.COUNTY_CELL, unknown=config.UNKNOWN_COUNTY, fixed_state=None):
    """Each site's county by point in polygon; the lowest county_id wins.

    Sites in no county, or without coordinates, get ``unknown`` and null id
    and state.  ``fixed_state`` replaces the county's state for every site.
    """
    found = in_counties(sites.select("site_id", "lon", "lat"), county_index(counties, cell), cell=cell)
    matched = sites.select("site_id").join(found, "site_id", "left")
    state = F.col("state") if fixed_state is None else F.lit(fixed_state)
    return matched.select("site_id", "county_id", F.coalesce("county", F.lit(unknown)).alias("county"),
                          F.when(F.col("county_id").isNotNull(), state).alias("state"))
