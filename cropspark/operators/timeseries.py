"""Per-site daily series: source gate, linear gap filling, derived indices.

Every window is partitioned by site.  A site's series is bounded by the days
of the analysis span, so no partition grows with the number of sites.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions.columns import rvi
from ..schemas import DAILY_BANDS


def gate_sources(daily, key="site_id"):
    """Keep the sites that have at least one optical and one radar scene; weather does not count."""
    w = Window.partitionBy(key)
    ok = (F.sum("optical_scenes").over(w) > 0) & (F.sum("radar_scenes").over(w) > 0)
    return daily.withColumn("_gate", ok).where("_gate").drop("_gate", "optical_scenes", "radar_scenes")


def gap_neighbours(df, cols=DAILY_BANDS, key="site_id", order="date"):
    """Row position and the nearest known (position, value) before and after each row.

    Running frames in both directions keep the cost linear: a frame ending
    at unbounded following would be re-evaluated for every row.
    """
    base = Window.partitionBy(key).orderBy(order)
    df = df.withColumn("_i", F.row_number().over(base))
    fwd = base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(key).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cols_out = {}
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col("_i").alias("i"), F.col(c).alias("v")))
        cols_out[f"_p_{c}"] = F.last(known, ignorenulls=True).over(fwd)
        cols_out[f"_n_{c}"] = F.last(known, ignorenulls=True).over(bwd)
    return df.withColumns(cols_out)


def fill_linear(df, cols=DAILY_BANDS, key="site_id", order="date"):
    """Fill nulls linearly by row position between the nearest known rows.

    Leading nulls stay null, trailing nulls repeat the last known value, and
    there is no limit on gap length.
    """
    nb = gap_neighbours(df, cols, key, order)
    filled = {}
    for c in cols:
        p, n = F.col(f"_p_{c}"), F.col(f"_n_{c}")
        slope = (n["v"] - p["v"]) / (n["i"] - p["i"])
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(p.isNull(), None)
            .when(n.isNull(), p["v"])
            .otherwise(slope * (F.col("_i") - p["i"]) + p["v"])
        )
    out = nb.withColumns(filled)
    return out.drop("_i", *[f"_p_{c}" for c in cols], *[f"_n_{c}" for c in cols])


def finish_daily(filled):
    """Zero the remaining rainfall gaps and add RVI from the filled radar bands."""
    out = filled.withColumn("Precip_mm", F.coalesce(F.col("Precip_mm"), F.lit(0.0)))
    return out.withColumn("RVI", rvi(F.col("VV"), F.col("VH")))


def gap_report(gated, cols=DAILY_BANDS, key="site_id", order="date"):
    """Per site and column: rows, known values, and nulls between, after and before the known ones."""
    nb = gap_neighbours(gated, cols, key, order)
    entries = []
    for c in cols:
        v, p, n = F.col(c), F.col(f"_p_{c}"), F.col(f"_n_{c}")
        state = (F.when(v.isNotNull(), "known").when(p.isNull(), "before")
                 .when(n.isNull(), "after").otherwise("between"))
        entries.append(F.struct(F.lit(c).alias("column"), state.alias("state")))
    long = nb.select(key, F.explode(F.array(*entries)).alias("e"))
    st = F.col("e.state")
    return long.groupBy(key, F.col("e.column").alias("column")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(st == "known").alias("known"),
        F.count_if(st == "between").alias("between"),
        F.count_if(st == "after").alias("after"),
        F.count_if(st == "before").alias("before"),
    )
