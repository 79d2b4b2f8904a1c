"""Row filters and projections used across the jobs, as named DataFrame functions."""

from pyspark.sql import functions as F

from .. import config
from ..functions.columns import in_span


def filter_date_range(df, start=config.SPAN_START, end=config.SPAN_END, column="date"):
    """Keep start <= date < end (the end is exclusive); the filter reaches the Parquet scan."""
    return df.where(in_span(F.col(column), start, end))


def filter_cloud(optical, max_pct=config.CLOUD_MAX, column="cloud_pct"):
    """Keep optical rows strictly under the cloud limit; a null cloud cover fails."""
    return optical.where(F.col(column) < F.lit(float(max_pct)))


def select_bands(df, bands):
    """Keep, rename or derive columns: ``bands`` maps an output name to a column name or Column."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in bands.items()])


def filter_yield_records(rows, commodity=config.YIELD_COMMODITY, statistic=config.YIELD_STATISTIC,
                         unit=config.YIELD_UNIT, years=config.YIELD_YEARS):
    """Corn grain yield records in bushels per acre for the requested years (exact text matches)."""
    return rows.where(
        (F.col("commodity_desc") == commodity) & (F.col("statisticcat_desc") == statistic)
        & (F.col("unit_desc") == unit) & F.col("year").between(years[0], years[1]))


def filter_calendar(daily, year=None, months=None, column="date"):
    """Slice a daily table to one calendar year and/or a month range such as (5, 9)."""
    out = daily
    if year is not None:
        out = out.where(F.year(column) == year)
    if months is not None:
        lo, hi = (months, months) if isinstance(months, int) else months
        out = out.where(F.month(column).between(lo, hi))
    return out


def complete_cases(df, cols):
    """Drop rows missing any of ``cols``."""
    return df.na.drop(subset=list(cols))


def filter_positive_ndvi(df, column="July_NDVI"):
    """Keep rows with positive July NDVI, which removes years without July rows."""
    return df.where(F.col(column) > 0)


def min_rows_gate(df, n, by=()):
    """Keep only the groups of ``by`` (or the whole frame) that have at least ``n`` rows.

    The count is a grouped aggregate joined back by key, so no group is
    gathered in one task.
    """
    if not by:
        ok = df.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n).select(F.lit(0).alias("_k"))
        keyed = df.withColumn("_k", F.lit(0))
        return keyed.join(F.broadcast(ok), "_k", "left_semi").drop("_k")
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n).select(*by)
    return df.join(sizes, list(by), "left_semi")
