"""The whole build, published under fixed names."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import path_join, store_root
from ..sources.sinks import read_csv
from ..sources.versions import current_version, mark_current, read_current
from .annual import build_annual_peaks_report, build_annual_summary, build_monthly_report
from .daily import build_daily_series


def _described(df, name, kind):
    year = F.col("Year") if "Year" in df.columns else F.year("date")
    return df.agg(F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"),
                  F.countDistinct("site_id").alias("sites"), F.min(year).alias("first_year"), F.max(year).alias("last_year"))


def publish_results(spark, root, store=None):
    """Run the documented build, and open each table and report file by its name to describe it.

    The daily series is published as ``raw_combined_data``.  A new run replaces what a name
    opens; readers of an earlier version keep it.
    """
    store = store or store_root(spark, root)
    build_daily_series(spark, root, store)
    mark_current(spark, path_join(store, "raw_combined_data"), current_version(spark, path_join(store, "daily_series")))
    monthly, annual = build_monthly_report(spark, root, store), build_annual_summary(spark, root, store)
    peaks = build_annual_peaks_report(spark, root, store)
    tables = ("raw_combined_data", "monthly_data", "annual_summary")
    files = {"monthly_report.csv": monthly, "annual_summary.csv": annual, "annual_summary_report.csv": peaks}
    found = [_described(read_current(spark, path_join(store, name)), name, "table") for name in tables]
    found += [_described(read_csv(spark, path_join(store, name), df.schema), name, "csv") for name, df in files.items()]
    return reduce(DataFrame.unionByName, found)
