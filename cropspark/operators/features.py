"""Yearly and monthly rollups of the daily series.

Each rollup is one grouped aggregate over (site, period) with conditional
aggregates for the July and season windows, so the daily series is read once
and, being partitioned by site already, is not shuffled again.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import gdd


def annual_features(daily, month=config.FEATURE_MONTH, base=config.GDD_BASE, cap=config.GDD_CAP,
                    season=config.SEASON_MONTHS):
    """Per site and calendar year: July means and sums, yearly maxima, season degree days.

    A year without July rows gets 0 for the four July features.  July means
    skip nulls and are null when every July value is null; July sums treat a
    null as adding nothing.  July_Temp is the mean July temperature and stays
    null without July values.
    """
    m = F.month("date")
    july = m == month
    in_season = m.between(season[0], season[1])
    g = gdd(F.col("Temp_C"), base, cap)
    agg = daily.groupBy("site_id", F.year("date").alias("Year")).agg(
        F.count_if(july).alias("_july_rows"),
        F.avg(F.when(july, F.col("NDVI"))).alias("_jn"),
        F.avg(F.when(july, F.col("RVI"))).alias("_jr"),
        F.sum(F.when(july, F.col("Precip_mm"))).alias("_jp"),
        F.sum(F.when(july, g)).alias("_jg"),
        F.avg(F.when(july, F.col("Temp_C"))).alias("July_Temp"),
        F.sum(F.when(in_season, g)).alias("_sg"),
        F.max("NDVI").alias("Max_NDVI"),
        F.max("RVI").alias("Max_RVI"),
        F.max("Temp_C").alias("Max_Temp"),
    )
    none = F.col("_july_rows") == 0
    zero = F.lit(0.0)
    return agg.select(
        "site_id", "Year",
        F.when(none, zero).otherwise(F.col("_jn")).alias("July_NDVI"),
        F.when(none, zero).otherwise(F.col("_jr")).alias("July_RVI"),
        F.when(none, zero).otherwise(F.coalesce(F.col("_jp"), zero)).alias("July_Precip"),
        F.when(none, zero).otherwise(F.coalesce(F.col("_jg"), zero)).alias("July_GDD"),
        "July_Temp",
        F.coalesce(F.col("_sg"), zero).alias("Season_GDD"),
        "Max_NDVI", "Max_RVI", "Max_Temp",
    )


def annual_peaks(daily):
    """Yearly maxima of NDVI, RVI and Temp_C, with the earliest date of the NDVI and Temp_C peaks.

    ``max_by`` on (value, -date) picks the peak with the earliest date, in
    one aggregate and without a window.
    """
    def peak_date(c):
        key = F.struct(F.col(c), (-F.unix_date("date")).alias("d"))
        return F.max_by(F.when(F.col(c).isNotNull(), F.col("date")),
                        F.when(F.col(c).isNotNull(), key))

    return daily.groupBy("site_id", F.year("date").alias("Year")).agg(
        F.max("NDVI").alias("Max_NDVI"),
        peak_date("NDVI").alias("Max_NDVI_Date"),
        F.max("RVI").alias("Max_RVI"),
        F.max("Temp_C").alias("Max_Temp_C"),
        peak_date("Temp_C").alias("Max_Temp_Date"),
    )


def monthly_rollup(daily):
    """Per site and month (labelled by its first day): mean Temp_C, NDVI, RVI, VH and total rainfall."""
    return daily.groupBy("site_id", F.trunc("date", "month").alias("date")).agg(
        F.avg("Temp_C").alias("Temp_C"),
        F.sum("Precip_mm").alias("Precip_mm"),
        F.avg("NDVI").alias("NDVI"),
        F.avg("RVI").alias("RVI"),
        F.avg("VH").alias("VH"),
    )


def season_dates(daily, slack=1e-9, flat=1e-6):
    """First, greenest and last day of the growing season per site and year.

    The season lasts while NDVI is above the middle between the year's lowest and highest value,
    dips included.  A year whose values differ by less than ``flat`` has no season.
    """
    year = Window.partitionBy("site_id", "Year")
    values = daily.where(F.col("NDVI").isNotNull()).select("site_id", F.year("date").alias("Year"), "date", "NDVI")
    known = values.withColumns({"low": F.min("NDVI").over(year), "high": F.max("NDVI").over(year)})
    level = (F.col("low") + F.col("high")) / 2
    season = F.col("high") - F.col("low") >= flat
    green = F.when(season & (F.col("NDVI") >= level - slack), F.col("date"))
    found = known.groupBy("site_id", "Year").agg(
        F.max(level).alias("level"), F.min(green).alias("season_start"),
        F.min(F.when(season & (F.col("NDVI") == F.col("high")), F.col("date"))).alias("peak"), F.max(green).alias("season_end"))
    return found.withColumn("days", F.datediff("season_end", "season_start") + 1)
