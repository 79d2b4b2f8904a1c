"""Yearly site features joined to county corn yields, and the reports built on them."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions.columns import display_text, gdd, location_key
from ..operators import features, zonal
from ..operators.polygons import county_index, county_lookup, in_counties
from ..schemas import ANNUAL_SUMMARY_COLUMNS
from ..session import path_join, store_root
from ..sources.sinks import write_csv, write_json_records
from ..sources.tables import input_fingerprint, read_sites, read_table
from ..sources.versions import publish_current, published, version_key, write_table
from .. import config
from ..sources.yields import latest_replies, parse_reply, parse_yield_replies
from . import daily as daily_plan
from . import quality


ANNUAL_INPUTS = (*daily_plan.DAILY_INPUTS, "county_shapes", "yield_replies")


def site_info(spark, root):
    """Per site: Location label and the county and state found by point in polygon."""
    sites = read_sites(spark, root)
    counties = county_lookup(sites, read_table(spark, root, "county_shapes"))
    labelled = sites.select("site_id", location_key(F.col("lon"), F.col("lat")).alias("Location"))
    return labelled.join(counties, "site_id", "left")


def annual_from_daily(spark, root, daily, yields=None):
    """Annual summary rows from a daily series: features, Location and the county yield.

    Yields match on the site's state and county and the year; an unknown
    county, or no reply with a yield, leaves Yield null.
    """
    feats = features.annual_features(daily)
    info = site_info(spark, root)
    if yields is None:
        yields = parse_yield_replies(read_table(spark, root, "yield_replies"))
    yields = yields.withColumnRenamed("year", "Year")
    out = feats.join(info, "site_id", "left").join(yields, ["state", "county", "Year"], "left")
    return out.select(*ANNUAL_SUMMARY_COLUMNS, "county", "state", "July_Temp", "Season_GDD")


def annual_summary(spark, root):
    """Annual summary computed straight from the pixel tables (no storage)."""
    return annual_from_daily(spark, root, daily_plan.daily_series(spark, root)).select(
        *ANNUAL_SUMMARY_COLUMNS)


def stored_annual_features(spark, root, store=None, scene_means=None, **params):
    """Annual rows with county, state, July_Temp and Season_GDD, built once per input and parameters.

    Model, report and export jobs read this small table, so the pixels are only read again
    when an input file or a parameter has changed.  The sites that fail the source gate
    are stored with it as ``gate_failures``.  ``scene_means()`` gives the scene means for these
    parameters if they are kept elsewhere than in ``store``.
    """
    store = store or store_root(spark, root)

    def build():
        scenes = scene_means() if scene_means else daily_plan.stored_scene_means(spark, root, store, **params)
        coverage = quality.coverage_from_scenes(spark, root, scenes)
        write_table(coverage.where(~F.col("passes_gate")), path_join(store, "gate_failures"))
        return annual_from_daily(spark, root, daily_plan.daily_from_scenes(scenes, daily_plan.site_tasks(spark, root)))

    key = version_key(input_fingerprint(spark, root, ANNUAL_INPUTS), **params)
    return published(spark, store, "annual_features", key, build)


def store_annual_summary(spark, root, store=None, scene_means=None, **params):
    """One row per site and year, stored as table ``annual_summary``."""
    store = store or store_root(spark, root)
    key = version_key(input_fingerprint(spark, root, ANNUAL_INPUTS), **params)
    return publish_current(spark, store, "annual_summary", key, lambda: stored_annual_features(
        spark, root, store, scene_means, **params).select(*ANNUAL_SUMMARY_COLUMNS))


# Jobs -----------------------------------------------------------------------------------------

def build_annual_summary(spark, root, store=None, **params):
    """Flagship: one feature row per site and year with the county corn yield, stored as table and CSV.

    ``params`` are those of a study: ``start`` and ``end`` of the span, ``half_width`` of the
    site boxes in degrees and ``cloud_max`` in percent.
    """
    store = store or store_root(spark, root)
    summary = store_annual_summary(spark, root, store, **params)
    write_csv(summary, path_join(store, "annual_summary.csv"), order=("site_id", "Year"))
    return summary


def july_features(spark, root):
    """July features per site and year, with the mean July temperature."""
    daily = daily_plan.daily_series(spark, root)
    return features.annual_features(daily).select(
        "site_id", "Year", "July_NDVI", "July_RVI", "July_Precip", "July_GDD", "July_Temp")


def season_gdd(spark, root):
    """Growing degree days from May to September per site and year."""
    daily = daily_plan.daily_series(spark, root)
    return features.annual_features(daily).select("site_id", "Year", "Season_GDD")


def stored_monthly_data(spark, root, store=None, **params):
    """The stored monthly rollup of the daily series, built once per input and parameters."""
    store = store or store_root(spark, root)
    key = version_key(input_fingerprint(spark, root, daily_plan.DAILY_INPUTS), **params)
    return publish_current(spark, store, "monthly_data", key, lambda: features.monthly_rollup(
        daily_plan.daily_from_scenes(daily_plan.stored_scene_means(spark, root, store, **params), daily_plan.site_tasks(spark, root))))


def build_monthly_report(spark, root, store=None, **params):
    """Monthly rollup of the daily series, stored as table ``monthly_data`` and as CSV."""
    store = store or store_root(spark, root)
    report = stored_monthly_data(spark, root, store, **params)
    write_csv(report, path_join(store, "monthly_report.csv"), order=("site_id", "date"))
    return report


def monthly_departures(report):
    """Each monthly value beside the mean and deviation of its calendar month at the site.

    A window holds one row for each year of the span.  A deviation below 1e-9 counts as 0
    and gives no z-score.
    """
    metrics = ("NDVI", "RVI", "VH", "Temp_C", "Precip_mm")
    rows = report.select("site_id", "date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m")).select(
        "site_id", "date", "m.*").where(F.col("value").isNotNull())
    w = Window.partitionBy("site_id", F.month("date"), "metric")
    sd = F.stddev_samp("value").over(w)
    known = rows.select("*", F.count(F.lit(1)).over(w).alias("years"), F.avg("value").over(w).alias("normal"),
                        F.when(sd < 1e-9, 0.0).otherwise(sd).alias("sd"))
    return known.withColumn("z", F.when(F.col("sd") > 0, (F.col("value") - F.col("normal")) / F.col("sd")))


def monthly_anomalies(spark, root, store=None):
    """How far each month at a site departs from the site's normal for the calendar month."""
    return monthly_departures(stored_monthly_data(spark, root, store))


def build_annual_peaks_report(spark, root, store=None):
    """Legacy yearly report: yield, peaks and the dates of peak NDVI and temperature, stored as CSV."""
    store = store or store_root(spark, root)
    scenes = daily_plan.stored_scene_means(spark, root, store)
    daily = daily_plan.daily_from_scenes(scenes, daily_plan.site_tasks(spark, root))
    peaks = features.annual_peaks(daily)
    yields = annual_from_daily(spark, root, daily).select("site_id", "Year", "Yield")
    out = peaks.join(yields, ["site_id", "Year"], "left").select(
        "site_id", "Year", F.col("Yield").alias("USDA_Yield_bu_acre"), "Max_NDVI", "Max_NDVI_Date",
        "Max_RVI", "Max_Temp_C", "Max_Temp_Date")
    report = spark.read.parquet(write_table(out, path_join(store, "annual_summary_report")))
    write_csv(report, path_join(store, "annual_summary_report.csv"), order=("site_id", "Year"))
    return report


def export_annual_json(spark, root, store=None):
    """Serve the stored annual summary as JSON records with explicit nulls."""
    store = store or store_root(spark, root)
    stored = store_annual_summary(spark, root, store)
    path = write_json_records(stored, path_join(store, "annual_summary.json"))
    return spark.read.schema(stored.schema).json(path)


def export_monthly_json(spark, root, store=None):
    """Serve the stored monthly report as JSON records with explicit nulls."""
    store = store or store_root(spark, root)
    stored = stored_monthly_data(spark, root, store)
    path = write_json_records(stored, path_join(store, "monthly_data.json"))
    return spark.read.schema(stored.schema).json(path)


def display_annual_table(spark, root, store=None):
    """Display text of the annual table: peak NDVI to 3 places, peak temperature to 1, a marker if missing."""
    stored = store_annual_summary(spark, root, store)
    return stored.select(
        "site_id", "Location", "Year",
        display_text(F.col("Max_NDVI"), 3).alias("Max_NDVI_text"),
        display_text(F.col("Max_Temp"), 1).alias("Max_Temp_text"),
    )


def dashboard_series(spark, root):
    """Long-form daily series for dashboards: one row per site, county, date and metric."""
    daily = daily_plan.daily_series(spark, root)
    info = site_info(spark, root).select("site_id", "county")
    metrics = ("NDVI", "RVI", "VH", "Temp_C", "Precip_mm")
    long = daily.select("site_id", "date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m"))
    out = long.join(info, "site_id", "left").select(
        "site_id", F.coalesce("county", F.lit("UNKNOWN")).alias("county"), "date",
        F.col("m.metric").alias("metric"), F.col("m.value").alias("value"))
    return out


def yield_coverage_report(spark, root, store=None):
    """For each site-year of the annual summary: was a yield attached, and if not, why."""
    full = stored_annual_features(spark, root, store)
    replies = parse_reply(latest_replies(read_table(spark, root, "yield_replies"))).select(
        "state", "county", F.col("year").alias("Year"), F.lit(True).alias("_reply"))
    j = full.join(replies, ["state", "county", "Year"], "left")
    lo, hi = config.YIELD_YEARS
    status = (
        F.when(F.col("Yield").isNotNull(), "ok")
        .when(F.col("county") == config.UNKNOWN_COUNTY, "no_county")
        .when(~F.col("Year").between(lo, hi), "year_not_requested")
        .when(F.col("_reply").isNull(), "no_reply")
        .otherwise("unusable_reply")
    )
    return j.select("site_id", "Year", "county", "state", status.alias("status"))


def season_running_totals(daily, season=config.SEASON_MONTHS, base=config.GDD_BASE, cap=config.GDD_CAP):
    """Running season totals per site and year: degree days and rainfall accumulated day by day.

    Only days from the first to the last season month count.  The window is
    partitioned by site and year, so each partition holds at most one
    season's days.
    """
    rows = daily.where(F.month("date").between(season[0], season[1])).withColumn("Year", F.year("date"))
    w = Window.partitionBy("site_id", "Year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    g = F.coalesce(gdd(F.col("Temp_C"), base, cap), F.lit(0.0))
    return rows.select(
        "site_id", "Year", "date",
        F.sum(g).over(w).alias("Season_GDD_to_date"),
        F.sum(F.coalesce(F.col("Precip_mm"), F.lit(0.0))).over(w).alias("Season_Precip_to_date"),
    )


def season_feature_series(spark, root):
    """Cumulative season degree days and rainfall per site and date, as dashboards plot them."""
    return season_running_totals(daily_plan.daily_series(spark, root))


def growing_season_dates(spark, root, store=None):
    """Start, peak and end of each site's growing season by its greenness."""
    daily = daily_plan.build_daily_series(spark, root, store)
    return features.season_dates(daily.repartition(daily_plan.site_tasks(spark, root), "site_id"))


def county_scene_means(spark, root, **params):
    """Scene means of all pixels in each county, in the layout of those of sites (``site_id`` holds the county)."""
    pixels = zonal.pixel_observations(spark, root, **params).select(*zonal.OBS_COLUMNS)
    inside = in_counties(pixels, county_index(read_table(spark, root, "county_shapes")))
    return zonal.scene_means_wide(zonal.distinct_pixels(
        inside.select(F.col("county_id").alias("site_id"), *zonal.OBS_COLUMNS), zonal.pixel_tasks(spark, root)))


def build_county_summary(spark, root, store=None, **params):
    """One feature row per county and year from every pixel in the county, stored as table ``county_summary``.

    Counties without optical or radar scenes have no rows; they are listed in ``county_gate_failures``.
    """
    store = store or store_root(spark, root)
    inputs = ("county_shapes", "optical_pixels", "radar_pixels", "weather_pixels")

    def build():
        scenes = published(spark, store, "county_scene_means", version_key(input_fingerprint(spark, root, inputs), **params),
                           lambda: county_scene_means(spark, root, **params))
        counties = read_table(spark, root, "county_shapes").select("county_id", F.upper("county").alias("county"), "state")
        seen = scenes.groupBy(F.col("site_id").alias("county_id")).agg(*(
            F.count_if(F.col("sensor") == s).alias(f"{s}_scenes") for s in ("optical", "radar")))
        lacking = counties.join(seen, "county_id", "left").fillna(0, ["optical_scenes", "radar_scenes"])
        write_table(lacking.where("optical_scenes = 0 or radar_scenes = 0"), path_join(store, "county_gate_failures"))
        rows = features.annual_features(daily_plan.daily_from_scenes(scenes)).withColumnRenamed("site_id", "county_id")
        yields = parse_yield_replies(read_table(spark, root, "yield_replies")).withColumnRenamed("year", "Year")
        return rows.join(counties, "county_id").join(yields, ["state", "county", "Year"], "left").select(
            "county_id", "county", "state", *ANNUAL_SUMMARY_COLUMNS[2:])

    key = version_key(input_fingerprint(spark, root, (*inputs, "yield_replies")), **params)
    return publish_current(spark, store, "county_summary", key, build)
