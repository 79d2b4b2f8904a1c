"""Yield models over the stored annual summary, and the report tables built on them.

Every model is a preset of row rules and features over the same OLS
operator; the target is always Yield.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from .. import config
from ..functions import distributions as dist
from ..functions.columns import year_loc_label
from ..operators.least_squares import smallest_solution
from ..operators.filters import complete_cases, filter_positive_ndvi
from ..operators.regression import COEF_COLUMNS, FIT_COLUMNS, correlation_matrix, ols_fit, simple_trend, standardize
from ..session import path_join, ship_package, store_root
from ..sources.tables import read_table
from ..sources.yields import parse_yield_replies
from ..sources.versions import write_table
from .annual import store_annual_summary, stored_annual_features


@dataclass(frozen=True)
class ModelSpec:
    """Row rule and features of one yield model."""

    name: str
    required: tuple
    features: tuple
    min_rows: int = 1
    positive_ndvi: bool = False
    standardized: bool = False


JULY3 = ("July_NDVI", "July_RVI", "July_GDD")
MODELS = {
    "july_standardized": ModelSpec("july_standardized", ("Yield", *JULY3), JULY3,
                                   min_rows=config.MIN_ROWS_REPORT, standardized=True),
    "peak_model": ModelSpec("peak_model", ("Yield", "Max_NDVI", "Max_RVI", "Max_Temp"),
                            ("Max_NDVI", "Max_RVI", "Max_Temp"), min_rows=config.MIN_ROWS_PEAK),
    "july_temp_model": ModelSpec("july_temp_model", ("Yield", "July_NDVI", "July_RVI", "July_Temp"),
                                 ("July_NDVI", "July_RVI", "July_Temp")),
    "synergy_model": ModelSpec("synergy_model", ("Yield", *JULY3),
                               ("July_NDVI", "July_RVI", "NDVI_x_RVI", "July_GDD"), positive_ndvi=True),
    "interaction_model": ModelSpec("interaction_model", ("Yield", *JULY3),
                                   ("July_NDVI", "July_RVI", "NDVI_x_RVI", "July_GDD")),
    "water_heat_model": ModelSpec("water_heat_model", ("Yield", "July_NDVI", "July_RVI", "July_Precip", "July_GDD"),
                                  ("July_NDVI", "July_RVI", "July_Precip", "July_GDD"), positive_ndvi=True),
}


def usable_rule(spec):
    """Row predicate of a model: required columns present, and positive July NDVI where asked."""
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    if spec.positive_ndvi:
        cond = cond & (F.col("July_NDVI") > 0)
    return cond


def model_rows(annual, spec, by=()):
    """The rows a model uses, with its feature columns (z-scores for the standardized model)."""
    rows = complete_cases(annual, spec.required)
    if spec.positive_ndvi:
        rows = filter_positive_ndvi(rows)
    if "NDVI_x_RVI" in spec.features:
        rows = rows.withColumn("NDVI_x_RVI", F.col("July_NDVI") * F.col("July_RVI"))
    if spec.standardized:
        rows = standardize(rows, list(spec.features), by, prefix="z_")
        rows = rows.withColumns({c: F.col("z_" + c) for c in spec.features})
    return rows


def fit_model(annual, spec, by=()):
    return ols_fit(model_rows(annual, spec, by), "Yield", spec.features, by=by, min_rows=spec.min_rows)


def _annual(spark, root, store=None):
    return stored_annual_features(spark, root, store)


def model_coefficients(spark, root, model, store=None):
    """Coefficient table of one model: const, then each feature."""
    annual = _annual(spark, root, store)
    return fit_model(annual, MODELS[model]).coefficients().select(*COEF_COLUMNS)


def model_fit(spark, root, model, store=None):
    """Fit statistics and residual diagnostics of one model."""
    annual = _annual(spark, root, store)
    return fit_model(annual, MODELS[model]).fit_stats().select(*FIT_COLUMNS)


def july_standardized_coefficients(spark, root):
    """Yield on z-scores of July NDVI, July RVI and July GDD: coefficient table."""
    return model_coefficients(spark, root, "july_standardized")


def july_standardized_fit(spark, root):
    """Yield on z-scores of July NDVI, July RVI and July GDD: fit statistics."""
    return model_fit(spark, root, "july_standardized")


def peak_model_coefficients(spark, root):
    """Yield on yearly peak NDVI, RVI and temperature: coefficient table."""
    return model_coefficients(spark, root, "peak_model")


def peak_model_fit(spark, root):
    """Yield on yearly peak NDVI, RVI and temperature: fit statistics."""
    return model_fit(spark, root, "peak_model")


def july_temp_model_coefficients(spark, root):
    """Yield on July NDVI, July RVI and mean July temperature: coefficient table."""
    return model_coefficients(spark, root, "july_temp_model")


def july_temp_model_fit(spark, root):
    """Yield on July NDVI, July RVI and mean July temperature: fit statistics."""
    return model_fit(spark, root, "july_temp_model")


def synergy_model_coefficients(spark, root):
    """Yield on July NDVI, RVI, their product and GDD, positive July NDVI only: coefficients."""
    return model_coefficients(spark, root, "synergy_model")


def synergy_model_fit(spark, root):
    """Yield on July NDVI, RVI, their product and GDD, positive July NDVI only: fit statistics."""
    return model_fit(spark, root, "synergy_model")


def interaction_model_coefficients(spark, root):
    """Yield on July NDVI, RVI, their product and GDD, all complete years: coefficients."""
    return model_coefficients(spark, root, "interaction_model")


def interaction_model_fit(spark, root):
    """Yield on July NDVI, RVI, their product and GDD, all complete years: fit statistics."""
    return model_fit(spark, root, "interaction_model")


def water_heat_model_coefficients(spark, root):
    """Yield on July NDVI, RVI, rainfall and GDD, positive July NDVI only: coefficients."""
    return model_coefficients(spark, root, "water_heat_model")


def water_heat_model_fit(spark, root):
    """Yield on July NDVI, RVI, rainfall and GDD, positive July NDVI only: fit statistics."""
    return model_fit(spark, root, "water_heat_model")


def standardized_july_features(spark, root):
    """Z-scores of the July features over the rows the standardized model uses."""
    rows = model_rows(_annual(spark, root), MODELS["july_standardized"])
    return rows.select("site_id", "Year", "Yield", *[F.col("z_" + c).alias("z_" + c) for c in JULY3])


def impacts_from(coefs):
    feats = coefs.where(F.col("term") != "const")
    label = F.create_map(*[x for k, v in config.FEATURE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return feats.select(
        F.col("term").alias("feature"), label[F.col("term")].alias("label"), F.col("coef").alias("impact"),
        F.when(F.col("coef").isNotNull(), F.col("coef") > 0).alias("positive"))


def july_standardized_impacts(spark, root):
    """How strongly each standardized July feature moves yield, labelled and classed by sign."""
    return impacts_from(model_coefficients(spark, root, "july_standardized"))


def predictions_from(fit):
    sc = fit.scored()
    return sc.select(
        "site_id", "Year", "Location", "Yield", "predicted",
        (F.col("predicted") - F.col("Yield")).alias("error"),
        year_loc_label(F.col("Year"), F.col("Location")).alias("label"))


def july_standardized_predictions(spark, root):
    """In-sample fitted yield, error (predicted - actual) and chart label per used site-year."""
    return predictions_from(fit_model(_annual(spark, root), MODELS["july_standardized"]))


def error_by_label(pred):
    """Mean error per label with its 95% t interval; sites sharing a label are pooled."""
    g = pred.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.avg("error").alias("mean_error"),
                                  F.stddev_samp("error").alias("sd_error"))
    schema = StructType([StructField("label", StringType()), StructField("n", LongType()),
                         *[StructField(c, DoubleType()) for c in ("mean_error", "sd_error", "ci_low", "ci_high")]])

    ship_package(pred.sparkSession)

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                n = int(r["n"])
                sd = r["sd_error"] if n >= 2 and pd.notna(r["sd_error"]) else None
                lo = hi = None
                if sd is not None:
                    half = dist.t_quantile(0.975, n - 1) * sd / n ** 0.5
                    lo, hi = r["mean_error"] - half, r["mean_error"] + half
                rows.append([r["label"], n, r["mean_error"], sd, lo, hi])
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return g.mapInPandas(run, schema)


def prediction_error_by_label(spark, root):
    """Mean prediction error per chart label with a 95% interval."""
    return error_by_label(july_standardized_predictions(spark, root))


def interaction_actual_vs_predicted(spark, root):
    """Actual and fitted yield of the interaction model, with the shared bounds of the ideal line."""
    sc = fit_model(_annual(spark, root), MODELS["interaction_model"]).scored()
    pairs = sc.select("site_id", "Year", "Yield", "predicted")
    bounds = pairs.agg(F.min(F.least("Yield", "predicted")).alias("line_min"),
                       F.max(F.greatest("Yield", "predicted")).alias("line_max")).withColumn("_k", F.lit(0))
    return pairs.withColumn("_k", F.lit(0)).join(F.broadcast(bounds), "_k").drop("_k")


def predicted_vs_actual_trend(spark, root):
    """Trend line of predicted on actual yield for the standardized July model."""
    return simple_trend(july_standardized_predictions(spark, root),
                        "Yield", "predicted")


def resolve_columns(df, candidates):
    """Pick, for each logical column, the first existing name; ``None`` candidates mark it optional.

    ``candidates`` maps a logical name to a tuple of physical names.  A
    missing required column raises ``ValueError``.
    """
    cols = []
    for logical, names in candidates.items():
        optional = None in names
        hit = next((n for n in names if n is not None and n in df.columns), None)
        if hit is None:
            if not optional:
                raise ValueError(f"no column for {logical}: tried {[n for n in names if n]}")
            cols.append(F.lit(None).cast("double").alias(logical))
        else:
            cols.append(F.col(hit).alias(logical))
    return cols


PEAK_NAMES = {
    "Yield": ("Yield", "USDA_Yield_bu_acre"),
    "Max_NDVI": ("Max_NDVI",),
    "Max_Temp": ("Max_Temp", "Max_Temp_C"),
    "Max_RVI": ("Max_RVI", None),
}


def normalize_legacy_summary(spark, root, store=None):
    """The legacy yearly report read under its old column names, returned under the current ones."""
    from .annual import build_annual_peaks_report
    legacy = build_annual_peaks_report(spark, root, store)
    return legacy.select("site_id", "Year", *resolve_columns(legacy, PEAK_NAMES))


def _peak_rows(spark, root):
    annual = _annual(spark, root)
    rows = annual.select("site_id", "Year", *resolve_columns(annual, PEAK_NAMES))
    return rows.where(F.col("Yield").isNotNull())


def peak_correlations(spark, root):
    """Correlation matrix of yield, peak NDVI and peak temperature."""
    return correlation_matrix(_peak_rows(spark, root), ["Yield", "Max_NDVI", "Max_Temp"])


def fusion_correlations(spark, root):
    """Correlation matrix of yield, peak NDVI, peak temperature, peak RVI and the fusion index."""
    rows = _peak_rows(spark, root).withColumn("Fusion_Index", F.col("Max_NDVI") * F.col("Max_RVI"))
    return correlation_matrix(rows, ["Yield", "Max_NDVI", "Max_Temp", "Max_RVI", "Fusion_Index"])


def trend_lines(rows, xs, y="Yield"):
    out = None
    for x in xs:
        t = simple_trend(rows, x, y).select(F.lit(x).alias("x"), "*")
        out = t if out is None else out.unionByName(t)
    return out


def peak_trend_lines(spark, root):
    """Trend lines of yield on peak NDVI and on peak temperature."""
    return trend_lines(_peak_rows(spark, root), ["Max_NDVI", "Max_Temp"])


def fusion_trend_lines(spark, root):
    """Trend lines of yield on peak RVI and on the fusion index."""
    rows = _peak_rows(spark, root).withColumn("Fusion_Index", F.col("Max_NDVI") * F.col("Max_RVI"))
    return trend_lines(rows, ["Max_RVI", "Fusion_Index"])


def july_standardized_normality(spark, root):
    """Omnibus and Jarque-Bera normality tests of the standardized July model's residuals."""
    return fit_model(_annual(spark, root), MODELS["july_standardized"]).normality().select(
        "n", "skew", "kurtosis", "omnibus", "omnibus_p", "jarque_bera", "jb_p")


def yield_models_by_state(spark, root):
    """The standardized July model fitted separately for each state, in one job."""
    annual = _annual(spark, root).where(F.col("state").isNotNull())
    fit = fit_model(annual, MODELS["july_standardized"], by=("state",))
    return fit.coefficients().select("state", "term", "n", "coef", "std_err", "t_value", "p_value")


def model_row_counts(spark, root):
    """Per model: rows of the annual summary, rows meeting its rule, and whether it was fitted."""
    annual = _annual(spark, root)
    counts = annual.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(usable_rule(s)).alias(name) for name, s in MODELS.items()])
    per = counts.select("rows", F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(name).cast("long").alias("usable")) for name in MODELS
    ])).alias("e")).select(F.col("e.model").alias("model"), F.col("rows").cast("long").alias("rows"),
                           F.col("e.usable").alias("usable"))
    fitted = None
    for name, spec in MODELS.items():
        f = fit_model(annual, spec).solution.select(F.lit(name).alias("model"), (~F.col("singular")).alias("fitted"))
        fitted = f if fitted is None else fitted.unionByName(f)
    out = per.join(fitted, "model", "left")
    return out.select("model", "rows", "usable", F.coalesce("fitted", F.lit(False)).alias("fitted"))


def build_yield_report(spark, root, store=None):
    """Report job: fit the standardized July model on the stored annual summary and store its tables.

    With fewer than 5 complete rows nothing is written and no rows are
    returned.  Otherwise the coefficient, fit, impact and error-by-label
    tables are stored and the per-row predictions are returned.
    """
    store = store or store_root(spark, root)
    annual = store_annual_summary(spark, root, store)
    spec = MODELS["july_standardized"]
    usable = annual.where(usable_rule(spec)).count()
    if usable < spec.min_rows:
        return predictions_from(fit_model(annual.where(F.lit(False)), spec))
    fit = fit_model(annual, spec)
    coefs = fit.coefficients().select(*COEF_COLUMNS)
    coefs = spark.read.parquet(write_table(coefs, path_join(store, "july_standardized_coefficients")))
    write_table(fit.fit_stats().select(*FIT_COLUMNS), path_join(store, "july_standardized_fit"))
    write_table(impacts_from(coefs), path_join(store, "july_standardized_impacts"))
    pred = spark.read.parquet(write_table(predictions_from(fit), path_join(store, "july_standardized_predictions")))
    write_table(error_by_label(pred), path_join(store, "prediction_error_by_label"))
    return pred


def _poisson_one(u):
    """Inverse CDF of a Poisson(1) draw from a uniform column ``u``, to the last step a double can tell."""
    bounds, term = [math.exp(-1.0)], math.exp(-1.0)
    while bounds[-1] + term / len(bounds) > bounds[-1]:
        term /= len(bounds)
        bounds.append(bounds[-1] + term)
    expr = F.lit(len(bounds))
    for k, bound in reversed(list(enumerate(bounds))):
        expr = F.when(u < F.lit(bound), F.lit(k)).otherwise(expr)
    return expr


def bootstrap_error_by_label(pred, replicates=config.BOOTSTRAP_REPLICATES, seed=config.BOOTSTRAP_SEED,
                             level=0.95):
    """Resampled interval of the mean prediction error per label (Poisson bootstrap).

    Each row gets an independent Poisson(1) weight per replicate, drawn from
    a hash of (site, year, replicate, seed), so replicates are repeatable and
    computed with ordinary partial aggregation; no group is gathered.
    """
    reps = pred.select("label", "site_id", "Year", "error",
                       F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b"))
    h = F.xxhash64("site_id", "Year", "b", F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    w = _poisson_one(u).cast("double")
    per = reps.withColumn("w", w).groupBy("label", "b").agg(
        F.sum(F.col("w") * F.col("error")).alias("_swe"), F.sum("w").alias("_sw"))
    per = per.withColumn("m", F.when(F.col("_sw") > 0, F.col("_swe") / F.col("_sw")))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    boot = per.where(F.col("m").isNotNull()).groupBy("label").agg(
        F.percentile("m", F.array(F.lit(lo), F.lit(hi))).alias("q"), F.count(F.lit(1)).alias("replicates"))
    base = pred.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.avg("error").alias("mean_error"))
    return base.join(boot, "label", "left").select(
        "label", "n", "mean_error", F.col("q")[0].alias("boot_low"), F.col("q")[1].alias("boot_high"),
        F.coalesce("replicates", F.lit(0)).cast("long").alias("replicates"))


def bootstrap_error_interval(spark, root):
    """Error bars of the mean prediction error per chart label, drawn by resampling."""
    return bootstrap_error_by_label(july_standardized_predictions(spark, root))


def yield_anomalies(annual, trends):
    """Site-year yield minus its county's linear trend at that year, beside the July features.

    Rows without a yield, or whose county has no trend (fewer than two
    years), are left out.
    """
    t = trends.where(F.col("slope").isNotNull()).select("state", "county", "slope", "intercept")
    rows = annual.where(F.col("Yield").isNotNull()).join(t, ["state", "county"])
    expected = F.col("intercept") + F.col("slope") * F.col("Year")
    return rows.select(
        "site_id", "Year", "Yield", expected.alias("trend_yield"), (F.col("Yield") - expected).alias("anomaly"),
        "July_NDVI", "July_RVI", "July_GDD")


def yield_anomaly_by_site_year(spark, root):
    """Detrended yield per site and year: the yield minus its county's trend, with the July features."""
    from .inputs import county_yield_trends
    trends = county_yield_trends(parse_yield_replies(read_table(spark, root, "yield_replies")))
    return yield_anomalies(_annual(spark, root), trends)


def anomaly_model_coefficients(spark, root):
    """The standardized July model fitted on detrended yield (yield minus its county trend).

    Rows are those of ``yield_anomaly_by_site_year`` with the three July
    features present; the row gate and z-scores follow the standardized July
    model.
    """
    from .inputs import county_yield_trends
    trends = county_yield_trends(parse_yield_replies(read_table(spark, root, "yield_replies")))
    rows = complete_cases(yield_anomalies(_annual(spark, root), trends), JULY3)
    rows = standardize(rows, list(JULY3), prefix="z_").withColumns({c: F.col("z_" + c) for c in JULY3})
    fit = ols_fit(rows, "anomaly", JULY3, min_rows=config.MIN_ROWS_REPORT)
    return fit.coefficients().select(*COEF_COLUMNS)


def state_effects(annual, spec=MODELS["july_standardized"]):
    """A standardized model with a level for every state, as the smallest least-squares solution.

    A feature that is constant over the rows is 0 throughout.  Of the rows only the names of their
    states reach the driver.  With fewer rows than the model needs there is no result.
    """
    used = complete_cases(annual, spec.required).where(F.col("state").isNotNull())
    ranges = used.agg(F.count(F.lit(1)).alias("n"), F.collect_set("state").alias("states"),
                      *(F.array(F.min(c), F.max(c)).alias(c) for c in spec.features)).first()
    constant = [c for c in spec.features if ranges["n"] and ranges[c][0] == ranges[c][1]]
    states = sorted(ranges["states"])
    rows = model_rows(used.where(F.lit(ranges["n"] >= spec.min_rows)), spec).select(
        "Yield", "state", *((F.lit(0.0) if c in constant else F.col(c)).alias(c) for c in spec.features))

    def encode(batch):
        place = {name: i for i, name in enumerate(states)}
        levels = np.eye(len(states))[[place[x] for x in batch.column("state").to_pylist()]]
        numbers = [batch.column(c).to_numpy() for c in (*spec.features, "Yield")]
        return np.column_stack([np.ones(batch.num_rows), *numbers[:-1], levels, numbers[-1]])

    return smallest_solution(rows, encode, ["const", *spec.features, *(f"state:{x}" for x in states)])


def yield_model_with_state_effects(spark, root, store=None):
    """Yield on z-scores of July NDVI, July RVI and July GDD, with a level for every state."""
    return state_effects(_annual(spark, root, store))


def resampled_trends(rows, replicates=config.TREND_REPLICATES, points=config.TREND_POINTS, seed=config.BOOTSTRAP_SEED, level=0.95):
    """Trend lines with resampled bands at evenly spaced points, for ``rows`` (trend, id, x, y) without nulls.

    Each row has an independent Poisson(1) weight in every replicate, drawn from a hash of its
    ``id``; a replicate's line comes from its weighted sums.  Trends with fewer than 3 rows or a
    constant x have no result.
    """
    k, n = F.count(F.lit(1)), F.sum("w")
    ends = rows.groupBy("trend").agg(
        k.alias("n"), F.min("x").alias("first"), F.max("x").alias("last"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
        (F.covar_pop("x", "y") / F.nullif(F.var_pop("x"), F.lit(0.0))).alias("slope")).where("n >= 3 and first < last")
    hashed = F.pmod(F.xxhash64("trend", "id", "replicate", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    own = ends.select("trend", "mean_x", "mean_y")
    drawn = (rows.join(own, "trend").withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
             .select("trend", "replicate", _poisson_one(hashed).alias("w"), (F.col("x") - F.col("mean_x")).alias("x"),
                     (F.col("y") - F.col("mean_y")).alias("y")).where("w > 0"))
    sums = drawn.groupBy("trend", "replicate").agg(
        n.alias("n"), F.min("x").alias("low_x"), F.max("x").alias("high_x"),
        *(F.sum(F.col("w") * v).alias(name) for name, v in {
            "sx": F.col("x"), "sy": F.col("y"), "sxx": F.col("x") * F.col("x"), "sxy": F.col("x") * F.col("y")}.items()))
    slope = (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")) / (F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n"))
    lines = sums.where("low_x < high_x").select("trend", slope.alias("b"), ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("a"))
    share = F.col("point") / (points - 1)
    grid = ends.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn(
        "x", F.col("first") * (1 - share) + F.col("last") * share)
    value = F.col("mean_y") + F.col("a") + F.col("b") * (F.col("x") - F.col("mean_x"))
    band = F.percentile(value, F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))
    bands = grid.join(lines, "trend").groupBy("trend", "point").agg(band.alias("band"))
    return grid.join(bands, ["trend", "point"]).select(
        "trend", "point", "x", "n", (F.col("mean_y") + F.col("slope") * (F.col("x") - F.col("mean_x"))).alias("fit"),
        F.col("band")[0].alias("low"), F.col("band")[1].alias("high"))


def trend_line_bands(spark, root, store=None):
    """Points of the yield charts' trend lines with their resampled 95% bands."""
    annual = _annual(spark, root, store)
    key = F.struct("site_id", "Year").alias("id")
    xs = {c: F.col(c) for c in ("Max_NDVI", "Max_Temp", "Max_RVI")} | {"Fusion_Index": F.col("Max_NDVI") * F.col("Max_RVI")}
    rows = annual.select(key, F.col("Yield").alias("y"), F.explode(F.array(*(
        F.struct(F.lit(name).alias("trend"), x.alias("x")) for name, x in xs.items()))).alias("e")).select("e.*", "id", "y")
    predicted = predictions_from(fit_model(annual, MODELS["july_standardized"])).select(
        F.lit("predicted").alias("trend"), F.col("Yield").alias("x"), key, F.col("predicted").alias("y"))
    return resampled_trends(rows.unionByName(predicted).where("x is not null and y is not null"))
