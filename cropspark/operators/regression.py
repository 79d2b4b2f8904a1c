"""Ordinary least squares as Spark aggregates.

A fit is three passes, each a distributed aggregate with partial
aggregation, so no group is ever gathered into one task:

1. moments: count, means and population co-moments per group;
2. solve: a k x k system per group from its moment row, in a pandas task
   (centred moments keep nearly collinear features well conditioned);
3. residuals: coefficients joined back by group key, then SSE, skewness,
   kurtosis and the Durbin-Watson numerator over the (site, year) order.

The summary statistics follow the usual formulas: s2 = SSE/(n-p),
se = sqrt(s2 diag((X'X)^-1)), R2 = 1 - SSE/SST, adjusted R2, F and its
p-value, Gaussian log-likelihood, AIC and BIC, Jarque-Bera and the
condition number sqrt(max/min eigenvalue) of X'X with the intercept.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..functions import distributions as dist
from ..session import ship_package
from .ordered import successive_sq_diff

_G = "_grp"
SINGULAR_TOL = 1e-10

COEF_COLUMNS = ("term", "coef", "std_err", "t_value", "p_value", "ci_low", "ci_high")
FIT_COLUMNS = ("n", "df_resid", "r2", "adj_r2", "f_stat", "f_p_value", "log_lik", "aic", "bic",
               "durbin_watson", "skew", "kurtosis", "jarque_bera", "cond_no")


def _keyed(df, by):
    """Group keys, or one constant key so a global fit is still an equi-join."""
    if by:
        return df, list(by)
    return df.withColumn(_G, F.lit(0)), [_G]


def _small_side(per_group, by):
    """Per-group rows to join back onto the data, never shuffled onto one key.

    A global fit has exactly one group row, a proven bound, so it is always
    broadcast; for per-group rows Spark chooses by their size in bytes.
    """
    return F.broadcast(per_group) if not by else per_group


def moments(df, y, xs, by=()):
    """One row per group: n, means, population covariances of the features and with y, var of y."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("m_y"), F.var_pop(y).alias("v_y")]
    for i, a in enumerate(xs):
        aggs.append(F.avg(a).alias(f"m_{i}"))
        aggs.append(F.covar_pop(a, y).alias(f"cy_{i}"))
        for j in range(i, len(xs)):
            aggs.append(F.covar_pop(a, xs[j]).alias(f"c_{i}_{j}"))
    return df.groupBy(*by).agg(*aggs)


def _solve_row(r, k):
    """Coefficients, diag((X'X)^-1), condition number, feature means and the slopes' part of (X'X)^-1.

    None when singular.
    """
    n = int(r["n"])
    vals = [r[f"m_{i}"] for i in range(k)] + [r[f"cy_{i}"] for i in range(k)]
    vals += [r[f"c_{i}_{j}"] for i in range(k) for j in range(i, k)]
    if n < k + 1 or any(v is None or (isinstance(v, float) and not math.isfinite(v)) for v in vals):
        return None
    mean = np.array([r[f"m_{i}"] for i in range(k)], dtype="float64")
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = r[f"c_{i}_{j}"]
    cy = np.array([r[f"cy_{i}"] for i in range(k)], dtype="float64")
    return solve_moments(n, mean, cov, cy, float(r["m_y"]))


def solve_moments(n, mean, cov, cy, mean_y):
    """As :func:`_solve_row`, from the means and population covariances of the features and with y."""
    k = len(mean)
    if n < k + 1:
        return None
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    if np.any(~(sd > 0)):
        return None
    corr = cov / np.outer(sd, sd)
    eig = np.linalg.eigvalsh(corr)
    if eig.min() <= SINGULAR_TOL * max(1.0, eig.max()):
        return None
    inv_corr = np.linalg.inv(corr)
    beta = (inv_corr @ (cy / sd)) / sd
    b0 = float(mean_y) - float(beta @ mean)
    inv_cov = inv_corr / np.outer(sd, sd)
    diag_slopes = np.diag(inv_cov) / n
    diag0 = 1.0 / n + float(mean @ inv_cov @ mean) / n
    xtx = np.empty((k + 1, k + 1))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * mean
    xtx[1:, 1:] = n * (cov + np.outer(mean, mean))
    ev = np.linalg.eigvalsh(xtx)
    cond = float(math.sqrt(ev.max() / ev.min())) if ev.min() > 0 else None
    return [b0, *beta.tolist()], [diag0, *diag_slopes.tolist()], cond, mean.tolist(), (inv_cov / n).ravel().tolist()


def solve(mom, k, group_fields):
    """Per group row of ``moments``: coefficients, the (X'X)^-1 diagonal and the condition number."""
    schema = StructType([*group_fields,
                         StructField("n", LongType()), StructField("sst", DoubleType()),
                         StructField("coef", ArrayType(DoubleType())),
                         StructField("inv_diag", ArrayType(DoubleType())),
                         StructField("cond_no", DoubleType()), StructField("center", ArrayType(DoubleType())),
                         StructField("inv_slopes", ArrayType(DoubleType())), StructField("t_975", DoubleType()),
                         StructField("singular", BooleanType())])
    names = [f.name for f in group_fields]
    ship_package(mom.sparkSession)

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                rec = {key: (None if isinstance(v, float) and math.isnan(v) else v) for key, v in rec.items()}
                res = _solve_row(rec, k)
                vy = rec["v_y"]
                sst = None if vy is None else float(vy) * int(rec["n"])
                base = [rec[c] for c in names] + [int(rec["n"]), sst]
                if res is None:
                    out.append(base + [None] * 6 + [True])
                else:
                    spare = int(rec["n"]) - k - 1
                    out.append(base + [*res, dist.t_quantile(0.975, spare) if spare > 0 else None, False])
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return mom.mapInPandas(run, schema)


@dataclass
class OlsFit:
    """A fitted model: per-group solution, scored rows and summary tables."""

    rows: object
    solution: object
    by: tuple
    xs: tuple
    y: str
    order: tuple

    def scored(self):
        """Input rows of fitted (non-singular) groups with ``predicted`` and residual ``resid``."""
        df, keys = _keyed(self.rows, self.by)
        sol = self.solution
        if not self.by:
            sol = sol.withColumn(_G, F.lit(0))
        sol = _small_side(sol.where(~F.col("singular")).select(*keys, F.col("coef").alias("_coef")), self.by)
        j = df.join(sol, keys)
        pred = F.col("_coef")[0]
        for i, x in enumerate(self.xs):
            pred = pred + F.col("_coef")[i + 1] * F.col(x)
        j = j.withColumn("predicted", pred).withColumn("resid", F.col(self.y) - F.col("predicted"))
        return j.drop("_coef", *([_G] if not self.by else []))

    def forecast(self, rows):
        """``rows`` of fitted groups with ``predicted`` and the 95% interval ``low`` to ``high`` of a new value.

        Without residual degrees of freedom the interval is null.
        """
        rows, keys = _keyed(rows, self.by)
        model = self._summary(durbin_watson=False)[0].where(~F.col("singular")).select(
            *keys, *[F.col(c).alias(f"_{c}") for c in ("n", "sse", "coef", "center", "inv_slopes", "t_975")])
        k = len(self.xs)
        off = [F.col(x) - F.col("_center")[i] for i, x in enumerate(self.xs)]
        predicted = sum((F.col("_coef")[i + 1] * F.col(x) for i, x in enumerate(self.xs)), F.col("_coef")[0])
        leverage = sum((off[i] * off[j] * F.col("_inv_slopes")[i * k + j] for i in range(k) for j in range(k)), 1 / F.col("_n"))
        variance = F.when(F.col("_t_975").isNotNull(), F.col("_sse") / (F.col("_n") - k - 1))
        half = F.col("_t_975") * F.sqrt(variance * (1 + leverage))
        return rows.join(_small_side(model, self.by), keys).select(
            *[c for c in rows.columns if c != _G], predicted.alias("predicted"),
            (predicted - half).alias("low"), (predicted + half).alias("high"))

    def residual_stats(self, durbin_watson=True):
        """Per group: SSE, population skewness and kurtosis of residuals, Durbin-Watson numerator.

        The Durbin-Watson numerator needs the (site, year) order and costs a
        range partitioning, so it is computed only when asked for.
        """
        sc = self.scored()
        sc, keys = _keyed(sc, self.by)
        stats = sc.groupBy(*keys).agg(
            F.sum(F.col("resid") * F.col("resid")).alias("sse"),
            F.skewness("resid").alias("skew"),
            (F.kurtosis("resid") + F.lit(3.0)).alias("kurtosis"),
        )
        if not durbin_watson:
            return stats.withColumn("dw_num", F.lit(None).cast("double"))
        dw = successive_sq_diff(sc, "resid", list(self.order), keys).select(*keys, F.col("ssd").alias("dw_num"))
        return stats.join(dw, keys, "left")

    def _summary(self, durbin_watson=True):
        sol, keys = _keyed(self.solution, self.by)
        res = self.residual_stats(durbin_watson)
        return sol.join(res, keys, "left"), keys

    def coefficients(self):
        """One row per group and term: coef, std_err, t_value, p_value, ci_low, ci_high."""
        summ, keys = self._summary(durbin_watson=False)
        terms = ["const", *self.xs]
        group_fields = [self.solution.schema[c] for c in self.by]
        schema = StructType([*group_fields, StructField("term", StringType()), StructField("n", LongType()),
                             *[StructField(c, DoubleType()) for c in COEF_COLUMNS[1:]]])
        by = list(self.by)

        def run(batches):
            for pdf in batches:
                out = []
                for rec in pdf.to_dict("records"):
                    rec = {a: (None if isinstance(v, float) and math.isnan(v) else v) for a, v in rec.items()}
                    n = int(rec["n"])
                    p = len(terms)
                    coef = rec["coef"]
                    singular = bool(rec["singular"]) or coef is None
                    sse = rec.get("sse")
                    df_r = n - p
                    s2 = sse / df_r if (not singular and df_r > 0 and sse is not None) else None
                    tq = dist.t_quantile(0.975, df_r) if s2 is not None else None
                    for i, term in enumerate(terms):
                        row = [rec[c] for c in by] + [term, n]
                        if singular:
                            out.append(row + [None] * 6)
                            continue
                        b = float(coef[i])
                        if s2 is None:
                            out.append(row + [b] + [None] * 5)
                            continue
                        se = math.sqrt(s2 * float(rec["inv_diag"][i]))
                        t = b / se if se > 0 else None
                        pv = dist.t_two_sided_p(t, df_r) if t is not None else None
                        out.append(row + [b, se, t, pv, b - tq * se, b + tq * se])
                yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

        cols = [*by, "n", "coef", "singular", "inv_diag", "sse"]
        return summ.select(*cols).mapInPandas(run, schema)

    def fit_stats(self):
        """One row per group with the fit statistics and residual diagnostics."""
        summ, keys = self._summary()
        k = len(self.xs)
        group_fields = [self.solution.schema[c] for c in self.by]
        schema = StructType([*group_fields, StructField("n", LongType()), StructField("df_resid", LongType()),
                             *[StructField(c, DoubleType()) for c in FIT_COLUMNS[2:]]])
        by = list(self.by)

        def fin(v):
            return v if (v is not None and math.isfinite(v)) else None

        def run(batches):
            for pdf in batches:
                out = []
                for rec in pdf.to_dict("records"):
                    rec = {a: (None if isinstance(v, float) and math.isnan(v) else v) for a, v in rec.items()}
                    n = int(rec["n"])
                    p = k + 1
                    df_r = n - p
                    row = [rec[c] for c in by] + [n, df_r]
                    if rec["singular"] or rec["sse"] is None:
                        out.append(row + [None] * (len(FIT_COLUMNS) - 2))
                        continue
                    sse, sst = float(rec["sse"]), rec["sst"]
                    r2 = 1.0 - sse / sst if sst else None
                    if df_r <= 0:
                        out.append(row + [fin(r2)] + [None] * (len(FIT_COLUMNS) - 4) + [rec["cond_no"]])
                        continue
                    adj = 1.0 - (1.0 - r2) * (n - 1) / df_r if (r2 is not None and df_r > 0) else None
                    f_stat = ((sst - sse) / k) / (sse / df_r) if (sst is not None and df_r > 0 and sse > 0) else None
                    f_p = dist.f_upper_p(f_stat, k, df_r) if f_stat is not None else None
                    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1.0) if sse > 0 else None
                    aic = 2 * p - 2 * ll if ll is not None else None
                    bic = p * math.log(n) - 2 * ll if ll is not None else None
                    dw = rec["dw_num"] / sse if (sse > 0 and rec["dw_num"] is not None) else None
                    sk, ku = rec["skew"], rec["kurtosis"]
                    jb = n / 6.0 * (sk ** 2 + (ku - 3.0) ** 2 / 4.0) if (sk is not None and ku is not None) else None
                    out.append(row + [fin(r2), fin(adj), fin(f_stat), fin(f_p), fin(ll), fin(aic), fin(bic),
                                      fin(dw), fin(sk), fin(ku), fin(jb), rec["cond_no"]])
                yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

        cols = [*by, "n", "singular", "sst", "sse", "dw_num", "skew", "kurtosis", "cond_no"]
        return summ.select(*cols).mapInPandas(run, schema)

    def normality(self):
        """Omnibus (D'Agostino-Pearson K^2) and Jarque-Bera tests of the residuals, per fitted group."""
        summ, keys = self._summary(durbin_watson=False)
        group_fields = [self.solution.schema[c] for c in self.by]
        schema = StructType([*group_fields, StructField("n", LongType()),
                             *[StructField(c, DoubleType()) for c in
                               ("skew", "kurtosis", "omnibus", "omnibus_p", "jarque_bera", "jb_p")]])
        by = list(self.by)

        def run(batches):
            for pdf in batches:
                out = []
                for rec in pdf.to_dict("records"):
                    rec = {a: (None if isinstance(v, float) and math.isnan(v) else v) for a, v in rec.items()}
                    n = int(rec["n"])
                    sk, ku = rec["skew"], rec["kurtosis"]
                    if rec["singular"]:
                        continue
                    if sk is None or ku is None:
                        out.append([rec[c] for c in by] + [n, sk, ku, None, None, None, None])
                        continue
                    z1, z2 = dist.skew_z(sk, n), dist.kurtosis_z(ku, n)
                    k2 = z1 * z1 + z2 * z2 if (z1 is not None and z2 is not None) else None
                    jb = n / 6.0 * (sk ** 2 + (ku - 3.0) ** 2 / 4.0)
                    out.append([rec[c] for c in by] + [n, sk, ku, k2, dist.chi2_2_upper_p(k2), jb,
                                                     dist.chi2_2_upper_p(jb)])
                yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

        cols = [*by, "n", "singular", "skew", "kurtosis"]
        return summ.select(*cols).mapInPandas(run, schema)


def ols_fit(rows, y, xs, by=(), order=("site_id", "Year"), min_rows=1):
    """Fit y on an intercept and ``xs`` per group of ``by``; groups below ``min_rows`` are not fitted."""
    xs = tuple(xs)
    mom = moments(rows, y, list(xs), by).where(F.col("n") >= min_rows)
    group_fields = [StructField(f.name, f.dataType, True) for f in rows.select(*by).schema.fields] if by else []
    sol = solve(mom, len(xs), group_fields)
    return OlsFit(rows=rows, solution=sol, by=tuple(by), xs=xs, y=y, order=tuple(order))


def standardize(df, cols, by=(), prefix=""):
    """z = (x - mean) / sample sd per group; null when the sd is 0 or undefined."""
    keyed, keys = _keyed(df, by)
    stats = keyed.groupBy(*keys).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    j = keyed.join(_small_side(stats, by), keys)
    for c in cols:
        s = F.col(f"_s_{c}")
        j = j.withColumn(prefix + c, F.when(s > 0, (F.col(c) - F.col(f"_m_{c}")) / s))
    drop = [f"_m_{c}" for c in cols] + [f"_s_{c}" for c in cols] + ([_G] if not by else [])
    return j.drop(*drop)


def simple_trend(df, x, y):
    """Least-squares line of y on x with what its 95% band needs: n, slope, intercept, r2, resid_se, x_mean, sxx."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = rows.agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("x_mean"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("sxx"), (F.var_pop(y) * F.count(F.lit(1))).alias("syy"),
        (F.covar_pop(x, y) * F.count(F.lit(1))).alias("sxy"), F.avg(y).alias("y_mean"))
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return g.select(
        F.col("n").cast("long").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("y_mean") - slope * F.col("x_mean")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.lit(1.0) - sse / F.col("syy")).alias("r2"),
        F.when(ok, F.sqrt(sse / (F.col("n") - 2))).alias("resid_se"),
        F.when(F.col("n") > 0, F.col("x_mean")).alias("x_mean"),
        F.when(F.col("n") > 0, F.col("sxx")).alias("sxx"),
    )


def correlation_matrix(df, cols):
    """Pearson correlation for every ordered pair of ``cols`` over pairwise-complete rows, with n.

    Null when n < 2 or either column is constant on those rows.  One
    aggregate computes every pair.
    """
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [F.count_if(both).alias(f"n__{a}__{b}"), F.covar_pop(xa, xb).alias(f"c__{a}__{b}"),
                     F.var_pop(xa).alias(f"va__{a}__{b}"), F.var_pop(xb).alias(f"vb__{a}__{b}")]
    g = df.agg(*aggs)
    entries = []
    for a in cols:
        for b in cols:
            n, c = F.col(f"n__{a}__{b}"), F.col(f"c__{a}__{b}")
            va, vb = F.col(f"va__{a}__{b}"), F.col(f"vb__{a}__{b}")
            corr = F.when((n >= 2) & (va > 0) & (vb > 0), c / F.sqrt(va * vb))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    n.cast("long").alias("n"), corr.alias("corr")))
    return g.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
