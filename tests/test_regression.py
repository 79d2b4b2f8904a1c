"""OLS, standardization, trend lines and correlations against NumPy and a worked example."""

import math

import numpy as np
import pytest

from cropspark.functions import distributions as dist
from cropspark.operators.ordered import successive_sq_diff
from cropspark.operators.regression import correlation_matrix, ols_fit, simple_trend, standardize

WORKED = [(1, 2, 7), (2, 1, 6), (3, 4, 14), (4, 3, 12), (5, 6, 21), (6, 5, 20), (7, 9, 29), (8, 7, 25)]


@pytest.fixture(scope="module")
def worked(spark):
    rows = [(i // 3, 2000 + i, float(a), float(b), float(y)) for i, (a, b, y) in enumerate(WORKED)]
    return spark.createDataFrame(rows, "site_id long, Year int, x1 double, x2 double, y double")


def test_worked_coefficients(worked):
    fit = ols_fit(worked, "y", ["x1", "x2"])
    got = {r["term"]: r for r in fit.coefficients().collect()}
    expect = {"const": (1.731848, 0.502664, 3.445343, 0.018329),
              "x1": (0.959571, 0.212386, 4.518060, 0.006294),
              "x2": (2.313531, 0.194898, 11.870449, 0.000075)}
    for term, (c, se, t, p) in expect.items():
        r = got[term]
        assert r["coef"] == pytest.approx(c, abs=1e-6)
        assert r["std_err"] == pytest.approx(se, abs=1e-6)
        assert r["t_value"] == pytest.approx(t, abs=1e-5)
        assert r["p_value"] == pytest.approx(p, abs=1e-6)
        tq = dist.t_quantile(0.975, 5)
        assert r["ci_low"] == pytest.approx(c - tq * se, abs=1e-5)


def test_worked_fit(worked):
    fit = ols_fit(worked, "y", ["x1", "x2"])
    r = fit.fit_stats().collect()[0]
    assert r["n"] == 8 and r["df_resid"] == 5
    assert r["r2"] == pytest.approx(0.995784, abs=1e-6)
    assert r["adj_r2"] == pytest.approx(0.994098, abs=1e-6)
    assert r["durbin_watson"] == pytest.approx(1.688902, abs=1e-6)
    x = np.column_stack([np.ones(8), np.array(WORKED)[:, :2]])
    y = np.array(WORKED)[:, 2].astype(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ beta
    sse = float(e @ e)
    assert sse == pytest.approx(2.055281, abs=1e-6)
    ll = -4 * (math.log(2 * math.pi) + math.log(sse / 8) + 1)
    assert r["log_lik"] == pytest.approx(ll, rel=1e-9)
    assert r["aic"] == pytest.approx(6 - 2 * ll, rel=1e-9)
    assert r["bic"] == pytest.approx(3 * math.log(8) - 2 * ll, rel=1e-9)
    m = e - e.mean()
    skew = (m ** 3).mean() / (m ** 2).mean() ** 1.5
    kurt = (m ** 4).mean() / (m ** 2).mean() ** 2
    assert r["skew"] == pytest.approx(skew, abs=1e-9)
    assert r["kurtosis"] == pytest.approx(kurt, abs=1e-9)
    ev = np.linalg.eigvalsh(x.T @ x)
    assert r["cond_no"] == pytest.approx(math.sqrt(ev.max() / ev.min()), rel=1e-9)
    f = ((float(((y - y.mean()) ** 2).sum()) - sse) / 2) / (sse / 5)
    assert r["f_stat"] == pytest.approx(f, rel=1e-9)
    assert r["f_p_value"] == pytest.approx(dist.f_upper_p(f, 2, 5), rel=1e-9)


def test_grouped_fit_matches_each_group(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in ("A", "B", "C"):
        for i in range(30):
            a, b = rng.normal(), rng.normal()
            rows.append((g, i, 2000, float(a), float(b), float(3 + 2 * a - b + rng.normal() * 0.1)))
    df = spark.createDataFrame(rows, "g string, site_id long, Year int, a double, b double, y double")
    got = {(r["g"], r["term"]): r["coef"] for r in ols_fit(df, "y", ["a", "b"], by=("g",)).coefficients().collect()}
    for g in ("A", "B", "C"):
        sub = np.array([r[3:] for r in rows if r[0] == g])
        x = np.column_stack([np.ones(len(sub)), sub[:, :2]])
        beta, *_ = np.linalg.lstsq(x, sub[:, 2], rcond=None)
        for term, b in zip(("const", "a", "b"), beta):
            assert got[(g, term)] == pytest.approx(b, abs=1e-9)


def test_singular_design_gives_nulls(spark):
    rows = [(i, 2000, float(i), 2.0 * i, float(i % 3)) for i in range(10)]
    df = spark.createDataFrame(rows, "site_id long, Year int, a double, b double, y double")
    coefs = ols_fit(df, "y", ["a", "b"]).coefficients().collect()
    assert len(coefs) == 3 and all(r["coef"] is None for r in coefs)


def test_row_gate_skips_fit(spark):
    rows = [(i, 2000, float(i), float(i * i), 1.0 + i) for i in range(4)]
    df = spark.createDataFrame(rows, "site_id long, Year int, a double, b double, y double")
    assert ols_fit(df, "y", ["a", "b"], min_rows=5).coefficients().count() == 0


def test_exact_fit_has_no_inference(spark):
    rows = [(i, 2000, float(i), float(i * i), 1.0 + 2 * i + 3 * i * i) for i in range(3)]
    df = spark.createDataFrame(rows, "site_id long, Year int, a double, b double, y double")
    coefs = ols_fit(df, "y", ["a", "b"]).coefficients().collect()
    assert all(r["coef"] is not None and r["std_err"] is None for r in coefs)


def test_standardize_and_invariant_predictions(spark, worked):
    z = standardize(worked, ["x1", "x2"], prefix="z_")
    zs = z.toPandas()
    assert zs["z_x1"].mean() == pytest.approx(0, abs=1e-12)
    assert zs["z_x1"].std() == pytest.approx(1, abs=1e-12)
    raw = ols_fit(worked, "y", ["x1", "x2"]).scored().toPandas().sort_values("Year")
    std = ols_fit(z.drop("x1", "x2").withColumnRenamed("z_x1", "x1").withColumnRenamed("z_x2", "x2"),
                  "y", ["x1", "x2"]).scored().toPandas().sort_values("Year")
    np.testing.assert_allclose(raw["predicted"].to_numpy(), std["predicted"].to_numpy(), rtol=1e-10)
    assert raw["resid"].sum() == pytest.approx(0, abs=1e-9)


def test_successive_differences_span_partitions(spark):
    rng = np.random.default_rng(3)
    rows = [(g, s, y, float(rng.normal())) for g in ("x", "y") for s in range(40) for y in range(5)]
    df = spark.createDataFrame(rows, "g string, site_id long, Year int, v double")
    got = {r["g"]: r["ssd"] for r in successive_sq_diff(df, "v", ["site_id", "Year"], ["g"], partitions=7).collect()}
    for g in ("x", "y"):
        v = np.array([r[3] for r in sorted(rows) if r[0] == g])
        assert got[g] == pytest.approx(float(np.sum(np.diff(v) ** 2)), rel=1e-12)


def test_trend_and_correlation(spark):
    rng = np.random.default_rng(5)
    xs = rng.normal(size=50)
    ys = 2 * xs + rng.normal(size=50)
    rows = [(float(a), float(b), 1.0) for a, b in zip(xs, ys)] + [(None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    t = simple_trend(df, "x", "y").collect()[0]
    slope, intercept = np.polyfit(xs, ys, 1)
    assert t["n"] == 50
    assert t["slope"] == pytest.approx(slope, rel=1e-10)
    assert t["intercept"] == pytest.approx(intercept, rel=1e-10)
    assert t["r2"] == pytest.approx(np.corrcoef(xs, ys)[0, 1] ** 2, rel=1e-10)
    corr = {(r["col_a"], r["col_b"]): r for r in correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert corr[("x", "y")]["corr"] == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-10)
    assert corr[("x", "y")]["n"] == 50 and corr[("y", "y")]["n"] == 51
    assert corr[("x", "c")]["corr"] is None


def test_distribution_helpers():
    assert dist.t_quantile(0.975, 5) == pytest.approx(2.570581835636314, rel=1e-10)
    assert dist.t_quantile(0.975, 1) == pytest.approx(12.706204736174707, rel=1e-9)
    assert dist.t_two_sided_p(2.0, 10) == pytest.approx(0.07338803477074459, rel=1e-9)
    assert dist.f_upper_p(3.0, 2, 10) == pytest.approx(1.6 ** -5, rel=1e-12)
    assert dist.chi2_2_upper_p(2.0) == pytest.approx(math.exp(-1))
