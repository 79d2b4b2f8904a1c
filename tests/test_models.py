"""Yield model jobs on real tables against NumPy least squares over the same rows."""

import numpy as np
import pytest

from cropspark.functions import distributions as dist
from cropspark.plans import annual, models


@pytest.fixture(scope="module")
def annual_rows(spark, small_root):
    return annual.stored_annual_features(spark, small_root).toPandas()


def _numpy_fit(df, feats):
    x = np.column_stack([np.ones(len(df)), df[feats].to_numpy(float)])
    y = df["Yield"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ beta
    s2 = e @ e / (len(y) - x.shape[1])
    se = np.sqrt(s2 * np.diag(np.linalg.inv(x.T @ x)))
    return beta, se, e


@pytest.mark.parametrize("name", sorted(models.MODELS))
def test_model_matches_numpy(spark, small_root, annual_rows, name):
    spec = models.MODELS[name]
    df = annual_rows.dropna(subset=list(spec.required))
    if spec.positive_ndvi:
        df = df[df["July_NDVI"] > 0]
    df = df.copy()
    if "NDVI_x_RVI" in spec.features:
        df["NDVI_x_RVI"] = df["July_NDVI"] * df["July_RVI"]
    if spec.standardized:
        for c in spec.features:
            df[c] = (df[c] - df[c].mean()) / df[c].std()
    got = {r["term"]: r for r in models.model_coefficients(spark, small_root, name).collect()}
    if len(df) < spec.min_rows or len(df) == 0:
        assert got == {}
        return
    feats = list(spec.features)
    beta, se, e = _numpy_fit(df, feats)
    dfr = len(df) - len(feats) - 1
    for i, term in enumerate(["const", *feats]):
        assert got[term]["coef"] == pytest.approx(beta[i], rel=1e-6, abs=1e-6)
        if dfr > 0:
            assert got[term]["std_err"] == pytest.approx(se[i], rel=1e-6)
            assert got[term]["p_value"] == pytest.approx(dist.t_two_sided_p(beta[i] / se[i], dfr), rel=1e-6,
                                                         abs=1e-12)
    fit = models.model_fit(spark, small_root, name).collect()[0]
    assert fit["n"] == len(df)
    ordered = df.sort_values(["site_id", "Year"])
    _, _, e_sorted = _numpy_fit(ordered, feats)
    dw = np.sum(np.diff(e_sorted) ** 2) / np.sum(e_sorted ** 2)
    assert fit["durbin_watson"] == pytest.approx(dw, rel=1e-6)


def test_report_pieces(spark, small_root, annual_rows):
    pred = models.july_standardized_predictions(spark, small_root).toPandas()
    assert np.allclose(pred["error"], pred["predicted"] - pred["Yield"])
    assert all(lbl == f"{y} ({loc[:5]})" for lbl, y, loc in zip(pred["label"], pred["Year"], pred["Location"]))
    by_label = {r["label"]: r for r in models.prediction_error_by_label(spark, small_root).collect()}
    for label, grp in pred.groupby("label"):
        r = by_label[label]
        assert r["n"] == len(grp)
        assert r["mean_error"] == pytest.approx(grp["error"].mean(), rel=1e-9, abs=1e-9)
        if len(grp) >= 2:
            half = dist.t_quantile(0.975, len(grp) - 1) * grp["error"].std() / np.sqrt(len(grp))
            assert r["ci_high"] == pytest.approx(grp["error"].mean() + half, rel=1e-9, abs=1e-9)
        else:
            assert r["sd_error"] is None
    imp = {r["feature"]: r for r in models.july_standardized_impacts(spark, small_root).collect()}
    assert imp["July_GDD"]["label"] == "Heat Stress (GDD)"
    counts = {r["model"]: r for r in models.model_row_counts(spark, small_root).collect()}
    assert counts["july_standardized"]["usable"] == len(pred)


def test_models_by_state_match_numpy(spark, small_root, annual_rows):
    got = {(r["state"], r["term"]): r for r in models.yield_models_by_state(spark, small_root).collect()}
    feats = ["July_NDVI", "July_RVI", "July_GDD"]
    df = annual_rows.dropna(subset=["Yield", *feats, "state"])
    fitted = 0
    for state, grp in df.groupby("state"):
        if len(grp) < 5:
            assert not any(k[0] == state for k in got)
            continue
        z = grp.copy()
        for c in feats:
            z[c] = (z[c] - z[c].mean()) / z[c].std()
        beta, se, _ = _numpy_fit(z, feats)
        for i, term in enumerate(["const", *feats]):
            assert got[(state, term)]["coef"] == pytest.approx(beta[i], rel=1e-6, abs=1e-6)
            assert got[(state, term)]["std_err"] == pytest.approx(se[i], rel=1e-6)
            assert got[(state, term)]["n"] == len(grp)
        fitted += 1
    assert fitted == len({k[0] for k in got})


def test_anomaly_model_matches_numpy(spark, small_root):
    rows = models.yield_anomaly_by_site_year(spark, small_root).toPandas()
    feats = ["July_NDVI", "July_RVI", "July_GDD"]
    df = rows.dropna(subset=feats).copy()
    got = {r["term"]: r for r in models.anomaly_model_coefficients(spark, small_root).collect()}
    if len(df) < 5:
        assert got == {}
        return
    for c in feats:
        df[c] = (df[c] - df[c].mean()) / df[c].std()
    x = np.column_stack([np.ones(len(df)), df[feats].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(x, df["anomaly"].to_numpy(float), rcond=None)
    for i, term in enumerate(["const", *feats]):
        assert got[term]["coef"] == pytest.approx(beta[i], rel=1e-6, abs=1e-6)
