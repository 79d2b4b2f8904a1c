"""Fits from sums, collinear designs and resampled lines against NumPy."""

import numpy as np
import pytest
from cropspark.plans import models

COLUMNS = ("site_id", "Year", "Location", "state", "Yield", "July_NDVI", "July_RVI", "July_GDD", "July_Precip", "July_Temp",
           "Max_NDVI", "Max_RVI", "Max_Temp")


def annual_rows(spark, seed=1, years=6, sites=12):
    draw = np.random.default_rng(seed)
    rows = [(s, 2015 + y, f"{s}.5_41.0", "AB"[s % 2] * 2, *map(float, draw.normal([150, 0.6, 2.5, 400, 80, 23, 0.7, 2.6, 30], [
        9, 0.1, 0.05, 30, 20, 1, 0.1, 0.05, 2]))) for s in range(sites) for y in range(years)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(COLUMNS, ["long", "int", "string", "string"] + ["double"] * 9)))


@pytest.mark.parametrize("constant", [False, True])
def test_state_effects_are_the_smallest_solution(spark, constant):
    annual = annual_rows(spark)
    if constant:
        annual = annual.selectExpr(*(c if c != "July_GDD" else "0.1D as July_GDD" for c in annual.columns))
    data = annual.toPandas()
    x = data[["July_NDVI", "July_RVI", "July_GDD"]]
    x = ((x - x.mean()) / x.std()).to_numpy()
    if constant:
        x[:, 2] = 0
    levels = np.column_stack([data["state"] == s for s in ("AA", "BB")]).astype(float)
    expected = np.linalg.pinv(np.column_stack([np.ones(len(x)), x, levels]), rcond=1e-9) @ data["Yield"].to_numpy()
    found = {r["term"]: r["coef"] for r in models.state_effects(annual).collect()}
    assert list(found.values()) == pytest.approx(expected.tolist(), rel=1e-8, abs=1e-8)
    assert found["const"] == pytest.approx(found["state:AA"] + found["state:BB"])
    assert models.state_effects(annual.limit(4)).count() == 0


def test_resampled_band_agrees_with_the_formula_on_normal_data(spark):
    draw = np.random.default_rng(4)
    x = draw.uniform(0, 10, 400)
    y = 3 + 0.5 * x + draw.normal(0, 1, 400)
    rows = [("t", i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))] + [("flat", i, 1.0, 2.0) for i in range(5)]
    found = models.resampled_trends(spark.createDataFrame(rows, "trend string, id long, x double, y double")).orderBy("point").toPandas()
    slope, level = np.polyfit(x, y, 1)
    spread = np.std(y - slope * x - level, ddof=2)
    half = 1.966 * spread * np.sqrt(1 / 400 + (found["x"] - x.mean()) ** 2 / np.sum((x - x.mean()) ** 2))
    assert set(found["trend"]) == {"t"} and found["point"].tolist() == list(range(100))
    assert np.allclose(found["fit"], level + slope * found["x"]) and found["x"].iloc[-1] == x.max()
    assert np.abs((found["high"] - found["low"]) / (2 * half) - 1).max() < 0.2
