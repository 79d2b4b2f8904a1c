"""Daily series from saved feature exports, on exports built in the test."""

import json
import os
import shutil
import tempfile

import pandas as pd
import pytest

from cropspark.plans import inputs


def _body(features):
    return json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "geometry": None, "id": f"{i:08d}", "properties": p} for i, p in enumerate(features)]})


@pytest.fixture(scope="module")
def export_root(small_root):
    root = tempfile.mkdtemp(prefix="cropspark-exports-")
    for name in ("field_sites", "county_shapes", "yield_replies"):
        shutil.copy(os.path.join(small_root, f"{name}.parquet"), root)
    t0 = pd.Timestamp("2024-11-01", tz="UTC")
    rows = [
        # exports made up for the test: site 1 has optical, radar and weather; an older optical export is ignored
        (1, 1, "optical", t0, _body([{"date": "2020-07-01", "NDVI": 0.9}])),
        (2, 1, "optical", t0 + pd.Timedelta(days=1), _body([
            {"date": "2020-07-01", "NDVI": 0.4}, {"date": "2020-07-01", "NDVI": 0.6},
            {"date": "2020-07-05"}, {"date": "2020-07-09", "NDVI": 0.8}, {"date": "2015-01-01", "NDVI": 0.1}])),
        (3, 1, "radar", t0, _body([{"date": "2020-07-03", "VV": -12.0, "VH": -20.0}])),
        (4, 1, "weather", t0, _body([{"date": "2020-07-02", "Temp_C": 25.0, "Precip_mm": 3.0}])),
        # site 2 lacks radar, site 3 has a truncated body
        (5, 2, "optical", t0, _body([{"date": "2020-07-01", "NDVI": 0.5}])),
        (6, 3, "radar", t0, _body([{"date": "2020-07-01", "VV": -12.0, "VH": -20.0}])[:40]),
    ]
    df = pd.DataFrame(rows, columns=["export_id", "site_id", "sensor", "exported_at", "body"])
    df["exported_at"] = df["exported_at"].astype("datetime64[us, UTC]")
    df.to_parquet(os.path.join(root, "feature_exports.parquet"), index=False)
    return root


def test_daily_from_exports(spark, export_root):
    out = inputs.daily_series_from_exports(spark, export_root).orderBy("date").toPandas()
    assert set(out["site_id"]) == {1}
    assert [d.isoformat() for d in out["date"]] == ["2020-07-01", "2020-07-02", "2020-07-03", "2020-07-05",
                                                    "2020-07-09"]
    assert out["NDVI"].tolist()[:2] == pytest.approx([0.5, 0.575])
    assert out["NDVI"].tolist()[-1] == pytest.approx(0.8)
    assert pd.isna(out["VV"].iloc[0]) and out["VV"].iloc[-1] == pytest.approx(-12.0)
    assert out["Precip_mm"].tolist() == pytest.approx([0.0, 3.0, 3.0, 3.0, 3.0])
    assert out["RVI"].iloc[2] == pytest.approx(2.5)


def test_flatten_and_quarantine(spark, export_root):
    flat = inputs.flatten_feature_exports(spark, export_root).toPandas()
    assert 6 not in set(flat["export_id"])
    assert len(flat[flat["export_id"] == 2]) == 5
    assert flat[(flat["export_id"] == 2) & (flat["feature_id"] == "00000002")]["NDVI"].isna().all()


def test_annual_from_exports(spark, export_root):
    rows = {r["Year"]: r for r in inputs.annual_summary_from_exports(spark, export_root).collect()}
    assert set(rows) == {2020}
    # July 1 comes before the first temperature, so it stays null and adds nothing
    assert rows[2020]["July_GDD"] == pytest.approx(15.0 * 4)
    assert rows[2020]["Max_NDVI"] == pytest.approx(0.8)
