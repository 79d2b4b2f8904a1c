"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("field_sites", "county_shapes", "scene_catalog", "optical_pixels", "radar_pixels",
          "weather_pixels", "yield_replies", "yield_rows", "feature_exports")


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 else str(v)
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    return v


def frames_equal(spark_df, duck_df, key, rel=1e-9, abs_tol=1e-9):
    """Assert equal rows, matched on ``key``, with a float tolerance."""
    left = spark_df.toPandas() if not isinstance(spark_df, pd.DataFrame) else spark_df
    right = duck_df[list(left.columns)]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    lk = {tuple(_norm(v) for v in r[list(key)]): r for _, r in left.iterrows()}
    assert len(lk) == len(left), "duplicate keys in the Spark result"
    bad = []
    for _, r in right.iterrows():
        k = tuple(_norm(v) for v in r[list(key)])
        assert k in lk, f"key {k} missing from the Spark result"
        lrow = lk[k]
        for c in left.columns:
            a, b = _norm(lrow[c]), _norm(r[c])
            if a is None or b is None:
                if a is not b and not (a is None and b is None):
                    bad.append((k, c, a, b))
                continue
            if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol):
                    bad.append((k, c, a, b))
            elif a != b:
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
