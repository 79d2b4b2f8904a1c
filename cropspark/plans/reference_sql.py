"""Reference SQL, written independently of the DataFrame code, used by the tests.

Each constant is DuckDB SQL over views named after the input tables.  The
gap filling here looks forward with a following frame, unlike the
DataFrame code, so the two implementations share no logic.
"""

BANDS = ("NDVI", "VV", "VH", "Temp_C", "Precip_mm")

_SPAN = "date >= DATE '2015-04-01' AND date < DATE '2024-10-01'"

_SCENES_CTE = f"""
regions AS (
  SELECT site_id, lon - 0.03::DOUBLE AS xmin, lon + 0.03::DOUBLE AS xmax,
         lat - 0.03::DOUBLE AS ymin, lat + 0.03::DOUBLE AS ymax
  FROM field_sites WHERE isfinite(lon) AND isfinite(lat)
),
obs AS (
  SELECT 'optical' AS sensor, scene_id, date, tile, lon, lat, cloud_pct, B8 AS a, B4 AS b
  FROM optical_pixels WHERE {_SPAN} AND cloud_pct < 50
  UNION ALL
  SELECT 'radar', scene_id, date, NULL, lon, lat, NULL, VV, VH FROM radar_pixels WHERE {_SPAN}
  UNION ALL
  SELECT 'weather', scene_id, date, NULL, lon, lat, NULL, temperature_2m, total_precipitation_sum
  FROM weather_pixels WHERE {_SPAN}
),
assigned AS (
  SELECT DISTINCT r.site_id, o.sensor, o.scene_id, o.date, o.tile, o.lon, o.lat, o.cloud_pct, o.a, o.b
  FROM obs o JOIN regions r
    ON o.lon >= r.xmin AND o.lon <= r.xmax AND o.lat >= r.ymin AND o.lat <= r.ymax
),
banded AS (
  SELECT site_id, sensor, scene_id, date,
    CASE WHEN sensor = 'optical' AND isfinite(a) AND isfinite(b) AND a >= 0 AND b >= 0 AND a + b > 0
         THEN (a - b) / (a + b) END AS NDVI,
    CASE WHEN sensor = 'radar' AND isfinite(a) THEN a END AS VV,
    CASE WHEN sensor = 'radar' AND isfinite(b) THEN b END AS VH,
    CASE WHEN sensor = 'weather' AND isfinite(a) THEN a - 273.15::DOUBLE END AS Temp_C,
    CASE WHEN sensor = 'weather' AND isfinite(b) THEN b * 1000 END AS Precip_mm
  FROM assigned
),
scenes AS (
  SELECT site_id, sensor, scene_id, date, count(*) AS pixels,
    {", ".join(f"avg({b}) AS {b}, count({b}) AS valid_{b}" for b in BANDS)}
  FROM banded GROUP BY site_id, sensor, scene_id, date
)"""

_DAILY_CTE = _SCENES_CTE + f""",
days AS (
  SELECT site_id, date, {", ".join(f"avg({b}) AS {b}" for b in BANDS)},
    count(*) FILTER (WHERE sensor = 'optical') AS n_opt,
    count(*) FILTER (WHERE sensor = 'radar') AS n_rad
  FROM scenes GROUP BY site_id, date
),
gated AS (
  SELECT * FROM days WHERE site_id IN (
    SELECT site_id FROM days GROUP BY site_id HAVING sum(n_opt) > 0 AND sum(n_rad) > 0)
),
pos AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date) AS i FROM gated),
nb AS (
  SELECT *, {", ".join(
      f"last_value(CASE WHEN {b} IS NOT NULL THEN i END IGNORE NULLS) OVER wb AS pi_{b}, "
      f"last_value({b} IGNORE NULLS) OVER wb AS pv_{b}, "
      f"first_value(CASE WHEN {b} IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS ni_{b}, "
      f"first_value({b} IGNORE NULLS) OVER wf AS nv_{b}" for b in BANDS)}
  FROM pos
  WINDOW wb AS (PARTITION BY site_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY site_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
  SELECT site_id, date, {", ".join(
      f"CASE WHEN {b} IS NOT NULL THEN {b} WHEN pi_{b} IS NULL THEN NULL WHEN ni_{b} IS NULL THEN pv_{b} "
      f"ELSE (nv_{b} - pv_{b}) / (ni_{b} - pi_{b}) * (i - pi_{b}) + pv_{b} END AS {b}" for b in BANDS)}
  FROM nb
),
daily AS (
  SELECT site_id, date, NDVI, VV, VH, Temp_C, coalesce(Precip_mm, 0) AS Precip_mm,
         CASE WHEN VV + VH <> 0 THEN 4 * VH / (VV + VH) END AS RVI
  FROM filled
)"""

DAILY_SERIES_SQL = "WITH" + _DAILY_CTE + "\nSELECT * FROM daily"

ALIGNED_DAILY_RAW_SQL = "WITH" + _DAILY_CTE + f"\nSELECT site_id, date, {', '.join(BANDS)} FROM gated"

ZONAL_SCENE_MEANS_SQL = "WITH" + _SCENES_CTE + """
SELECT site_id, scene_id, date, 'NDVI' AS band, NDVI AS value, pixels, valid_NDVI AS valid
FROM scenes WHERE sensor = 'optical'
UNION ALL SELECT site_id, scene_id, date, 'VV', VV, pixels, valid_VV FROM scenes WHERE sensor = 'radar'
UNION ALL SELECT site_id, scene_id, date, 'VH', VH, pixels, valid_VH FROM scenes WHERE sensor = 'radar'
UNION ALL SELECT site_id, scene_id, date, 'Temp_C', Temp_C, pixels, valid_Temp_C FROM scenes WHERE sensor = 'weather'
UNION ALL SELECT site_id, scene_id, date, 'Precip_mm', Precip_mm, pixels, valid_Precip_mm
FROM scenes WHERE sensor = 'weather'"""

_NUMBER = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

_YIELD_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state, county, year ORDER BY fetched_at DESC, request_id DESC) AS rk
  FROM yield_replies
),
valid AS (
  SELECT state, county, year, request_id, body,
    CASE WHEN json_valid(body) THEN body END::JSON AS j
  FROM ranked WHERE rk = 1
),
latest AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.data') AS dt,
    regexp_replace(replace(json_extract_string(j, '$.data[0].Value'), ',', ''), '^\\s+|\\s+$', '', 'g') AS v
  FROM valid
),
checked AS (
  SELECT state, county, year, request_id, v, CASE
    WHEN body IS NULL THEN 'no_body'
    WHEN j IS NULL OR jt <> 'OBJECT' THEN 'not_json'
    WHEN dt IS DISTINCT FROM 'ARRAY' THEN 'no_data'
    WHEN json_array_length(j, '$.data') = 0 THEN 'empty_data'
    WHEN v IS NULL OR NOT regexp_matches(v, {_NUMBER}) THEN 'not_a_number'
  END AS reason
  FROM latest
),
yields AS (SELECT state, county, year, CAST(v AS DOUBLE) AS Yield FROM checked WHERE reason IS NULL)"""

PARSE_YIELD_REPLIES_SQL = "WITH" + _YIELD_CTE + "\nSELECT * FROM yields"

YIELD_REPLY_REJECTS_SQL = "WITH" + _YIELD_CTE + """
SELECT state, county, year, request_id, reason FROM checked WHERE reason IS NOT NULL"""

YIELD_BY_COUNTY_FROM_ROWS_SQL = f"""
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY state, county, year ORDER BY ordinal) AS rk
  FROM yield_rows
  WHERE commodity_desc = 'CORN' AND statisticcat_desc = 'YIELD' AND unit_desc = 'BU / ACRE'
    AND year BETWEEN 2015 AND 2023
),
firsts AS (
  SELECT state, county, year,
         regexp_replace(replace(value_text, ',', ''), '^\\s+|\\s+$', '', 'g') AS v
  FROM kept WHERE rk = 1
)
SELECT state, county, year, CAST(v AS DOUBLE) AS Yield FROM firsts WHERE regexp_matches(v, {_NUMBER})"""

_COUNTY_CTE = """
counties AS (
  SELECT county_id, county, state, rings,
    list_min(list_transform(flatten(rings), lambda p: p.x)) AS xmin,
    list_max(list_transform(flatten(rings), lambda p: p.x)) AS xmax,
    list_min(list_transform(flatten(rings), lambda p: p.y)) AS ymin,
    list_max(list_transform(flatten(rings), lambda p: p.y)) AS ymax
  FROM county_shapes
),
hits AS (
  SELECT s.site_id, c.county_id, c.county, c.state
  FROM field_sites s JOIN counties c
    ON s.lon BETWEEN c.xmin AND c.xmax AND s.lat BETWEEN c.ymin AND c.ymax
  WHERE list_sum(list_transform(c.rings, lambda r: CASE WHEN len(r) < 2 THEN 0 ELSE
          list_sum(list_transform(range(1, len(r)), lambda i:
            CASE WHEN (r[i].y > s.lat) <> (r[i + 1].y > s.lat)
                  AND s.lon < (r[i + 1].x - r[i].x) * (s.lat - r[i].y) / (r[i + 1].y - r[i].y) + r[i].x
                 THEN 1 ELSE 0 END)) END)) % 2 = 1
),
best AS (SELECT site_id, arg_min(county, county_id) AS county, arg_min(state, county_id) AS state,
                min(county_id) AS county_id FROM hits GROUP BY site_id),
site_county AS (
  SELECT s.site_id, b.county_id, coalesce(upper(b.county), 'UNKNOWN') AS county, b.state
  FROM field_sites s LEFT JOIN best b USING (site_id)
)"""

COUNTY_LOOKUP_SQL = "WITH" + _COUNTY_CTE + "\nSELECT * FROM site_county"

COUNTY_BOUNDS_SQL = """
SELECT county_id, county, state,
  list_min(list_transform(flatten(rings), lambda p: p.x)) AS xmin,
  list_min(list_transform(flatten(rings), lambda p: p.y)) AS ymin,
  list_max(list_transform(flatten(rings), lambda p: p.x)) AS xmax,
  list_max(list_transform(flatten(rings), lambda p: p.y)) AS ymax,
  CAST(len(rings) AS INTEGER) AS rings, CAST(len(flatten(rings)) AS INTEGER) AS vertices
FROM county_shapes"""

_ANNUAL_CTE = _DAILY_CTE + "," + _YIELD_CTE + "," + _COUNTY_CTE + """,
years AS (
  SELECT site_id, year(date) AS Year,
    count(*) FILTER (WHERE month(date) = 7) AS jr,
    avg(NDVI) FILTER (WHERE month(date) = 7) AS jn,
    avg(RVI) FILTER (WHERE month(date) = 7) AS jv,
    coalesce(sum(Precip_mm) FILTER (WHERE month(date) = 7), 0) AS jp,
    coalesce(sum(CASE WHEN Temp_C IS NULL THEN NULL WHEN Temp_C < 10 THEN 0 WHEN Temp_C > 30 THEN 20
                      ELSE Temp_C - 10 END) FILTER (WHERE month(date) = 7), 0) AS jg,
    max(NDVI) AS Max_NDVI, max(RVI) AS Max_RVI, max(Temp_C) AS Max_Temp
  FROM daily GROUP BY site_id, year(date)
),
annual AS (
  SELECT y.site_id, CAST(s.lon AS VARCHAR) || '_' || CAST(s.lat AS VARCHAR) AS Location, y.Year,
    yl.Yield,
    CASE WHEN jr = 0 THEN 0 ELSE jn END AS July_NDVI,
    CASE WHEN jr = 0 THEN 0 ELSE jv END AS July_RVI,
    CASE WHEN jr = 0 THEN 0 ELSE jp END AS July_Precip,
    CASE WHEN jr = 0 THEN 0 ELSE jg END AS July_GDD,
    Max_NDVI, Max_RVI, Max_Temp, sc.county, sc.state
  FROM years y JOIN field_sites s USING (site_id)
  LEFT JOIN site_county sc USING (site_id)
  LEFT JOIN yields yl ON yl.state = sc.state AND yl.county = sc.county AND yl.year = y.Year
)"""

ANNUAL_SUMMARY_SQL = "WITH" + _ANNUAL_CTE + """
SELECT site_id, Location, Year, Yield, July_NDVI, July_RVI, July_Precip, July_GDD, Max_NDVI, Max_RVI, Max_Temp
FROM annual"""

YIELD_COVERAGE_REPORT_SQL = "WITH" + _ANNUAL_CTE + """
SELECT site_id, Year, county, state, CASE
  WHEN Yield IS NOT NULL THEN 'ok'
  WHEN county = 'UNKNOWN' THEN 'no_county'
  WHEN Year NOT BETWEEN 2015 AND 2023 THEN 'year_not_requested'
  WHEN NOT EXISTS (SELECT 1 FROM yield_replies r
                   WHERE r.state = annual.state AND r.county = annual.county AND r.year = annual.Year)
    THEN 'no_reply'
  ELSE 'unusable_reply' END AS status
FROM annual"""

MONTHLY_REPORT_SQL = "WITH" + _DAILY_CTE + """
SELECT site_id, date_trunc('month', date)::DATE AS date, avg(Temp_C) AS Temp_C, sum(Precip_mm) AS Precip_mm,
       avg(NDVI) AS NDVI, avg(RVI) AS RVI, avg(VH) AS VH
FROM daily GROUP BY site_id, date_trunc('month', date)"""

SITE_REGIONS_SQL = """
SELECT site_id, lon - 0.03::DOUBLE AS xmin, lat - 0.03::DOUBLE AS ymin,
       lon + 0.03::DOUBLE AS xmax, lat + 0.03::DOUBLE AS ymax
FROM field_sites WHERE lon IS NOT NULL AND lat IS NOT NULL"""

CLEAR_OPTICAL_SCENES_SQL = """
SELECT scene_id, CAST(timezone('UTC', acquired_at) AS DATE) AS date, tile, cloud_pct
FROM scene_catalog
WHERE sensor = 'optical' AND cloud_pct < 50
  AND CAST(timezone('UTC', acquired_at) AS DATE) >= DATE '2015-04-01'
  AND CAST(timezone('UTC', acquired_at) AS DATE) < DATE '2024-10-01'"""

SCENES_IN_REGION_SQL = """
WITH sc AS (
  SELECT scene_id, sensor, CAST(timezone('UTC', acquired_at) AS DATE) AS date, xmin, ymin, xmax, ymax, cloud_pct
  FROM scene_catalog
)
SELECT s.site_id, sc.scene_id, sc.sensor, sc.date
FROM field_sites s JOIN sc
  ON sc.xmin <= s.lon + 0.03::DOUBLE AND s.lon - 0.03::DOUBLE <= sc.xmax
 AND sc.ymin <= s.lat + 0.03::DOUBLE AND s.lat - 0.03::DOUBLE <= sc.ymax
WHERE s.lon IS NOT NULL AND s.lat IS NOT NULL
  AND sc.date >= DATE '2015-04-01' AND sc.date < DATE '2024-10-01'
  AND (sc.sensor <> 'optical' OR sc.cloud_pct < 50)"""

DUPLICATE_SITE_LOCATIONS_SQL = """
SELECT CAST(lon AS VARCHAR) || '_' || CAST(lat AS VARCHAR) AS Location, count(*) AS sites,
       list_sort(list(site_id)) AS site_ids
FROM field_sites WHERE lon IS NOT NULL AND lat IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

SOURCE_COVERAGE_SQL = "WITH" + _SCENES_CTE + """,
per AS (
  SELECT site_id,
    count(DISTINCT scene_id) FILTER (WHERE sensor = 'optical') AS optical_scenes,
    min(date) FILTER (WHERE sensor = 'optical') AS optical_first,
    max(date) FILTER (WHERE sensor = 'optical') AS optical_last,
    count(DISTINCT scene_id) FILTER (WHERE sensor = 'radar') AS radar_scenes,
    min(date) FILTER (WHERE sensor = 'radar') AS radar_first,
    max(date) FILTER (WHERE sensor = 'radar') AS radar_last,
    count(DISTINCT scene_id) FILTER (WHERE sensor = 'weather') AS weather_scenes,
    min(date) FILTER (WHERE sensor = 'weather') AS weather_first,
    max(date) FILTER (WHERE sensor = 'weather') AS weather_last
  FROM scenes GROUP BY site_id
)
SELECT s.site_id, coalesce(optical_scenes, 0) AS optical_scenes, optical_first, optical_last,
  coalesce(radar_scenes, 0) AS radar_scenes, radar_first, radar_last,
  coalesce(weather_scenes, 0) AS weather_scenes, weather_first, weather_last,
  coalesce(optical_scenes, 0) > 0 AND coalesce(radar_scenes, 0) > 0 AS passes_gate
FROM field_sites s LEFT JOIN per USING (site_id)"""

SEASON_GDD_SQL = "WITH" + _DAILY_CTE + """
SELECT site_id, year(date) AS Year,
  coalesce(sum(CASE WHEN Temp_C IS NULL THEN NULL WHEN Temp_C < 10 THEN 0 WHEN Temp_C > 30 THEN 20
                    ELSE Temp_C - 10 END) FILTER (WHERE month(date) BETWEEN 5 AND 9), 0) AS Season_GDD
FROM daily GROUP BY site_id, year(date)"""

ANNUAL_PEAKS_REPORT_SQL = "WITH" + _DAILY_CTE + "," + _YIELD_CTE + "," + _COUNTY_CTE + """,
peaks AS (
  SELECT site_id, year(date) AS Year, max(NDVI) AS Max_NDVI, max(RVI) AS Max_RVI, max(Temp_C) AS Max_Temp_C
  FROM daily GROUP BY site_id, year(date)
),
dates AS (
  SELECT p.site_id, p.Year,
    min(d.date) FILTER (WHERE d.NDVI = p.Max_NDVI) AS Max_NDVI_Date,
    min(d.date) FILTER (WHERE d.Temp_C = p.Max_Temp_C) AS Max_Temp_Date
  FROM peaks p JOIN daily d ON d.site_id = p.site_id AND year(d.date) = p.Year
  GROUP BY p.site_id, p.Year
)
SELECT p.site_id, p.Year, yl.Yield AS USDA_Yield_bu_acre, p.Max_NDVI, dt.Max_NDVI_Date, p.Max_RVI,
       p.Max_Temp_C, dt.Max_Temp_Date
FROM peaks p JOIN dates dt USING (site_id, Year)
LEFT JOIN site_county sc USING (site_id)
LEFT JOIN yields yl ON yl.state = sc.state AND yl.county = sc.county AND yl.year = p.Year"""

JULY_FEATURES_SQL = "WITH" + _DAILY_CTE + """
SELECT site_id, year(date) AS Year,
  CASE WHEN count(*) FILTER (WHERE month(date) = 7) = 0 THEN 0 ELSE avg(NDVI) FILTER (WHERE month(date) = 7) END AS July_NDVI,
  CASE WHEN count(*) FILTER (WHERE month(date) = 7) = 0 THEN 0 ELSE avg(RVI) FILTER (WHERE month(date) = 7) END AS July_RVI,
  coalesce(sum(Precip_mm) FILTER (WHERE month(date) = 7), 0) AS July_Precip,
  coalesce(sum(CASE WHEN Temp_C IS NULL THEN NULL WHEN Temp_C < 10 THEN 0 WHEN Temp_C > 30 THEN 20
                    ELSE Temp_C - 10 END) FILTER (WHERE month(date) = 7), 0) AS July_GDD,
  avg(Temp_C) FILTER (WHERE month(date) = 7) AS July_Temp
FROM daily GROUP BY site_id, year(date)"""

INTERPOLATION_GAP_REPORT_SQL = "WITH" + _DAILY_CTE + ",\nlong AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT site_id, '{b}' AS column_name, CASE WHEN {b} IS NOT NULL THEN 'known' WHEN pi_{b} IS NULL "
    f"THEN 'before' WHEN ni_{b} IS NULL THEN 'after' ELSE 'between' END AS st FROM nb" for b in BANDS) + """
)
SELECT site_id, column_name AS "column", count(*) AS "rows",
  count(*) FILTER (WHERE st = 'known') AS known, count(*) FILTER (WHERE st = 'between') AS "between",
  count(*) FILTER (WHERE st = 'after') AS "after", count(*) FILTER (WHERE st = 'before') AS "before"
FROM long GROUP BY site_id, column_name"""

PIXEL_SITE_ASSIGNMENT_SQL = "WITH" + _SCENES_CTE + """,
shared AS (
  SELECT *, count(*) OVER (PARTITION BY sensor, scene_id, date, tile, lon, lat, cloud_pct, a, b) AS nsites
  FROM assigned
)
SELECT site_id, sensor, scene_id, date, count(*) AS pixels, count(*) FILTER (WHERE nsites > 1) AS shared
FROM shared GROUP BY site_id, sensor, scene_id, date"""

FLATTEN_FEATURE_EXPORTS_SQL = """
WITH ok AS (
  SELECT * FROM feature_exports
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END::JSON, '$.features') = 'ARRAY'
),
feats AS (SELECT export_id, site_id, sensor, unnest(json_extract(body::JSON, '$.features[*]')) AS f FROM ok)
SELECT export_id, json_extract_string(f, '$.id') AS feature_id, site_id, sensor,
  TRY_CAST(json_extract_string(f, '$.properties.date') AS DATE) AS date,
  TRY_CAST(json_extract_string(f, '$.properties.NDVI') AS DOUBLE) AS NDVI,
  TRY_CAST(json_extract_string(f, '$.properties.VV') AS DOUBLE) AS VV,
  TRY_CAST(json_extract_string(f, '$.properties.VH') AS DOUBLE) AS VH,
  TRY_CAST(json_extract_string(f, '$.properties.Temp_C') AS DOUBLE) AS Temp_C,
  TRY_CAST(json_extract_string(f, '$.properties.Precip_mm') AS DOUBLE) AS Precip_mm
FROM feats"""

DASHBOARD_SERIES_SQL = "WITH" + _DAILY_CTE + "," + _COUNTY_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT d.site_id, coalesce(sc.county, 'UNKNOWN') AS county, d.date, '{m}' AS metric, d.{m} AS value "
    f"FROM daily d LEFT JOIN site_county sc USING (site_id)" for m in ("NDVI", "RVI", "VH", "Temp_C", "Precip_mm"))

DISPLAY_ANNUAL_TABLE_SQL = "WITH a AS (" + ANNUAL_SUMMARY_SQL.replace("WITH", "WITH", 1) + """)
SELECT site_id, Location, Year,
  coalesce(CAST(round_even(Max_NDVI * 1000, 0) / 1000 AS VARCHAR), 'データなし') AS Max_NDVI_text,
  coalesce(CAST(round_even(Max_Temp * 10, 0) / 10 AS VARCHAR), 'データなし') AS Max_Temp_text
FROM a"""

_CORR_COLS = ("Yield", "Max_NDVI", "Max_Temp", "Max_RVI", "Fusion_Index")


def _corr_sql(cols):
    body = "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n, "
        f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
        f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS corr FROM r"
        for a in cols for b in cols)
    return ("WITH a AS (" + ANNUAL_SUMMARY_SQL + "),\nr AS (SELECT *, Max_NDVI * Max_RVI AS Fusion_Index "
            "FROM a WHERE Yield IS NOT NULL)\n" + body)


PEAK_CORRELATIONS_SQL = _corr_sql(("Yield", "Max_NDVI", "Max_Temp"))
FUSION_CORRELATIONS_SQL = _corr_sql(_CORR_COLS)


def _trend_sql(xs):
    body = "\nUNION ALL\n".join(
        f"SELECT '{x}' AS x, regr_count(Yield, {x}) AS n, "
        f"CASE WHEN regr_count(Yield, {x}) >= 3 AND regr_sxx(Yield, {x}) > 0 THEN regr_slope(Yield, {x}) END AS slope, "
        f"CASE WHEN regr_count(Yield, {x}) >= 3 AND regr_sxx(Yield, {x}) > 0 THEN regr_intercept(Yield, {x}) END AS intercept, "
        f"CASE WHEN regr_count(Yield, {x}) >= 3 AND regr_sxx(Yield, {x}) > 0 AND regr_syy(Yield, {x}) > 0 "
        f"THEN regr_r2(Yield, {x}) END AS r2, "
        f"CASE WHEN regr_count(Yield, {x}) >= 3 AND regr_sxx(Yield, {x}) > 0 THEN sqrt(greatest(regr_syy(Yield, {x}) "
        f"- regr_sxy(Yield, {x}) * regr_sxy(Yield, {x}) / regr_sxx(Yield, {x}), 0) / (regr_count(Yield, {x}) - 2)) END "
        f"AS resid_se, regr_avgx(Yield, {x}) AS x_mean, regr_sxx(Yield, {x}) AS sxx FROM r"
        for x in xs)
    return ("WITH a AS (" + ANNUAL_SUMMARY_SQL + "),\nr AS (SELECT *, Max_NDVI * Max_RVI AS Fusion_Index FROM a)\n"
            + body)


PEAK_TREND_LINES_SQL = _trend_sql(("Max_NDVI", "Max_Temp"))
FUSION_TREND_LINES_SQL = _trend_sql(("Max_RVI", "Fusion_Index"))


_PIXEL_TABLES = (("optical_pixels", "optical", ("B8", "B4", "cloud_pct")),
                 ("radar_pixels", "radar", ("VV", "VH")),
                 ("weather_pixels", "weather", ("temperature_2m", "total_precipitation_sum")))


def _quality_sql():
    parts = []
    for t, _, bands in _PIXEL_TABLES:
        checks = [
            ("rows", f"SELECT count(*) FROM {t}"),
            ("repeated", f"SELECT (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"),
            ("outside_span", f"SELECT count(*) FROM {t} WHERE date IS NULL OR date < DATE '2015-04-01' "
                             f"OR date >= DATE '2024-10-01'"),
            ("missing_key", f"SELECT count(*) FROM {t} WHERE scene_id IS NULL OR date IS NULL OR lon IS NULL "
                            f"OR lat IS NULL"),
            ("unknown_scene", f"SELECT count(*) FROM {t} p WHERE NOT EXISTS "
                              f"(SELECT 1 FROM scene_catalog c WHERE c.scene_id = p.scene_id)"),
        ]
        for b in bands:
            checks.append((f"null_{b}", f"SELECT count(*) FROM {t} WHERE {b} IS NULL"))
            checks.append((f"nonfinite_{b}", f"SELECT count(*) FROM {t} WHERE isnan({b}) OR isinf({b})"))
        parts += [f"SELECT '{t}' AS \"table\", '{c}' AS \"check\", ({q}) AS \"count\"" for c, q in checks]
    return "\nUNION ALL\n".join(parts)


PIXEL_QUALITY_REPORT_SQL = _quality_sql()

PIXEL_SCENE_DATE_CHECK_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS "table", p.scene_id, any_value(c.cdate) AS catalog_date,
  count(*) FILTER (WHERE c.cdate IS NULL OR p.date IS NULL OR p.date <> c.cdate) AS bad_rows,
  coalesce(bool_or(c.sensor = '{s}'), false) AS sensor_ok
FROM {t} p LEFT JOIN (SELECT scene_id, CAST(timezone('UTC', acquired_at) AS DATE) AS cdate, sensor
                      FROM scene_catalog) c ON c.scene_id = p.scene_id
GROUP BY p.scene_id
HAVING count(*) FILTER (WHERE c.cdate IS NULL OR p.date IS NULL OR p.date <> c.cdate) > 0
    OR NOT coalesce(bool_or(c.sensor = '{s}'), false)""" for t, s, _ in _PIXEL_TABLES)

COUNTY_YIELD_TREND_SQL = "WITH" + _YIELD_CTE + """
SELECT state, county, count(*) AS n, min(year) AS first_year, max(year) AS last_year, avg(Yield) AS mean_yield,
  CASE WHEN count(*) >= 2 AND regr_sxx(Yield, year) > 0 THEN regr_slope(Yield, year) END AS slope,
  CASE WHEN count(*) >= 2 AND regr_sxx(Yield, year) > 0 THEN regr_intercept(Yield, year) END AS intercept,
  CASE WHEN count(*) >= 2 AND regr_sxx(Yield, year) > 0 AND regr_syy(Yield, year) > 0
       THEN regr_r2(Yield, year) END AS r2
FROM yields GROUP BY state, county"""

SEASON_FEATURE_SERIES_SQL = "WITH" + _DAILY_CTE + """
SELECT site_id, year(date) AS Year, date,
  sum(CASE WHEN Temp_C IS NULL THEN 0 WHEN Temp_C < 10 THEN 0 WHEN Temp_C > 30 THEN 20 ELSE Temp_C - 10 END)
    OVER (PARTITION BY site_id, year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS Season_GDD_to_date,
  sum(coalesce(Precip_mm, 0))
    OVER (PARTITION BY site_id, year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS Season_Precip_to_date
FROM daily WHERE month(date) BETWEEN 5 AND 9"""

YIELD_ANOMALY_BY_SITE_YEAR_SQL = "WITH" + _ANNUAL_CTE + """,
trend AS (
  SELECT state, county, regr_slope(Yield, year) AS slope, regr_intercept(Yield, year) AS intercept
  FROM yields GROUP BY state, county HAVING count(*) >= 2 AND regr_sxx(Yield, year) > 0
)
SELECT a.site_id, a.Year, a.Yield, t.intercept + t.slope * a.Year AS trend_yield,
       a.Yield - (t.intercept + t.slope * a.Year) AS anomaly, a.July_NDVI, a.July_RVI, a.July_GDD
FROM annual a JOIN trend t ON t.state = a.state AND t.county = a.county
WHERE a.Yield IS NOT NULL"""
