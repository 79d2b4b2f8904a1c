"""The DataFrame jobs agree with independently written SQL on real and odd tables."""

import pytest

from cropspark.plans import annual, daily, inputs, models, quality
from cropspark.plans import reference_sql as R

from .compare import duck, frames_equal

CASES = [
    ("daily_series", daily.daily_series, R.DAILY_SERIES_SQL, ["site_id", "date"]),
    ("aligned", daily.aligned_daily, R.ALIGNED_DAILY_RAW_SQL, ["site_id", "date"]),
    ("zonal", daily.zonal_scene_means, R.ZONAL_SCENE_MEANS_SQL, ["site_id", "scene_id", "date", "band"]),
    ("annual", annual.annual_summary, R.ANNUAL_SUMMARY_SQL, ["site_id", "Year"]),
    ("monthly", lambda s, r: annual.features.monthly_rollup(daily.daily_series(s, r)),
     R.MONTHLY_REPORT_SQL, ["site_id", "date"]),
    ("season_gdd", annual.season_gdd, R.SEASON_GDD_SQL, ["site_id", "Year"]),
    ("yields", lambda s, r: inputs.yields.parse_yield_replies(inputs.read_table(s, r, "yield_replies")),
     R.PARSE_YIELD_REPLIES_SQL, ["state", "county", "year"]),
    ("rejects", inputs.yield_reply_rejects, R.YIELD_REPLY_REJECTS_SQL, ["state", "county", "year"]),
    ("yield_rows", inputs.yield_by_county_from_rows, R.YIELD_BY_COUNTY_FROM_ROWS_SQL,
     ["state", "county", "year"]),
    ("county_lookup", inputs.county_lookup, R.COUNTY_LOOKUP_SQL, ["site_id"]),
    ("county_bounds", inputs.county_bounds, R.COUNTY_BOUNDS_SQL, ["county_id"]),
    ("site_regions", inputs.site_regions, R.SITE_REGIONS_SQL, ["site_id"]),
    ("clear_optical", inputs.clear_optical_scenes, R.CLEAR_OPTICAL_SCENES_SQL, ["scene_id"]),
    ("scenes_in_region", inputs.scenes_in_region, R.SCENES_IN_REGION_SQL, ["site_id", "scene_id"]),
    ("duplicate_locations", quality.duplicate_site_locations, R.DUPLICATE_SITE_LOCATIONS_SQL, ["Location"]),
    ("peaks", annual.build_annual_peaks_report, R.ANNUAL_PEAKS_REPORT_SQL, ["site_id", "Year"]),
    ("july_features", annual.july_features, R.JULY_FEATURES_SQL, ["site_id", "Year"]),
    ("gap_report", daily.interpolation_gap_report, R.INTERPOLATION_GAP_REPORT_SQL, ["site_id", "column"]),
    ("pixel_site_assignment", daily.pixel_site_assignment, R.PIXEL_SITE_ASSIGNMENT_SQL,
     ["site_id", "sensor", "scene_id", "date"]),
    ("flatten_exports", inputs.flatten_feature_exports, R.FLATTEN_FEATURE_EXPORTS_SQL, ["export_id", "feature_id"]),
    ("dashboard", annual.dashboard_series, R.DASHBOARD_SERIES_SQL, ["site_id", "date", "metric"]),
    ("display", annual.display_annual_table, R.DISPLAY_ANNUAL_TABLE_SQL, ["site_id", "Year"]),
    ("peak_correlations", models.peak_correlations, R.PEAK_CORRELATIONS_SQL, ["col_a", "col_b"]),
    ("fusion_correlations", models.fusion_correlations, R.FUSION_CORRELATIONS_SQL, ["col_a", "col_b"]),
    ("peak_trend_lines", models.peak_trend_lines, R.PEAK_TREND_LINES_SQL, ["x"]),
    ("fusion_trend_lines", models.fusion_trend_lines, R.FUSION_TREND_LINES_SQL, ["x"]),
    ("pixel_quality", quality.pixel_quality, R.PIXEL_QUALITY_REPORT_SQL, ["table", "check"]),
    ("scene_date_check", quality.pixel_scene_date_check, R.PIXEL_SCENE_DATE_CHECK_SQL, ["table", "scene_id"]),
    ("yield_coverage", annual.yield_coverage_report, R.YIELD_COVERAGE_REPORT_SQL, ["site_id", "Year"]),
    ("county_yield_trend", inputs.county_yield_trend, R.COUNTY_YIELD_TREND_SQL, ["state", "county"]),
    ("season_series", annual.season_feature_series, R.SEASON_FEATURE_SERIES_SQL, ["site_id", "date"]),
    ("yield_anomaly", models.yield_anomaly_by_site_year, R.YIELD_ANOMALY_BY_SITE_YEAR_SQL, ["site_id", "Year"]),
    ("source_coverage", lambda s, r: quality.coverage_from_scenes(s, r, daily.scene_means_for_sites(s, r)),
     R.SOURCE_COVERAGE_SQL, ["site_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    root = request.getfixturevalue(which)
    frames_equal(job(spark, root), duck(root, sql), key)
