"""Stored tables: built once per input and parameters, and never replaced under a reader."""

import datetime
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from cropspark.functions import distributions
from cropspark.operators import zonal
from cropspark.plans import annual, models, publish, studies
from cropspark.session import STORE_CONF, store_root
from cropspark.sources.sinks import read_csv, write_csv
from cropspark.sources.versions import read_current, superseded_versions, write_table

from .compare import frames_equal
from .test_plans import plan_text


def test_parallel_jobs_share_a_store_and_keep_their_results(spark, small_root):
    store = tempfile.mkdtemp(prefix="cropspark-versions-")
    jobs = (annual.build_annual_summary, annual.export_annual_json, annual.display_annual_table, models.build_yield_report)
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda job: job(spark, small_root, store), jobs))
    counts = [r.count() for r in results]
    assert counts[0] == counts[1] == counts[2] > 0
    annual.build_annual_summary(spark, small_root, store)
    assert [r.count() for r in results] == counts


def test_models_read_the_stored_features_until_an_input_changes(spark, small_root):
    root = tempfile.mkdtemp(prefix="cropspark-inputs-")
    for name in annual.ANNUAL_INPUTS:  # contents only, as the input files may be read-only
        shutil.copyfile(f"{small_root}/{name}.parquet", f"{root}/{name}.parquet")
    store = tempfile.mkdtemp(prefix="cropspark-versions-")
    before = annual.stored_annual_features(spark, root, store)
    again = annual.stored_annual_features(spark, root, store)
    assert again.inputFiles() == before.inputFiles() and "pixels" not in plan_text(again)
    sites = pq.read_table(f"{root}/field_sites.parquet")
    pq.write_table(sites.slice(0, 1), f"{root}/field_sites.parquet")
    after = annual.stored_annual_features(spark, root, store)
    assert after.select("site_id").distinct().count() <= 1 < before.select("site_id").distinct().count()


def test_study_parameters_have_versions_of_their_own(spark, small_root):
    store = tempfile.mkdtemp(prefix="cropspark-versions-")
    full = annual.build_annual_summary(spark, small_root, store)
    short = annual.build_annual_summary(spark, small_root, store, start=datetime.date(2019, 1, 1),
                                        end=datetime.date(2021, 1, 1), half_width=0.01)
    assert {r["Year"] for r in short.select("Year").distinct().collect()} <= {2019, 2020}
    assert full.select("Year").distinct().count() > 2


def test_studies_share_one_pass_over_the_pixels(spark, small_root, monkeypatch):
    chosen = {"boxes": {"half_width": 0.01}, "clouds": {"cloud_max": 20.0},
              "years": {"start": datetime.date(2019, 1, 1), "end": datetime.date(2021, 1, 1)}}
    scans, scan = [], zonal.pixel_observations
    monkeypatch.setattr(zonal, "pixel_observations", lambda *args, **kwargs: scans.append(args) or scan(*args, **kwargs))
    found = studies.build_study_summaries(spark, small_root, tempfile.mkdtemp(prefix="cropspark-versions-"), chosen)
    assert len(scans) == 1
    for name, parameters in chosen.items():
        alone = annual.build_annual_summary(spark, small_root, tempfile.mkdtemp(prefix="cropspark-versions-"), **parameters)
        frames_equal(found.where(found["study"] == name).drop("study"), alone.toPandas(), ["site_id", "Year"])


def test_input_folders_of_one_name_do_not_share_a_store(spark):
    base = spark.conf.get(STORE_CONF)
    assert store_root(spark, "/a/crops") != store_root(spark, "/b/crops")
    assert store_root(spark, "/a/crops").startswith(base)


def test_symmetric_residuals_have_no_skewness():
    assert distributions.skew_z(0.0, 20) == 0.0


def test_omnibus_statistic_equals_the_published_example():
    # Cholesterol of 62 patients: D'Agostino, Belanger and D'Agostino, The American Statistician 44 (1990).
    z1, z2 = distributions.skew_z(1.02, 62), distributions.kurtosis_z(4.58, 62)
    assert abs(z1 - 3.14) < 0.01 and abs(z2 - 2.21) < 0.01
    assert abs(z1 * z1 + z2 * z2 - 14.75) < 0.1 and abs(distributions.chi2_2_upper_p(14.75) - 0.0006) < 0.00005


def test_names_open_the_current_version_and_readers_keep_theirs(spark):
    path = tempfile.mkdtemp(prefix="cropspark-versions-") + "/table"
    assert superseded_versions(spark, path).count() == 0
    first = write_table(spark.range(3), path)
    reader = read_current(spark, path)
    write_table(spark.range(5), path)
    assert (reader.count(), read_current(spark, path).count()) == (3, 5)
    assert [r["version"] for r in superseded_versions(spark, path).collect()] == [first]
    for rows in (2, 4):
        write_csv(spark.range(rows), path + ".csv", order=("id",))
        assert read_csv(spark, path + ".csv", "id long").count() == rows


def test_published_results_open_by_name(spark, small_root):
    store = tempfile.mkdtemp(prefix="cropspark-versions-")
    found = sorted(publish.publish_results(spark, small_root, store).collect())
    assert [(r["name"], r["kind"]) for r in found] == [
        ("annual_summary", "table"), ("annual_summary.csv", "csv"), ("annual_summary_report.csv", "csv"),
        ("monthly_data", "table"), ("monthly_report.csv", "csv"), ("raw_combined_data", "table")]
    assert found[0]["rows"] == found[1]["rows"] == annual.annual_summary(spark, small_root).count()
    assert found == sorted(publish.publish_results(spark, small_root, store).collect())
    failures = read_current(spark, f"{store}/gate_failures")
    kept = {r["site_id"] for r in read_current(spark, f"{store}/annual_summary").select("site_id").distinct().collect()}
    assert not kept & {r["site_id"] for r in failures.collect()}
