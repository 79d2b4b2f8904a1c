"""A batched build stopped part way and resumed equals one full run."""

import tempfile

from cropspark.plans.annual import annual_summary
from cropspark.plans.incremental import resume_annual_summary

from .compare import frames_equal


def test_resume_after_stop_matches_full_run(spark, small_root):
    store = tempfile.mkdtemp(prefix="cropspark-resume-")
    assert resume_annual_summary(spark, small_root, store=store, batches=3, stop_after=1) is None
    got = resume_annual_summary(spark, small_root, store=store, batches=3)
    frames_equal(got, annual_summary(spark, small_root).toPandas(), ["site_id", "Year"])
    n = got.count()
    again = resume_annual_summary(spark, small_root, store=store, batches=3)
    assert again.count() == n


def test_another_number_of_batches_starts_afresh(spark, small_root):
    store = tempfile.mkdtemp(prefix="cropspark-resume-")
    first = resume_annual_summary(spark, small_root, store=store, batches=2).count()
    assert resume_annual_summary(spark, small_root, store=store, batches=4).count() == first
