"""Annual summaries of studies with parameters of their own, and the comparison of two builds."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import features
from ..session import path_join, store_root
from ..sources.tables import input_fingerprint, read_table
from ..sources.versions import published, version_key
from . import daily as daily_plan
from .annual import store_annual_summary, stored_annual_features

#: Parameters in which each study differs from the default build.
STUDIES = {
    "small_box": {"half_width": 0.01},
    "clear_sky": {"cloud_max": 20.0},
    "recent": {"start": datetime.date(2019, 1, 1), "end": datetime.date(2024, 1, 1)},
}
COMPARED = ("July_NDVI", "July_RVI", "July_Precip", "July_GDD", "Max_NDVI", "Max_RVI", "Max_Temp")


def stored_study_scenes(spark, root, store, studies):
    """Scene means of all ``studies``, reduced from the pixels in one pass and then read back."""
    key = version_key(input_fingerprint(spark, root, daily_plan.DAILY_INPUTS),
                      **{name: sorted(parameters.items()) for name, parameters in studies.items()})
    return published(spark, store, "study_scene_means", key, lambda: daily_plan.scene_means_for_studies(spark, root, studies))


def build_study_summaries(spark, root, store=None, studies=None):
    """The annual summary of each study, stored apart from the default build."""
    store, studies = store or store_root(spark, root), studies or STUDIES

    def summary(name, parameters):
        def scene_means():
            return stored_study_scenes(spark, root, store, studies).where(F.col("study") == name).drop("study")

        return store_annual_summary(spark, root, path_join(store, "studies", name), scene_means, **parameters)

    return reduce(DataFrame.unionByName, [summary(name, parameters).select(F.lit(name).alias("study"), "*")
                                          for name, parameters in studies.items()])


def features_as_of(spark, root, ingested_before, store=None):
    """Annual features from the scenes that had been ingested before a time, stored as a version.

    A scene's means do not depend on other scenes, so the stored means serve and no pixel is read.
    """
    store = store or store_root(spark, root)

    def build():
        known = read_table(spark, root, "scene_catalog").where(
            F.col("ingested_at") < F.lit(ingested_before).cast("timestamp")).select("scene_id")
        scenes = daily_plan.stored_scene_means(spark, root, store).join(known, "scene_id", "left_semi")
        return features.annual_features(daily_plan.daily_from_scenes(scenes, daily_plan.site_tasks(spark, root)))

    inputs = (*daily_plan.DAILY_INPUTS, "scene_catalog")
    key = version_key(input_fingerprint(spark, root, inputs), ingested_before=ingested_before)
    return published(spark, store, "features_as_of", key, build)


def changed_features(old, new, tolerance=1e-9):
    """One row per site, year and feature that is new or differs by more than ``tolerance`` of its size."""
    def entry(c):
        return F.struct(F.lit(c).alias("feature"), F.col(f"o.{c}").alias("old_value"), F.col(f"n.{c}").alias("new_value"))

    both = new.alias("n").join(old.withColumn("known", F.lit(True)).alias("o"), ["site_id", "Year"], "left")
    rows = both.select("site_id", "Year", F.when(F.col("known"), "changed").otherwise("new").alias("status"),
                       F.explode(F.array(*map(entry, COMPARED))).alias("e")).select("site_id", "Year", "e.*", "status")
    a, b = F.col("old_value"), F.col("new_value")
    differs = (a.isNull() != b.isNull()) | F.coalesce(
        F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    return rows.where((F.col("status") == "new") | differs)


def compare_summary_builds(spark, root, store=None, ingested_before="2021-08-01T00:00:00Z"):
    """Features that changed between a build made in mid-season and the current one."""
    return changed_features(features_as_of(spark, root, ingested_before, store), stored_annual_features(spark, root, store))
