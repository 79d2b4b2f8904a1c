"""Saved per-scene feature collections (exports of zonal statistics)."""

from pyspark.sql import functions as F

from ..schemas import DAILY_BANDS

_FEATURES_TYPE = (
    "array<struct<id:string,properties:struct<date:string,"
    + ",".join(f"{b}:double" for b in DAILY_BANDS)
    + ">>>"
)


def parse_exports(exports):
    """Add ``_features`` (null when the body is not a JSON object with a ``features`` array)."""
    v = F.expr("try_parse_json(body)")
    feats = F.expr(f"try_variant_get(_v, '$.features', '{_FEATURES_TYPE}')")
    return exports.withColumn("_v", v).withColumn("_features", feats).drop("_v")


def flatten_features(exports):
    """One row per feature of each export: its id, date and band means."""
    return explode_features(parse_exports(exports).where(F.col("_features").isNotNull()))


def explode_features(parsed):
    """One row per feature of exports with parsed ``_features``."""
    f = parsed.select("export_id", "site_id", "sensor", F.explode("_features").alias("f"))
    return f.select(
        "export_id",
        F.col("f.id").alias("feature_id"),
        "site_id",
        "sensor",
        F.expr("try_to_date(f.properties.date, 'yyyy-MM-dd')").alias("date"),
        *[F.col(f"f.properties.{b}").alias(b) for b in DAILY_BANDS],
    )


def export_rejects(exports):
    """Exports whose body does not parse as a feature collection."""
    return parse_exports(exports).where(F.col("_features").isNull()).drop("_features", "body")


def latest_valid_exports(exports):
    """Per site and sensor, the latest export whose body parses, with its ``_features``."""
    latest = F.max_by(F.struct("export_id", "_features"), F.struct("exported_at", "export_id"))
    return (parse_exports(exports).where(F.col("_features").isNotNull())
            .groupBy("site_id", "sensor").agg(latest.alias("e")).select("site_id", "sensor", "e.*"))


def latest_exports(exports):
    """Per site and sensor, only the latest export (by exported_at, ties: larger export_id)."""
    best = exports.groupBy("site_id", "sensor").agg(
        F.max_by("export_id", F.struct("exported_at", "export_id")).alias("export_id"))
    return exports.join(best, ["site_id", "sensor", "export_id"], "left_semi")
