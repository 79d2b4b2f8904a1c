"""County corn yields from saved service replies and from flat survey records."""

from pyspark.sql import functions as F

from .. import config
from ..functions.columns import parse_number

KEY = ("state", "county", "year")


def latest_replies(replies):
    """The latest reply per (state, county, year) by fetched_at; ties go to the larger request_id.

    A grouped ``max_by`` with partial aggregation, so a key fetched very
    often is reduced map-side before the shuffle.
    """
    order = F.struct("fetched_at", "request_id")
    return replies.groupBy(*KEY).agg(
        F.max_by(F.struct("request_id", "fetched_at", "status", "body"), order).alias("r")
    ).select(*KEY, "r.request_id", "r.fetched_at", "r.status", "r.body")


def parse_reply(latest):
    """Add ``Yield`` and ``reason`` to each latest reply.

    Only the first element of ``data`` is read; its ``Value`` must be a plain
    decimal number after removing commas and surrounding white space.  The
    reason is the first failing check: no_body, not_json, no_data,
    empty_data, not_a_number; it is null when a yield was found.
    """
    v = F.expr("try_parse_json(body)")
    p = latest.withColumn("_v", v)
    is_obj = F.expr("startswith(schema_of_variant(_v), 'OBJECT')")
    data = F.expr("try_variant_get(_v, '$.data', 'array<variant>')")
    value = F.expr("try_variant_get(_v, '$.data[0].Value', 'string')")
    p = p.withColumns({"_obj": F.coalesce(is_obj, F.lit(False)), "_data": data, "_value": value})
    p = p.withColumn("Yield", F.when(F.col("_obj") & (F.size("_data") > 0), parse_number(F.col("_value"))))
    reason = (
        F.when(F.col("body").isNull(), "no_body")
        .when(F.col("_v").isNull() | ~F.col("_obj"), "not_json")
        .when(F.col("_data").isNull(), "no_data")
        .when(F.size("_data") == 0, "empty_data")
        .when(F.col("Yield").isNull(), "not_a_number")
    )
    return p.withColumn("reason", reason).drop("_v", "_obj", "_data", "_value")


def parse_yield_replies(replies):
    """One corn yield per state, county and year from the latest reply of each key."""
    parsed = parse_reply(latest_replies(replies))
    return parsed.where(F.col("Yield").isNotNull()).select(*KEY, "Yield")


def yield_reply_rejects(replies):
    """Keys whose latest reply gives no yield, with that reply's id and the reason."""
    parsed = parse_reply(latest_replies(replies))
    return parsed.where(F.col("reason").isNotNull()).select(*KEY, "request_id", "reason")


def yield_from_rows(rows, commodity=config.YIELD_COMMODITY, statistic=config.YIELD_STATISTIC,
                    unit=config.YIELD_UNIT, years=config.YIELD_YEARS):
    """Corn yield per key from flat records: the first matching record by ordinal, parsed.

    If that record does not parse the key is dropped; later records are not tried.
    """
    from ..operators.filters import filter_yield_records
    kept = filter_yield_records(rows, commodity, statistic, unit, years)
    first = kept.groupBy(*KEY).agg(F.min_by("value_text", "ordinal").alias("value_text"))
    return first.withColumn("Yield", parse_number(F.col("value_text"))).where(
        F.col("Yield").isNotNull()).select(*KEY, "Yield")
