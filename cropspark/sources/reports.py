"""Saved annual report files: CSV texts of one site each, with column names of several generations."""

from pyspark.sql import functions as F

#: Names of each column, the current one first.
NAMES = {
    "Year": ("Year",),
    "Yield": ("Yield", "USDA_Yield_bu_acre"),
    "Max_NDVI": ("Max_NDVI",),
    "Max_RVI": ("Max_RVI",),
    "Max_Temp": ("Max_Temp", "Max_Temp_C"),
}
VALUES = tuple(name for name in NAMES if name != "Year")


def _fields(line):
    return F.transform(F.split(line, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))


def read_headers(reports):
    """Add the ``lines`` and ``header`` of each report, the place of each column and those ``missing``."""
    lines = F.split(F.regexp_replace("body", "^\ufeff", ""), "\r?\n")
    read = reports.withColumn("lines", lines).withColumn("header", _fields(F.get("lines", F.lit(0))))
    places = {f"at_{name}": F.coalesce(*[F.nullif(F.array_position("header", x), F.lit(0)) for x in known])
              for name, known in NAMES.items()}
    absent = F.array(*[F.when(F.col(f"at_{name}").isNull(), F.lit(name)) for name in NAMES])
    return read.withColumns(places).withColumn("missing", F.array_compact(absent))


def report_rejects(reports):
    """Reports that lack a required column, with the names of those columns."""
    return read_headers(reports).where(F.size("missing") > 0).select("report_id", "site_id", "saved_at", "missing")


def report_history(reports):
    """One row per site and year, from the latest report that has the year.

    Lines of another length than the header, as a cut-off last line has, are skipped, and of
    lines with the same year in one report the first counts.  Values that are no plain
    decimal number are null.
    """
    lines = read_headers(reports).where(F.size("missing") == 0).select(
        "report_id", "site_id", "saved_at", F.size("header").alias("width"), *[f"at_{name}" for name in NAMES],
        F.posexplode(F.slice("lines", 2, F.size("lines"))).alias("line", "text"))
    rows = lines.withColumn("fields", _fields("text")).where(F.size("fields") == F.col("width"))

    def field(name):
        return F.get("fields", (F.col(f"at_{name}") - 1).cast("int"))

    def number(name):
        return F.when(field(name).rlike(r"^[+-]?[0-9]+([.][0-9]+)?$"), field(name).try_cast("double")).alias(name)

    latest = F.max_by(F.struct(*map(number, VALUES), "report_id"), F.struct("saved_at", "report_id", -F.col("line")))
    return (rows.where(field("Year").rlike("^[0-9]{4}$"))
            .groupBy("site_id", field("Year").try_cast("int").alias("Year")).agg(latest.alias("r"))
            .select("site_id", "Year", "r.*"))
