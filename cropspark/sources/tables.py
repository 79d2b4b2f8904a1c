"""Read the input tables with their declared schemas."""

from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import finite_or_null


def table_path(root, name):
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark, root, name):
    """One input table, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def count_rows(spark, root, names):
    """Rows of the named tables together; Parquet keeps the numbers in its footers."""
    return sum(read_table(spark, root, name).count() for name in names)


def read_sites(spark, root):
    """Field sites with NaN or infinite coordinates turned into nulls."""
    sites = read_table(spark, root, "field_sites")
    return sites.withColumns({"lon": finite_or_null(F.col("lon")), "lat": finite_or_null(F.col("lat"))})


def read_pixels(spark, root, sensor):
    """Raw pixel table of one sensor ('optical', 'radar' or 'weather')."""
    name, _ = schemas.PIXEL_TABLES[sensor]
    return read_table(spark, root, name)


def input_fingerprint(spark, root, names):
    """A short text identifying the current files of the named tables.

    File paths, sizes and modification times are listed with the
    ``binaryFile`` source (contents are never read) and folded into one hash
    on the cluster, so only one small row reaches the driver.
    """
    from pyspark.sql import functions as F
    paths = [table_path(root, n) for n in names]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "modificationTime", "length"))
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("h")).collect()[0]
    return f"{row['n']}-{(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"
