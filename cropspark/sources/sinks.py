"""Writers of CSV reports and JSON records."""

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from ..functions.columns import finite_or_null
from .versions import current_version, mark_current, new_version


def write_csv(df, path, order=None):
    """The current version of a CSV export with a header, whose folder is returned; nulls are empty fields.

    ``order`` sorts the rows (a distributed range-partitioned sort), so the
    part files read in order, for example by site and then year.
    """
    if order:
        df = df.orderBy(*order)
    version = new_version(path)
    df.write.option("header", True).option("nullValue", "").csv(version)
    mark_current(df.sparkSession, path, version)
    return version


def read_csv(spark, path, schema):
    """The current version of the CSV export at ``path``."""
    return spark.read.schema(schema).option("header", True).csv(current_version(spark, path))


def _clean(c, dtype):
    if isinstance(dtype, (DoubleType, FloatType)):
        return finite_or_null(c)
    if isinstance(dtype, ArrayType):
        return F.transform(c, lambda e: _clean(e, dtype.elementType))
    if isinstance(dtype, MapType):
        return F.transform_values(c, lambda k, v: _clean(v, dtype.valueType))
    if isinstance(dtype, StructType):
        out = c
        for f in dtype.fields:
            out = out.withField(f.name, _clean(c[f.name], f.dataType))
        return F.when(c.isNotNull(), out)
    return c


def finite_or_null_all(df):
    """Replace NaN and ±infinity by null in every float column, nested ones included."""
    return df.select(*[_clean(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def write_json_records(df, path):
    """One JSON object per row; missing and non-finite values are written as explicit nulls.

    Writes the current version of the export and returns its folder.
    """
    version = new_version(path)
    finite_or_null_all(df).write.option("ignoreNullFields", False).json(version)
    mark_current(df.sparkSession, path, version)
    return version
