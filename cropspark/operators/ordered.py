"""Statistics over a global row order without a single-task window.

An unpartitioned window would send every row to one task.  Instead the rows
are range-partitioned on (group, order) and each partition reports, per
group it holds, its first and last value and its internal sum; the pieces of
a group (at most one per partition) are then stitched in partition order.
"""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from ..session import ship_package


def _pieces_fn(by, value):
    def run(batches):
        state = {}
        order = []
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            groups = [((), pdf)] if not by else pdf.groupby(list(by), sort=False, dropna=False)
            for key, sub in groups:
                key = key if isinstance(key, tuple) else (key,)
                v = sub[value].to_numpy(dtype="float64")
                inner = float(np.sum(np.diff(v) ** 2)) if len(v) > 1 else 0.0
                if key in state:
                    s = state[key]
                    s["ssd"] += inner + (v[0] - s["last"]) ** 2
                    s["last"] = float(v[-1])
                    s["n"] += len(v)
                else:
                    state[key] = {"pid": pid, "first": float(v[0]), "last": float(v[-1]), "ssd": inner,
                                  "n": len(v)}
                    order.append(key)
        if order:
            rows = []
            for key in order:
                s = state[key]
                rows.append((*key, s["pid"], s["first"], s["last"], s["ssd"], s["n"]))
            yield pd.DataFrame(rows, columns=[*by, "_pid", "_first", "_last", "_ssd", "_n"])
    return run


def successive_sq_diff(df, value, order, by=(), partitions=None):
    """Per group: sum of squared differences of successive ``value`` in ``order``, and the row count."""
    spark = df.sparkSession
    ship_package(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*by, *order]
    ranged = (df.select(*keys, F.col(value).cast("double").alias(value))
              .repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id()))
    fields = [df.schema[c] for c in by]
    schema = StructType([StructField(f.name, f.dataType, True) for f in fields] + [
        StructField("_pid", IntegerType()), StructField("_first", DoubleType()),
        StructField("_last", DoubleType()), StructField("_ssd", DoubleType()), StructField("_n", LongType())])
    pieces = ranged.mapInPandas(_pieces_fn(tuple(by), value), schema)
    g = pieces.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("_pid", "_first", "_last", "_ssd"))).alias("p"),
        F.sum("_n").alias("n"))
    stitched = F.expr(
        "aggregate(p, 0D, (acc, e) -> acc + e._ssd) + IF(size(p) < 2, 0D,"
        " aggregate(sequence(1, size(p) - 1), 0D,"
        " (acc, i) -> acc + (p[i]._first - p[i - 1]._last) * (p[i]._first - p[i - 1]._last)))"
    )
    return g.select(*by, stitched.alias("ssd"), "n")
