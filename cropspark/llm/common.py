"""Helpers shared by the corpus jobs: stored intermediate tables and text batches."""

import re
import uuid

import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import functions as F

from cropspark.session import checkpoint_root, path_join, ship_package

#: Characters of text that a Python task works on at a time.
SLICE_CHARS = 4_000_000


def read(spark, root, table):
    return spark.read.parquet(path_join(root, f"{table}.parquet"))


def new_folder(spark, name):
    """A fresh path in the cluster's shared checkpoint folder."""
    return path_join(checkpoint_root(spark), "corpus", f"{name}-{uuid.uuid4().hex}")


def open_folder(uri):
    """File system and path of a folder that all executors share."""
    if re.match(r"file:/|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def stored(df, name, compression=None):
    """Write ``df`` to the shared checkpoint folder and return it read back.

    Later steps then neither repeat the work nor depend on executors that may be
    lost.  The files stay, like Spark's own checkpoints, until the folder is cleaned.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df):
    """All columns of ``df`` as one struct, so that no name clashes with those of a join; ``row.*`` restores them."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row")


def unused_name(df, name):
    """``name``, with underscores in front if a column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def bind(value, function):
    """``function`` of the column ``value``, which is computed once per row.

    Catalyst would otherwise repeat an expression for each element of a lambda that uses it.
    """
    return F.get(F.transform(F.array(value), function), 0)


def map_batches(df, function, schema):
    """``mapInArrow`` with this package made importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def text_slices(batches, column="text", chars=SLICE_CHARS):
    """Cut record batches so that each holds a bounded amount of text (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_pylist()
        start, total = 0, 0
        for row, size in enumerate(sizes):
            if total and total + size > chars:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
