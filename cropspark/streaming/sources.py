"""Streaming readers of the input tables: Parquet files picked up in arrival order."""

from .. import schemas
from ..session import path_join


def table_stream(spark, folder, table, max_files_per_trigger=None):
    """Stream the files of ``table``: ``<table>*.parquet`` in ``folder``, each a file or a folder of part files."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path_join(folder, f"{table}*.parquet"))
