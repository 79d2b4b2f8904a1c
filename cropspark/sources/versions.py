"""Tables stored as versions: every write goes to a folder of its own and none is replaced.

A reader keeps the version it has opened, however often the table is built again.  Beside the
versions of a table or export lie notes that say which one is current, so it can be opened by
its name alone.  A table built from given inputs and parameters is published under their key
once it is complete, so later jobs read it instead of building it again.
"""

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ..session import path_join


def new_version(path):
    """A fresh folder for one version of the table or export at ``path``."""
    return path_join(path, f"version-{uuid.uuid4().hex}")


def mark_current(spark, path, version):
    """Let the name ``path`` open the complete ``version`` from now on."""
    note = spark.createDataFrame([(time.time_ns(), version)], "at long, version string")
    note.coalesce(1).write.parquet(path_join(path, "current", uuid.uuid4().hex))


def _notes(spark, path):
    try:
        return spark.read.schema("at long, version string").parquet(path_join(path, "current", "*"))
    except AnalysisException:
        return None


def current_version(spark, path):
    """The folder that the table or export at ``path`` opens, or None before the first version."""
    notes = _notes(spark, path)
    return None if notes is None else notes.agg(F.max_by("version", F.struct("at", "version"))).first()[0]


def superseded_versions(spark, path):
    """Folders that ``path`` opened in the past and no longer does, as column ``version``.

    They may be deleted once no job reads them.
    """
    notes = _notes(spark, path)
    if notes is None:
        return spark.createDataFrame([], "version string")
    return notes.where(F.col("version") != current_version(spark, path)).select("version").distinct()


def read_current(spark, path):
    """The current version of the table at ``path``."""
    return spark.read.parquet(current_version(spark, path))


def write_table(df, path):
    """Store ``df`` as the current version of the table at ``path`` and return the version's folder."""
    version = new_version(path)
    df.write.parquet(version)
    mark_current(df.sparkSession, path, version)
    return version


def version_key(fingerprint, **parameters):
    """Text that tells builds from different inputs or parameters apart."""
    text = repr((fingerprint, sorted(parameters.items())))
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def published_version(spark, store, name, key, build):
    """The folder of the table ``name`` published under ``key``; ``build()`` makes it if there is none.

    Jobs that build the same table at once each publish a complete version, and all later
    readers take the same one.
    """
    notes = path_join(store, "published", name, key)
    try:
        path = spark.read.schema("path string").parquet(path_join(notes, "*")).agg(F.min("path")).first()[0]
    except AnalysisException:
        path = None
    if path is None:
        path = write_table(build(), path_join(store, name))
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.parquet(path_join(notes, uuid.uuid4().hex))
    return path


def published(spark, store, name, key, build):
    """The table of :func:`published_version`."""
    return spark.read.parquet(published_version(spark, store, name, key, build))


def publish_current(spark, store, name, key, build):
    """The table of :func:`published_version`, which its name opens from now on."""
    version = published_version(spark, store, name, key, build)
    path = path_join(store, name)
    if current_version(spark, path) != version:
        mark_current(spark, path, version)
    return spark.read.parquet(version)
