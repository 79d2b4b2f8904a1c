"""Session helpers: a well-configured local session, the store and checkpoint roots."""

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.cropspark.store"


def build_session(master="local[*]", shuffle_partitions=8, app_name="cropspark", extra=None):
    """Return a session configured for the crop jobs.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, Arrow for pandas exchange, the RocksDB state store
    for streaming and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(root, *parts):
    root = root.rstrip("/")
    return "/".join([root, *parts])


def store_root(spark, input_root=None):
    """Folder where jobs store their tables.

    ``spark.cropspark.store`` when set, else a ``cropspark`` folder in the
    session's warehouse directory.  Tables built from different input folders
    are kept apart by a hash of the input folder's full path.
    """
    base = spark.conf.get(STORE_CONF, None)
    if not base:
        base = _join(spark.conf.get("spark.sql.warehouse.dir"), "cropspark")
    if input_root:
        full = input_root.rstrip("/")
        base = _join(base, f"{os.path.basename(full)}-{hashlib.sha256(full.encode()).hexdigest()[:12]}")
    return base


def checkpoint_root(spark):
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, as in a local test session, a fresh folder
    is made and registered so that ``DataFrame.checkpoint`` has a home.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="cropspark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def path_join(root, *parts):
    return _join(root, *parts)


_SHIPPED = set()


def ship_package(spark):
    """Make this package importable by Python workers (once per Spark context).

    Pandas functions refer to package modules by name, so executors need the
    code: it is zipped and added with ``addPyFile``, the standard way to send
    Python code to a cluster.
    """
    import pathlib
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = pathlib.Path(__file__).resolve().parent
    target = pathlib.Path(tempfile.mkdtemp(prefix="cropspark-pyfiles-")) / "cropspark.zip"
    with zipfile.ZipFile(target, "w") as zf:
        for f in sorted(pkg.rglob("*.py")):
            zf.write(f, pathlib.Path("cropspark") / f.relative_to(pkg))
    sc.addPyFile(str(target))
    _SHIPPED.add(key)
