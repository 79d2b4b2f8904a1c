"""Keyed tables that micro-batches keep current without rewriting what is stored.

An update adds its rows in a folder of their own and then, in a second write, lists the
keys that it settles.  A key's current rows are those of the last update that lists it.  A
stop between the two writes therefore changes nothing, a rerun adds the same rows under a
new name, and a key that is listed without rows has left the table.

Once the updates since the last copy outweigh it, the current rows are copied to a folder
of their own, which is listed last; until then readers use the old one.  A batch thus
reads one copy and the updates since, and copying costs no more than the updates did.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from .. import config
from ..operators.zonal import SCENE_COLUMNS, distinct_pixels
from ..session import path_join


#: Updates to a table before its current rows are copied.
FEWEST_UPDATES = 16


def listed(rows, path):
    """``rows`` stored in a folder of their own below ``path``.

    Their size tells Spark whether they fit beside each part of the table that they are joined to.
    """
    folder = path_join(path, uuid.uuid4().hex)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


class KeyedTable:
    def __init__(self, spark, path, keys, fewest_updates=FEWEST_UPDATES):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.fewest_updates = fewest_updates

    def _stored(self, *parts):
        try:
            return self.spark.read.parquet(path_join(self.path, *parts))
        except AnalysisException:
            return None

    def _folder(self):
        """Parts of the path below which the latest copy and the updates since lie."""
        copies = self._stored("copies", "listed", "*")
        return [] if copies is None else ["copies", copies.agg(F.max("copy")).first()[0]]

    def current(self, only=None):
        """The current rows, or None before the first update; ``only`` holds the values wanted of some columns."""
        return self._current(self._folder(), only)

    def _current(self, folder, only=None):
        settled, rows = self._stored(*folder, "settled", "*"), self._stored(*folder, "rows", "*")
        if settled is None:
            return None
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
            if set(only.columns) <= set(self.keys):
                settled = settled.join(only, only.columns, "left_semi")
        latest = settled.groupBy(*self.keys).agg(F.max("_update").alias("_update"))
        return rows.join(latest, [*self.keys, "_update"]).drop("_update")

    def replace(self, rows, affected=None):
        """Make ``rows`` the rows of the keys in ``affected``, by default the keys of ``rows``.

        Returns the rows as stored.
        """
        folder = self._folder()
        settled = self._stored(*folder, "settled", "*")
        last = None if settled is None else settled.agg(F.max("_update")).first()[0]
        number = int(last.split("-")[0]) + 1 if last else 0
        if number > self.fewest_updates and self._outweighed(folder):
            folder, number = self._copy(folder), 1
        return self._add(folder, number, rows, affected)

    def _add(self, folder, number, rows, affected=None):
        update = f"{number:012d}-{uuid.uuid4().hex}"
        rows.withColumn("_update", F.lit(update)).write.parquet(path_join(self.path, *folder, "rows", update))
        stored = self._stored(*folder, "rows", update).drop("_update")
        self._settle(folder, (stored if affected is None else affected).select(*self.keys).distinct(), update)
        return stored

    def _settle(self, folder, keys, update):
        keys.withColumn("_update", F.lit(update)).write.parquet(path_join(self.path, *folder, "settled", update))

    def _outweighed(self, folder):
        """Whether the updates after the first one, which holds the copy, have more rows than it."""
        first = F.col("_update").startswith(f"{0:012d}-")
        counts = self._stored(*folder, "rows", "*").agg(F.count_if(first), F.count_if(~first)).first()
        return counts[1] > counts[0]

    def _copy(self, folder):
        """Copy the current rows to a new folder and list it; returns the parts of its path."""
        number = int(folder[1].split("-")[0]) + 1 if folder else 0
        name = f"{number:012d}-{uuid.uuid4().hex}"
        self._add(["copies", name], 0, self._current(folder))
        self._list(name)
        return ["copies", name]

    def _list(self, name):
        self.spark.range(1).select(F.lit(name).alias("copy")).write.parquet(path_join(self.path, "copies", "listed", name))


class PixelArchive:
    """Pixel rows as they arrived, partitioned by arrival and month.

    Rows may be added more than once; readers remove repeats.
    """

    def __init__(self, spark, path):
        self.spark = spark
        self.path = path

    def add(self, pixels):
        """Store ``pixels`` and return the name of their arrival."""
        arrival = f"arrival-{uuid.uuid4().hex}"
        (pixels.withColumns({"arrival": F.lit(arrival), "month": F.year("date") * 100 + F.month("date")})
         .write.mode("append").partitionBy("arrival", "month").parquet(self.path))
        return arrival

    def scenes_of(self, arrival, schema):
        """All distinct rows of every scene that has a row in ``arrival``, partitioned by scene.

        Only the months of that arrival are read.  Its scenes are listed in a table of their own,
        whose size tells Spark whether they fit beside each part of the archive.
        """
        schema = StructType([*schema.fields, StructField("arrival", StringType()), StructField("month", IntegerType())])
        stored = self.spark.read.schema(schema).parquet(self.path)
        scene = ["month", *SCENE_COLUMNS]
        listed = path_join(f"{self.path}_scenes", arrival)
        stored.where(F.col("arrival") == arrival).select(*scene).distinct().write.parquet(listed)
        touched = self.spark.read.parquet(listed)
        months = [row["month"] for row in touched.select("month").distinct().collect()]
        known = stored.where(F.col("month").isin(months))
        rows = known.join(touched, scene, "left_semi").drop("arrival", "month")
        return distinct_pixels(rows, 2 + known.count() // config.PIXELS_PER_TASK)
