"""Token-id files: flat unsigned integers with 64-bit document offsets, memory-mapped.

A data set is a folder of parts in ascending document order.  Each part has
``.ids`` (ids of all its documents, 16 bits each if the vocabulary allows, else 32),
``.offsets`` (64-bit start of each document in the part, and the end) and ``.docs``
(64-bit document ids).  A ``manifest`` table lists the parts that count; the place
of a part in the whole data set is the sum of the tokens before it.
"""

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Window
from pyspark.sql import functions as F

from cropspark.llm.common import map_batches, open_folder, text_slices
from cropspark.llm.encoding import CHARS, encoder
from cropspark.session import path_join

#: Stands for a missing document id in the ``.docs`` files.
NO_ID = np.iinfo(np.int64).min

MANIFEST = "part int, stem string, width int, n_docs long, n_tokens long"


def write_token_files(docs, folder, spec, end_id):
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending doc_id order.

    Every document is followed by ``end_id``; a null text counts as empty and a null
    doc_id comes first.  Rows that repeat an id are all written.  Tasks write files of
    their own and only the manifest, committed at the end, makes them count, so a
    repeated task does no harm.  Returns the manifest.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(spec)

    def write(batches):
        from pyspark import TaskContext

        tool = encoder(shared.value)
        width = 2 if max(tool.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        where, path = open_folder(folder)
        stem, part, ids, total = uuid.uuid4().hex, TaskContext.get().partitionId(), None, 0
        offsets, names = [np.zeros(1, "<i8")], []
        for batch in text_slices(batches, chars=CHARS):
            if ids is None:
                where.create_dir(path, recursive=True)
                ids = where.open_output_stream(f"{path}/{stem}.ids")
            found = tool.encode([x or "" for x in batch.column("text").to_pylist()])
            ids.write(np.frombuffer(end.join([*found, b""]), "<u4").astype(f"<u{width}").tobytes())
            offsets.append(total + np.cumsum([len(x) // 4 + 1 for x in found], dtype="<i8"))
            names.append(batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy())
            total = int(offsets[-1][-1])
        if ids is None:
            return
        ids.close()
        for kind, arrays in (("offsets", offsets), ("docs", names)):
            with where.open_output_stream(f"{path}/{stem}.{kind}") as out:
                out.write(np.concatenate(arrays).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "stem": stem, "width": width, "n_docs": sum(map(len, names)), "n_tokens": total}],
            pa.schema([("part", pa.int32()), ("stem", pa.string()), ("width", pa.int32()),
                       ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    manifest = path_join(folder, "manifest")
    map_batches(ordered, write, MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def _mapped(where, path, kind):
    info = where.get_file_info(path)
    if isinstance(where, fs.LocalFileSystem) and info.size:
        return np.memmap(path, kind, "r")
    with where.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark, folder):
    """One row per document of a data set, read from its files.

    ``start`` is the number of ids before the document in the whole data set,
    ``n_tokens`` its length with the end id, ``ids_crc32`` the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(MANIFEST).parquet(path_join(folder, "manifest"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def digest(batches):
        where, path = open_folder(folder)
        for batch in batches:
            for part in batch.to_pylist():
                stem = f"{path}/{part['stem']}"
                ids = _mapped(where, f"{stem}.ids", f"<u{part['width']}")
                offsets = _mapped(where, f"{stem}.offsets", "<i8")
                names = _mapped(where, f"{stem}.docs", "<i8")
                for first in range(0, len(names), 10_000):
                    at = np.asarray(offsets[first:first + 10_001])
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:-1], at[1:])]
                    own = np.asarray(names[first:first + 10_000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NO_ID), pa.array(at[:-1] + part["base"]),
                         pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = parts.repartition(spark.sparkContext.defaultParallelism * 4, "part")
    return map_batches(spread, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
