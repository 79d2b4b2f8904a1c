"""Best-fit packing of tokenized documents into sequences of a fixed length.

All documents are packed at once, in rounds.  A round sorts documents and gaps by size
over all partitions and sweeps them: each gap takes the longest document that fits and
that no tighter gap takes.  Where a gap is promised to several documents, the longest
come first.  Then the gaps shrink, and the documents left go on to the next round.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropspark.llm.common import map_batches, stored, text_slices, unused_name
from cropspark.llm.encoding import CHARS, encoder


def token_pieces(docs, spec, capacity, end_id):
    """Pieces of at most ``capacity`` tokens of each document (doc_id, text) and its end id.

    ``ids`` holds the token ids of a piece as little-endian unsigned 32-bit integers.
    Only longer documents are cut; all their pieces but the first are full.  A null text
    counts as empty and gives one piece with the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def cut(batches):
        tool, end = encoder(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches, chars=CHARS):
            rows = []
            names = batch.column("doc_id").to_pylist()
            for name, ids in zip(names, tool.encode([x or "" for x in batch.column("text").to_pylist()])):
                ids += end
                total = len(ids) // 4
                bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(name, k, a, b - a, ids[4 * a:4 * b])
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return map_batches(docs.select("doc_id", "text"), cut,
                       "doc_id long, piece int, start long, length long, ids binary")


def _levels(batches):
    """Number of documents that wait for a gap at each row of a sorted partition, counted from its start.

    A gap gets the number before it takes one.
    """
    waiting = 0
    for batch in batches:
        gap = batch.column("gap").to_numpy(zero_copy_only=False)
        after = waiting + np.cumsum(np.where(gap, -1, 1))
        waiting = int(after[-1]) if len(after) else waiting
        yield batch.append_column("level", pa.array(after + gap, pa.int64()))


def sweep(rows):
    """Match documents with gaps among ``rows`` (id, size, gap, free): pairs (id, size, sequence, free).

    From the smallest size up, documents wait in a stack and each gap takes the last one,
    the longest that fits.  A gap takes the document that raised the stack to the level
    at which the gap finds it, so the two are neighbours among the rows of that level.  A
    level is crossed at most twice at each size, which bounds its rows.
    """
    ordered = rows.repartitionByRange("size", "gap", "id").sortWithinPartitions("size", "gap", "id")
    found = stored(map_batches(ordered, _levels, "id long, size long, gap boolean, free long, level long")
                   .withColumn("part", F.spark_partition_id()), "sweep")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = found.groupBy("part").agg(F.sum(F.when(F.col("gap"), -1).otherwise(1)).alias("rise")).select(
        "part", F.coalesce(F.sum("rise").over(earlier), F.lit(0)).alias("base"))  # one row per partition
    level = Window.partitionBy(F.col("level") + F.col("base")).orderBy("size", "gap")
    following = F.lead(F.struct("gap", "id", "free")).over(level)
    return (found.join(F.broadcast(bases), "part").withColumn("next", following)
            .where(~F.col("gap") & F.col("next.gap"))
            .select("id", "size", F.col("next.id").alias("sequence"), F.col("next.free").alias("free")))


def best_fit(items, capacity):
    """Give each of ``items`` (id, size) a sequence; returns places (id, size, sequence) and the number of sequences.

    Sequences are opened for items that fit into no gap, as many as their tokens fill.
    Where items are many to a gap, a gap offers several places: its whole width, half of
    it, a third and so on.  Of the items that come, the longest stay while there is room.
    Only the numbers of items and gaps of each size reach the driver.
    """
    spark = items.sparkSession
    state = items.select("id", "size", F.lit(False).alias("gap"))
    rounds, opened = [], 0
    longest_first = Window.partitionBy("sequence").orderBy(F.desc("size"), "id")
    while True:
        counts = {(r["gap"], r["size"]): r["count"] for r in state.groupBy("gap", "size").count().collect()}
        left = {size: n for (gap, size), n in counts.items() if not gap}
        if not left:
            break
        widest = max((size for gap, size in counts if gap), default=0)
        fresh = -(-sum(size * n for size, n in left.items() if size > widest) // capacity)
        state = state.where(~F.col("gap") | (F.col("size") >= min(left))).union(
            spark.range(opened, opened + fresh).select("id", F.lit(capacity).cast("long"), F.lit(True)))
        opened += fresh
        gaps = fresh + sum(n for (gap, size), n in counts.items() if gap and size >= min(left))
        offers = F.when(F.col("gap"), max(1, sum(left.values()) // gaps // 2)).otherwise(1)
        rows = (state.select("id", "gap", F.col("size").alias("free"), F.explode(F.sequence(F.lit(1), offers)).alias("share"))
                .select("id", F.floor(F.col("free") / F.col("share")).alias("size"), "gap", "free")
                .where(F.col("size") >= min(left)))
        placed = stored(sweep(rows).withColumn("filled", F.sum("size").over(longest_first))
                        .where(F.col("filled") <= F.col("free")).select("id", "size", "sequence"), "places")
        rounds.append(placed)
        taken = placed.select("id", F.lit(False).alias("gap"), F.col("size").alias("taken")).union(
            placed.groupBy("sequence").agg(F.lit(True), F.sum("size")))
        rest = F.col("size") - F.coalesce("taken", F.lit(0))
        state = stored(state.join(taken, ["id", "gap"], "left").select("id", rest.alias("size"), "gap")
                       .where(F.col("size") > 0), "gaps")
    if not rounds:
        return items.select("id", "size", F.lit(0).cast("long").alias("sequence")), 0
    return reduce(DataFrame.union, rounds), opened


def pack(pieces, capacity):
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` from 1 up to ``capacity``.

    A piece that fills a sequence has it to itself.  The other columns stay as they are,
    and must not be called ``sequence_id`` or ``offset``.
    """
    row = unused_name(pieces, "_row")
    pieces = stored(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces", compression="zstd")
    short = pieces.where(F.col("length") < capacity)
    places, opened = best_fit(short.select(F.col(row).alias("id"), F.col("length").cast("long").alias("size")), capacity)
    before = Window.partitionBy("sequence").orderBy(F.desc("size"), "id").rowsBetween(Window.unboundedPreceding, -1)
    places = places.select(F.col("id").alias(row), F.col("sequence").alias("sequence_id"),
                           F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    full = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col(row) + opened, "offset": F.lit(0).cast("long")})
    return short.join(places, row).unionByName(full).drop(row)


def pack_documents(docs, spec, capacity=1024, end_id=2):
    """Tokenize ``docs`` (doc_id, text) and pack their pieces, with their token ids, into sequences.

    The ids of a sequence are those of its pieces, joined in the order of ``offset``.
    """
    return pack(token_pieces(docs, spec, capacity, end_id), capacity)
