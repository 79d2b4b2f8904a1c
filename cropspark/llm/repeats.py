"""Removal of passages that an earlier document already has, word for word.

A window of 50 words always holds one whole block of 25 words if a text is cut into such
blocks from its start.  The blocks of all documents are therefore the anchors of an index,
and every rolling window of 25 words is looked up in it.  Around each hit the windows of
full length are compared by hash, which extends the hits to maximal exact repeats and
tells which document had each window first.

Texts are stored once in segments.  Between tasks only hashes and positions travel,
packed into one row for each segment and part of the hash range.
"""

import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from cropspark.llm.common import map_batches, new_folder, open_folder, stored, text_slices

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Documents without an id come after all others.
_LAST = np.iinfo(np.int64).max

WINDOWS = "part int, segment string, hashes binary, places binary, owners binary, anchors binary"
PLACES = "segment string, places binary"


def _write_segments(docs, folder):
    """Store ``docs`` (doc_id, text) as files of bounded size; returns their names."""
    def write(batches):
        where, path = open_folder(folder)
        where.create_dir(path, recursive=True)
        for batch in text_slices(batches):
            name = uuid.uuid4().hex
            with where.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(
                    out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
                file.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["segment"])

    return stored(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), write, "segment string"), "segments")


class _Segment:
    """The words of a stored segment, one document after another."""

    def __init__(self, folder, name):
        where, path = open_folder(folder)
        with where.open_input_file(f"{path}/{name}") as file:
            table = pa.ipc.open_file(file).read_all()
        self.ids = table.column("doc_id").combine_chunks()
        self.words = [(x or "").encode("utf-8").split() for x in table.column("text").to_pylist()]
        self.sizes = np.array([len(x) for x in self.words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.order = self.ids.fill_null(_LAST).to_numpy(zero_copy_only=False)

    def windows(self, width):
        """Start, document and hash of every window of ``width`` words."""
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for doc in self.words for w in doc), np.uint64, self.sizes.sum())
        number = np.maximum(self.sizes - width + 1, 0)
        doc = np.repeat(np.arange(len(number)), number)
        start = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number) + self.starts[doc]
        powers = np.cumprod(np.full(len(hashes) + 1, _BASE))
        inverse = np.cumprod(np.full(len(hashes) + 1, np.uint64(pow(int(_BASE), -1, 1 << 64))))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
        found = (sums[start + width] - sums[start]) * inverse[start]
        found = (found ^ found >> np.uint64(31)) * _MIX
        return start, doc, found ^ found >> np.uint64(29)


def _pack(places):
    """Ascending positions as differences, low bytes first so that they compress well."""
    steps = np.diff(places, prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data):
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


def _dealt(name, parts, start, hashes, kind, owners=None, anchors=None):
    """One row for each part of the hash range that has windows of a segment."""
    part = ((hashes >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for p in np.flatnonzero(np.diff(bounds)).tolist():
        own = order[bounds[p]:bounds[p + 1]]
        aligned = np.flatnonzero(anchors[own]) if anchors is not None else None
        named = own if aligned is None else own[aligned]
        rows.append((p, name, hashes[own].astype(kind).tobytes(), _pack(start[own]),
                     owners[named].astype("<i8").tobytes(), b"" if aligned is None else _pack(aligned)))
    columns = zip(*rows) if rows else [[]] * 6
    kinds = (pa.int32(), pa.string(), *[pa.binary()] * 4)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)],
                                      ["part", "segment", "hashes", "places", "owners", "anchors"])


def _found(rows, flags):
    """The flagged positions of each row."""
    for row, flag in zip(rows, flags):
        if flag.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["segment"]]), pa.array([_pack(_unpack(row["places"])[flag])], pa.binary())],
                ["segment", "places"])


def _anchored(batches):
    """Windows of one part that equal an anchor of another document, or an unaligned one of any."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    hashes = [np.frombuffer(row["hashes"], "<u4") for row in rows]
    anchors = [_unpack(row["anchors"]) for row in rows]
    known = np.concatenate([h[a] for h, a in zip(hashes, anchors)])
    owners = np.concatenate([np.frombuffer(row["owners"], "<i8") for row in rows])
    if not len(known):
        return
    order = np.argsort(known, kind="stable")
    index, firsts = np.unique(known[order], return_index=True)
    shared = np.minimum.reduceat(owners[order], firsts) != np.maximum.reduceat(owners[order], firsts)

    def flag(own, aligned):
        at = np.minimum(np.searchsorted(index, own), len(index) - 1)
        hit = index[at] == own
        hit[aligned] &= shared[at[aligned]]
        return hit

    yield from _found(rows, map(flag, hashes, anchors))


def _had_before(batches):
    """Windows of one part that start in a document with a smaller id too."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    hashes = [np.frombuffer(row["hashes"], "<u8") for row in rows]
    owners = [np.frombuffer(row["owners"], "<i8") for row in rows]
    _, place = np.unique(np.concatenate(hashes), return_inverse=True)
    least = np.full(place.max() + 1, _LAST)
    np.minimum.at(least, place, np.concatenate(owners))
    later = least[place] < np.concatenate(owners)
    yield from _found(rows, np.split(later, np.cumsum([len(x) for x in hashes])[:-1]))


def without_repeats(docs, width=50):
    """``docs`` (doc_id, text) without words that a document with a smaller doc_id has.

    A word goes if it lies in a window of ``width`` words that also starts in such a
    document.  Returns doc_id, ``text`` (the words left, joined by one space), ``n_words``
    and ``n_removed``.  Null texts have no words.  Rows of equal doc_id do not remove each
    other's words, and a null doc_id counts as the largest.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = (width + 1) // 2
    folder = new_folder(spark, "segments")
    segments = _write_segments(docs, folder)

    def probes(batches):
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            segment = _Segment(folder, name)
            start, doc, hashes = segment.windows(block)
            anchors = (start - segment.starts[doc]) % block == 0
            yield _dealt(name, parts, start, hashes, "<u4", segment.order[doc], anchors)

    def candidates(batches):
        for row in (x for batch in batches for x in batch.to_pylist()):
            segment = _Segment(folder, row["segment"])
            start, doc, hashes = segment.windows(width)
            hits = np.zeros(segment.sizes.sum() + 1, np.int64)
            for places in row["places"]:
                hits[_unpack(places) + 1] = 1
            hits = np.cumsum(hits)
            near = hits[start + width - block + 1] > hits[start]
            yield _dealt(row["segment"], parts, start[near], hashes[near], "<u8", segment.order[doc[near]])

    def cleaned(batches):
        for row in (x for batch in batches for x in batch.to_pylist()):
            segment = _Segment(folder, row["segment"])
            edges = np.zeros(segment.sizes.sum() + 1, np.int64)
            for places in row["places"] or ():
                at = _unpack(places)
                edges[at] += 1
                edges[at + width] -= 1
            gone = np.cumsum(edges) > 0
            texts, removed = [], []
            for words, first in zip(segment.words, segment.starts.tolist()):
                own = gone[first:first + len(words)]
                removed.append(int(own.sum()))
                texts.append(b" ".join([w for w, x in zip(words, own.tolist()) if not x] if removed[-1] else words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays([segment.ids, pa.array(texts, pa.string()), pa.array(segment.sizes),
                                              pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    def by_segment(windows, function):
        found = map_batches(windows.repartitionById(parts, "part"), function, PLACES)
        return found.groupBy("segment").agg(F.collect_list("places").alias("places"))

    spread = segments.repartition(parts)
    hits = by_segment(map_batches(spread, probes, WINDOWS), _anchored)
    repeated = by_segment(map_batches(hits, candidates, WINDOWS), _had_before)
    return map_batches(segments.join(repeated.hint("merge"), "segment", "left").select("segment", "places"), cleaned,
                       "doc_id long, text string, n_words long, n_removed long")
