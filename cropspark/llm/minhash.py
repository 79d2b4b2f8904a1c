"""Near duplicates by MinHash: documents whose sets of word shingles overlap in most of their members.

A signature holds the minima of many universal hash functions over a set.  It is cut into
bands, and only documents that agree on a whole band are compared: first by their
signatures, then by the sets themselves.  A common band is not expanded into pairs.  Its
members are compared with one of them, and later only with members that are not yet linked
to them in some way.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from cropspark.llm.common import map_batches, stored, text_slices
from cropspark.llm.simhash import linked_groups

#: 40 bands of 5 minima: two sets that share 80 % miss each other once in eight million times.
BANDS, ROWS = 40, 5
#: Shingles whose hashes are computed at a time.
HASHED = 256
#: Rounds in which the members of each common band are compared with one of them.
ROUNDS = 2
#: Shingles of either side of a comparison in one task.
COMPARED = 2_000_000

_DRAWN = np.random.default_rng(20240701).integers(0, 1 << 64, (3, BANDS * ROWS), np.uint64)
_FACTORS, _SHIFTS, _WEIGHTS = _DRAWN | np.array([[1], [0], [1]], np.uint64)


def _mixed(x):
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _minima(shingles):
    """The least value of each hash function ``factor * x + shift`` modulo 2 ** 64 over the shingles."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for first in range(0, len(shingles), HASHED):
        values = _FACTORS[:, None] * shingles[first:first + HASHED] + _SHIFTS[:, None]
        np.minimum(least, values.min(1), out=least)
    return least


def _shingle_sets(batch, shingle_words):
    """The distinct shingles of each text as sorted 64-bit hashes."""
    texts = [(x or "").encode("utf-8").lower().split() for x in batch.column("text").to_pylist()]
    words = pa.array([w for x in texts for w in x], pa.binary()).dictionary_encode()
    known = np.array([xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    hashes, first = known[words.indices.to_numpy()] if len(known) else known, 0
    for text in texts:
        own = hashes[first:first + len(text)]
        first += len(text)
        size = min(shingle_words, len(own))
        joined = np.full(len(own) - size + 1 if size else 0, size, np.uint64)
        for k in range(size):
            joined = _mixed(joined + own[k:len(own) - size + 1 + k])
        yield np.unique(joined)


def sketches(docs, shingle_words=2):
    """Size and digest of the shingle set of each row of ``docs`` (doc_id, text), its signature and bands.

    A-Z are lower-cased and words are parted by ASCII white space.  A text with fewer words
    than a shingle has one shingle of all its words; one without words has an empty set and nulls.
    """
    def run(batches):
        for batch in text_slices(batches):
            rows = []
            for shingles in _shingle_sets(batch, shingle_words):
                if not len(shingles):
                    rows.append((None, 0, None, None))
                    continue
                least = _minima(shingles)
                bands = _mixed((least * _WEIGHTS).reshape(BANDS, ROWS).sum(1, dtype=np.uint64))
                rows.append((xxhash.xxh3_128_digest(shingles.tobytes()), len(shingles), bands.view(np.int64),
                             (least >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            kinds = (pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*rows), kinds))],
                ["doc_id", "digest", "n_shingles", "bands", "signature"])

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                       "digest binary, n_shingles long, bands array<long>, signature array<int>")


def _sets_of(ids, docs, shingle_words):
    """The shingle sets of the documents in ``ids`` (doc_id), stored so that Spark knows their size."""
    def run(batches):
        for batch in text_slices(batches):
            sets = [x.view(np.int64) for x in _shingle_sets(batch, shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    named = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return stored(map_batches(named, run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>"), "sets")


def _ids(pairs):
    """The documents in ``pairs``, stored so that Spark knows their number before it joins them with texts."""
    return stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")


def _attached(pairs, rows, *columns):
    """``pairs`` (a, b) with columns of either document's row."""
    for side in ("a", "b"):
        own = rows.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))
        pairs = pairs.join(own, side)
    return pairs


def _confirmed(pairs, rows, sets_of, percent):
    """The ``pairs`` (a, b) of documents whose sets share at least ``percent`` of their union.

    All but one such pair in a billion agree in more places of their signatures than is asked for here.
    """
    share = percent / 100
    least = BANDS * ROWS * share - 6 * (BANDS * ROWS * share * (1 - share)) ** 0.5
    rows = stored(rows.join(_ids(pairs), "doc_id", "left_semi").select("doc_id", "n_shingles", "signature"), "signatures")
    agreeing = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda x: x))
    likely = stored(_attached(pairs, rows, "n_shingles", "signature")
                    .where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
                    .where(agreeing >= least).select("a", "b"), "likely-pairs")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return _attached(likely, sets_of(_ids(likely)), "shingles").where(100 * common >= percent * union).select("a", "b")


def _pivots(members, seed):
    """One member of each band, the same for many bands."""
    order = F.struct(F.xxhash64("node", F.lit(seed)).alias("h"), "node", "group")
    return members.groupBy("band").agg(F.min(order).alias("pivot")).select(
        "band", F.col("pivot.node").alias("pivot"), F.col("pivot.group").alias("pivot_group"))


def _overlap_counts(some, others):
    """For each array of ``some``, how many of its members each array of ``others`` has."""
    values, places = np.unique(np.concatenate(others), return_inverse=True)
    order = np.argsort(places, kind="stable")
    owners = np.repeat(np.arange(len(others)), [len(x) for x in others])[order]
    starts = np.searchsorted(places[order], np.arange(len(values) + 1))
    for own in some:
        at = np.minimum(np.searchsorted(values, own), len(values) - 1)
        at = at[values[at] == own]
        number = starts[at + 1] - starts[at]
        within = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        yield np.bincount(owners[np.repeat(starts[at], number) + within], minlength=len(others))


def _compare_cells(percent):
    def links(rows):
        """A link from each document in doubt to each group that has a similar one."""
        doubtful, others = ([x for x in rows if x["doubtful"] == y] for y in (True, False))
        if not doubtful or not others:
            return
        groups = np.array([x["group"] for x in others])
        sizes = np.array([len(x["shingles"]) for x in others])
        for row, common in zip(doubtful, _overlap_counts(*([np.array(x["shingles"]) for x in y] for y in (doubtful, others)))):
            near = np.flatnonzero((100 * common >= percent * (len(row["shingles"]) + sizes - common)) & (groups != row["group"]))
            for place in near[np.unique(groups[near], return_index=True)[1]].tolist():
                yield row["node"], others[place]["node"]

    def run(batches):
        held, mark = [], None
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in ("pivot", "part", "other_part"))))
            for i, key in enumerate(keys):
                if key != mark:
                    yield from packed(held)
                    held, mark = [], key
                held.append({k: batch.column(k)[i].values.to_numpy() if k == "shingles" else batch.column(k)[i].as_py()
                             for k in ("node", "group", "doubtful", "shingles")})
        yield from packed(held)

    def packed(held):
        found = np.array(list(links(held)), np.int64).reshape(-1, 2)
        if len(found):
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return run


def _remaining_links(members, sets_of, percent):
    """Links between groups that share a band, from a comparison of all documents in doubt.

    Bands with the same pivot form a cell.  Its largest group is not compared within itself;
    every other document is compared with the whole cell.  Tasks compare parts of a cell with
    bounded numbers of shingles and return links only, not pairs.
    """
    cells = members.join(_pivots(members, ROUNDS), "band").select("pivot", "node", "group").distinct()
    own = sets_of(stored(cells.select(F.col("node").alias("doc_id")).distinct(), "ids")).select(
        F.col("doc_id").alias("node"), F.size("shingles").alias("n_shingles"), "shingles")
    cells = stored(cells.join(own, "node"), "cells")
    sizes = cells.groupBy("pivot", "group").agg(F.sum("n_shingles").alias("n")).groupBy("pivot").agg(
        F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n"))
    parts = sizes.select("pivot", F.col("main.group").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / COMPARED).alias("parts"),
                         F.ceil(F.col("n") / COMPARED).alias("other_parts")).where("parts > 0")
    cells = cells.join(parts, "pivot")

    def dealt(rows, doubtful, own, other):
        place = F.pmod(F.xxhash64("node"), F.col(f"{own}s")).cast("long").alias(own)
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other)
        return rows.select("pivot", "node", "group", "shingles", F.lit(doubtful).alias("doubtful"), place, copies)

    rows = dealt(cells.where("group != main"), True, "part", "other_part").unionByName(dealt(cells, False, "other_part", "part"))
    key = ["pivot", "part", "other_part"]
    return map_batches(rows.repartition(*key).sortWithinPartitions(*key), _compare_cells(percent), "a long, b long")


def similar_groups(classes, rows, sets_of, percent=80):
    """The smallest node that each linked document is connected to (node, root).

    ``classes`` has one row (node, bands) for each distinct set, ``rows`` are those of
    :func:`sketches`, and ``sets_of`` gives the sets of the documents in a table of ids.
    """
    members = classes.select("node", F.explode("bands").alias("band"))
    common = stored(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band"), "common-bands")
    members = stored(members.join(common, "band").withColumn("group", F.col("node")), "band-members")
    links = None
    for number in range(ROUNDS + 1):
        if number < ROUNDS:
            near = members.join(_pivots(members, number), "band").where("group != pivot_group").select(
                F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
            found = _confirmed(stored(near.distinct(), "pairs"), rows, sets_of, percent)
        else:
            found = _remaining_links(members, sets_of, percent)
        groups = linked_groups(found if links is None else links.unionByName(found))
        if number == ROUNDS:
            break
        links = groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
        placed = members.drop("group").join(groups, "node", "left").select("band", "node", F.coalesce("root", "node").alias("group"))
        # In a band of two, both have been compared.
        split = placed.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.count("*").alias("n"))
        members = stored(placed.join(split.where("x != y and n > 2").select("band"), "band"), "open-bands")
        if members.isEmpty():
            break
    return groups


def similar_documents(docs, shingle_words=2, percent=80):
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets share ``percent`` of their union.

    Returns doc_id, ``n_shingles``, the size of the set, and ``component_id``, the smallest
    doc_id that links reach.  Documents with equal sets are compared once.  Texts without words
    are linked with nothing.  Rows that share a doc_id count as one document; a row without a
    doc_id belongs to the group of a document with the same set, or to none (null).
    """
    rows = stored(sketches(docs, shingle_words), "sketches")
    classes = stored(rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "distinct-sets")
    groups = similar_groups(classes.where("node is not null"), rows, lambda ids: _sets_of(ids, docs, shingle_words), percent)
    placed = classes.join(groups, "node", "left").select("digest", F.coalesce("root", "node").alias("component"))
    return rows.select("doc_id", "digest", "n_shingles").join(placed, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
