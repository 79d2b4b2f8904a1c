"""Near duplicates by SimHash: fingerprints, bit-sliced comparison and linked groups.

Two fingerprints within the radius agree on at least one of ``radius + 1`` blocks of
bits, so only fingerprints that share a block are compared.  A shared block that is too
common is divided by further blocks of the remaining bits, under the same guarantee.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from cropspark.llm.common import map_batches, stored, text_slices, whole_row

BITS = 64
#: Fingerprints that share a block and are compared with each other without dividing them further.
COMMON = 20_000
#: Small groups are joined to blocks of at least this size; a pair found in between is a true pair too.
LEAST_BLOCK = 512
#: Comparisons held at a time, in bits.
COMPARED = 1 << 25


def fingerprint(text, shingle_words=4, seed=42):
    """The 64-bit fingerprint of a text as an unsigned integer; 0 for a text without words.

    A-Z are lower-cased; words are parted by ASCII white space.  A bit is set if it is
    set in over half of the XXH64 hashes of the word shingles, repeats included.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs, shingle_words=4, seed=42):
    """``docs`` (doc_id, text) as doc_id, a hash of the text and ``print``, the fingerprint as a signed long."""
    def run(batches):
        for batch in text_slices(batches):
            found = [fingerprint(x or "", shingle_words, seed) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "text_hash", "print"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, print long")


def _add(counters, bits, place):
    """Add bit vectors of weight ``2 ** place`` to bit-sliced counters; the last one sticks."""
    for k in range(place, len(counters) - 1):
        counters[k], bits = counters[k] ^ bits, counters[k] & bits
    counters[-1] |= bits


def _beyond(counters, radius):
    """Lanes whose count is over ``radius``."""
    more, same = counters[-1].copy(), ~counters[-1]
    for k in range(len(counters) - 2, -1, -1):
        if radius >> k & 1:
            same &= counters[k]
        else:
            more |= same & counters[k]
            same &= ~counters[k]
    return more


def close_pairs(prints, radius):
    """Yield (i, js): the later fingerprints ``js`` within ``radius`` bits of fingerprint ``i``.

    Fingerprints are stored as bit planes, 64 of them in a machine word.  Differing bits
    are counted for all at once by carry-save adders, three planes at a time; a row is
    given up as soon as every distance in it exceeds the radius.
    """
    number = len(prints)
    lanes = -(-number // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, lanes * 64), np.uint8)
    planes[:, :number] = bits.T
    planes = np.packbits(planes, axis=1, bitorder="little").view(np.uint64)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    rows_at_once = max(1, COMPARED // (lanes * 64))
    for first in range(0, number, rows_at_once):
        rows = np.arange(first, min(number, first + rows_at_once))
        low = first // 64
        own = planes[:, low:]
        position = np.arange(low * 64, lanes * 64)
        later = (position > rows[:, None]) & (position < number)
        counters = [np.zeros((len(rows), lanes - low), np.uint64) for _ in range(max(2, int(radius).bit_length()))]
        counters.append(~np.packbits(later, axis=1, bitorder="little").view(np.uint64))
        for b in range(0, BITS, 3):
            apart = [own[k] ^ np.where(bits[rows, k], full, np.uint64(0))[:, None]
                     for k in range(b, min(b + 3, BITS))]
            if len(apart) == 3:
                x, y, z = apart
                _add(counters, x & y | (x ^ y) & z, 1)
                apart = [x ^ y ^ z]
            for x in apart:
                _add(counters, x, 0)
            if b % 12 == 9:
                alive = (_beyond(counters, radius) != full).any(1)
                if not alive.any():
                    rows = rows[:0]
                    break
                if alive.sum() < 0.7 * len(rows):
                    rows, counters = rows[alive], [x[alive] for x in counters]
        if len(rows):
            close = ~_beyond(counters, radius)
            for i, near in zip(rows, close):
                if near.any():
                    yield i, low * 64 + np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))


def spanning_links(prints, radius):
    """Links (a, b) that connect the same fingerprints as all pairs within ``radius`` would."""
    group = np.arange(len(prints))
    for i, near in close_pairs(prints, radius):
        others = np.setdiff1d(group[near], group[i])
        for other in others:
            yield prints[i], prints[near[group[near] == other][0]]
        if len(others):
            group[np.isin(group, others)] = group[i]


def _compare(radius):
    def run(batches):
        held, sizes, mark = [], 0, None

        def compared():
            found = list(spanning_links(np.unique(np.concatenate(held)), radius))
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            keys = np.stack([batch.column(0).to_numpy().astype(np.int64), batch.column(1).to_numpy()], 1)
            prints = batch.column(2).to_numpy().view(np.uint64)
            starts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *starts], [*starts, len(keys)]):
                if sizes >= LEAST_BLOCK and mark != tuple(keys[a]):
                    yield compared()
                    held, sizes = [], 0
                held.append(prints[a:b])
                sizes, mark = sizes + b - a, tuple(keys[a])
        if held:
            yield compared()

    return run


def _blocks(free, radius):
    """Masks that part the ``free`` bits of a fingerprint into ``radius + 1`` blocks."""
    places = [k for k in range(BITS) if free >> k & 1]
    return [sum(1 << k for k in part.tolist()) for part in np.array_split(places, radius + 1)]


def _signed(mask):
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links(prints, radius, levels=3):
    """Links between distinct fingerprints (column ``print``) within ``radius`` differing bits.

    All fingerprints that such links connect are connected by the links returned.
    """
    masks = {k: m for k, m in enumerate(_blocks((1 << BITS) - 1, radius))}
    rows, found = prints.select("print"), None
    for level in range(levels):
        options = F.array(*(F.struct(F.lit(k).alias("block"), F.lit(_signed(m)).cast("long").alias("mask"))
                            for k, m in masks.items()))
        if level:  # only the blocks below the one that the rows share
            options = F.filter(options, lambda x: F.floor(x["block"] / (radius + 1)) == F.col("parent"))
        keyed = (rows.withColumn("option", F.explode(options))
                 .select(F.col("option.block").alias("block"),
                         F.col("print").bitwiseAND(F.col("option.mask")).alias("bits"), "print"))
        if level < levels - 1:
            common = stored(keyed.groupBy("block", "bits").count().where(F.col("count") > COMMON)
                            .select("block", "bits"), "common-blocks")
            divided = not common.isEmpty()
        else:
            divided = False
        cold = keyed.join(common, ["block", "bits"], "left_anti") if divided else keyed
        part = map_batches(cold.select("block", "bits", "print").repartition("block", "bits")
                           .sortWithinPartitions("block", "bits"), _compare(radius), "a long, b long")
        found = part if found is None else found.unionByName(part)
        if not divided:
            break
        rows = keyed.join(common, ["block", "bits"]).select("print", F.col("block").alias("parent"))
        masks = {k * (radius + 1) + j: m | extra for k, m in masks.items()
                 for j, extra in enumerate(_blocks(~m & ((1 << BITS) - 1), radius))}
    return found.distinct()


def linked_groups(edges):
    """For each node of ``edges`` (a, b) the smallest node that it is connected to (node, root).

    Every round links all neighbours of a node to the smallest of them, first the larger
    and then the smaller neighbours, until each group is a star around its smallest node.
    """
    def directed(e):
        return e.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()

    def state(e):
        return e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = stored(directed(edges), "links")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        down = directed(large)
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        edges = stored(directed(small.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def near_duplicates(docs, shingle_words=4, radius=4, seed=42):
    """Fingerprint and group of each row of ``docs`` (doc_id, text).

    Returns doc_id, ``text_hash``, ``fingerprint`` (16 hexadecimal digits), ``component_id``,
    the smallest doc_id reachable over fingerprints that differ in at most ``radius`` bits,
    and ``group``, a fingerprint that stands for all that are linked.
    Null and empty texts have the fingerprint 0 and are linked like others.  A null
    doc_id is never a component_id unless its whole group has none.
    """
    rows = stored(fingerprints(docs, shingle_words, seed), "fingerprints")
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = linked_groups(links(distinct, radius))
    rooted = (distinct.join(groups, distinct["print"] == groups["node"], "left")
              .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(first, "root").select("print", "component_id", F.col("root").alias("group"))
    return rows.join(classes, "print").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "group")


def one_of_each(docs, shingle_words=4, radius=4, seed=42):
    """The row of ``docs`` (doc_id, text) with the smallest doc_id of each group of near duplicates.

    All columns are kept.  Of rows that share doc_id and text one stays; a row without a
    doc_id only stays if its whole group has none.
    """
    groups = near_duplicates(docs, shingle_words, radius, seed)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = groups.groupBy("group").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    rows = docs.select(whole_row(docs), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    return rows.join(first, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
