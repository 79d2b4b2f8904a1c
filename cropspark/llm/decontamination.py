"""Search for benchmark items inside training documents.

An item counts as leaked if a document holds at least a given share of its distinct word
shingles, however long the document is.  Items are partitioned by size.  The shingles of
an item are ordered by hash and the smallest are its sketch, of a length that suits the
size class: a document with the asked share of an item's shingles must hold one of its
sketch.  Only such pairs are then compared by all their shingles.  An item with fewer
words than a shingle is searched for as a whole, among the runs of as many words.
"""

from pyspark.sql import functions as F

from cropspark.llm.common import bind, stored, whole_row

#: Rows of sketches or candidate pairs that are sent to every executor at a time (up to 32 bytes each).
BLOCK_ROWS = 1_000_000


def _words(text):
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _per_shingle(text, size, function):
    """``function(words, i)`` for each shingle start; a shorter text has one shingle of all its words."""
    def over(words):
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: function(words, i)))

    return bind(_words(text), over)


def _shingles(text, size):
    """Distinct shingles as strings."""
    return F.array_distinct(_per_shingle(text, size, lambda words, i: F.array_join(F.slice(words, i + 1, size), " ")))


def _hashes(text, size):
    return _per_shingle(text, size, lambda words, i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))


def _missing(n, share):
    """Shingles that an item of ``n`` may lack and still count as contained."""
    return n - F.ceil(F.round(n * F.lit(share), 6))


def item_sketches(items, share=0.8, size=5):
    """Sketch hashes of ``items`` (item_id, text) with the item's size class and ``n_words``, up to ``size``.

    A class holds items with up to twice the shingles of its smallest, and its sketches
    are as long as its largest member needs.
    """
    rows = items.select("item_id", F.least(F.size(_words("text")), F.lit(size)).alias("n_words"),
                        F.array_sort(F.array_distinct(_hashes("text", size))).alias("hashes"))
    n = F.size("hashes")
    return (rows.where(n > 0).withColumn("size_class", F.floor(F.log2(n)).cast("int"))
            .withColumn("largest", F.pow(F.lit(2), F.col("size_class") + 1) - 1)
            .select("item_id", "size_class", "n_words",
                    F.explode(F.slice("hashes", 1, (_missing(F.col("largest"), share) + 1).cast("int"))).alias("hash")))


def _phrase(text):
    """The words of ``text`` with a space around each."""
    return F.concat(F.lit(" "), F.array_join(_words(text), " "), F.lit(" "))


def contained_items(docs, items, share=0.8, size=5):
    """Pairs of a document of ``docs`` (doc_id, text) and an item (item_id, text) that it contains.

    Words are runs of letters and digits in lower case.  Returns doc_id, ``text_hash``
    (tells rows of one doc_id apart), item_id and ``containment``, the share of the
    item's shingles found; an item with fewer than ``size`` words must occur whole.
    Null texts and texts without words contain nothing and are contained in nothing;
    repeated rows give one pair.
    """
    sketches = stored(item_sketches(items, share, size), "item-sketches")
    blocks = max(1, -(-sketches.count() // BLOCK_ROWS))
    short = [r["n_words"] for r in sketches.where(F.col("n_words") < size).select("n_words").distinct().collect()]
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    runs = [F.array_distinct(_hashes("text", n)).alias(f"runs_{n}") for n in short]
    probes = (named.select("doc_id", "text_hash", _hashes("text", size).alias("hashes"), *runs)
              .select("doc_id", "text_hash", F.size("hashes").alias("n_shingles"),
                      F.explode(F.concat("hashes", *(f"runs_{n}" for n in short))).alias("hash")))
    hits = None
    for block in range(blocks):
        part = sketches.where(F.pmod("hash", F.lit(blocks)) == block)
        large_enough = F.col("n_shingles") >= F.pow(F.lit(2), "size_class") * share
        found = probes.join(F.broadcast(part), "hash").where(large_enough).select("doc_id", "text_hash", "item_id")
        hits = found if hits is None else hits.unionByName(found)
    pairs = stored(hits.distinct(), "item-candidates")
    few = pairs.count() <= BLOCK_ROWS
    candidates = pairs.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "item_id")
    texts = named.join(F.broadcast(candidates) if few else candidates,
                       F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")))
    wanted = (items.select("item_id", _shingles("text", size).alias("wanted"),
                           F.when(F.size(_words("text")) < size, _phrase("text")).alias("phrase"))
              .where(F.size("wanted") > 0))
    common = (F.when(F.col("phrase").isNotNull(), F.contains(_phrase("text"), F.col("phrase")).cast("int"))
              .otherwise(F.size(F.array_intersect("wanted", _shingles("text", size)))))
    return (texts.join(wanted, "item_id")
            .select("doc_id", "text_hash", "item_id", (common / F.size("wanted")).alias("containment"))
            .where(F.round("containment", 6) >= share)
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("containment").alias("containment")))


def without_leaks(docs, items, share=0.8, size=5):
    """The rows of ``docs`` that contain none of the ``items``; all columns are kept."""
    leaks = contained_items(docs, items, share, size).select(
        F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct()
    rows = docs.select(whole_row(docs), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("leak_id")) & (F.col("text_hash") == F.col("leak_hash"))
    return rows.join(leaks, same, "left_anti").select("row.*")
