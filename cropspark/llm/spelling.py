"""Groups of spelling variants: words of a corpus that differ by a single letter.

Letters are hashed to a few symbols.  For each word all reduced words within one edit are
generated and looked up among the reduced words of the vocabulary; what is found is checked
on the original strings.  Generated words travel as 64-bit hashes, so their length doesn't
matter, and a collision only adds a candidate that the check rejects.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cropspark.llm.common import map_batches, stored

SYMBOLS = 8
#: Generated words held at a time.
GENERATED = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(docs, pattern=r"[a-zÀ-ÿ]+", least_length=5, least_count=3):
    """Words of all ``docs`` (text) with their number of occurrences ``n``.

    A word is a maximal match of ``pattern`` after A-Z have been lower-cased.  Null texts have none.
    """
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    words = F.regexp_extract_all(F.translate("text", capitals, capitals.lower()), F.lit(pattern), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _symbols(codes):
    """Letters (code points) as symbols from 1 to ``SYMBOLS``."""
    return (codes * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(SYMBOLS) + np.uint64(1)


def neighbourhood(words):
    """Reduced words within one edit of words of equal length, as (row, hash); first those of no edit.

    ``words`` is an array of code points with a row for each word.  An edit works both ways, so it is
    generated from one side only: letters are deleted, not inserted, and replaced by later symbols.
    """
    number, length = words.shape
    symbols = _symbols(words.astype(np.uint64))
    powers = np.cumprod(np.array([1, *[_BASE] * (length - 1)], np.uint64))
    terms = symbols * powers
    own = terms.sum(1, dtype=np.uint64)
    before = np.cumsum(terms, 1, dtype=np.uint64) - terms
    after = own[:, None] - before - terms
    shorter = before + after * _INVERSE
    # Deleting either of two equal symbols in a row gives the same word.
    row, place = np.nonzero(np.concatenate([symbols[:, 1:] != symbols[:, :-1], np.ones((number, 1), bool)], 1))
    rows, hashes = [np.arange(number), row], [own, shorter[row, place]]
    for more in range(1, SYMBOLS):
        row, place = np.nonzero(symbols + np.uint64(more) <= SYMBOLS)
        rows.append(row)
        hashes.append(own[row] + np.uint64(more) * powers[place])
    return np.concatenate(rows), np.concatenate(hashes)


def _reduced(vocabulary):
    """``vocabulary`` (word, id) as (key, id, whole): a row for each reduced word within one edit, one of them whole."""
    def run(batches):
        for batch in batches:
            words, names = batch.column("word").to_pylist(), batch.column("id").to_numpy()
            lengths = np.array([len(w) for w in words])
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                step = max(1, GENERATED // (length * SYMBOLS))
                for first in range(0, len(rows), step):
                    part = rows[first:first + step]
                    codes = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), "<u4").reshape(-1, length)
                    row, hashes = neighbourhood(codes)
                    whole = np.arange(len(row)) < len(part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), pa.array(names[part][row]), pa.array(whole)], ["key", "id", "whole"])

    return map_batches(vocabulary.select("word", "id"), run, "key long, id long, whole boolean")


def near_words(vocabulary):
    """All pairs of words of ``vocabulary`` (word, n) that differ by one inserted, deleted or replaced letter.

    Returns word, n, near and near_n, with either word of a pair once in the place of ``word``.
    """
    named = vocabulary.withColumn("id", F.xxhash64("word"))
    keyed = stored(_reduced(named), "reduced-words")
    whole = keyed.where("whole").select("key", F.col("id").alias("near_id"))
    pairs = keyed.join(whole, "key").where("not whole or id < near_id").select("id", "near_id")
    near = named.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("id").alias("near_id"))
    found = stored(pairs.join(named, "id").join(near, "near_id").where(F.levenshtein("word", "near", 1) == 1)
                   .select("word", "n", "near", "near_n"), "near-words")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def _with_roots(forms):
    """``forms`` (word, form) with ``root``, the last word that forms lead to; each step doubles its reach."""
    steps = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "form-steps")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(steps.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "form-steps")
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs, least_length=5, least_count=3, least_ratio=2):
    """The vocabulary of ``docs`` (text) with the common form of rarer spelling variants.

    Words have ``least_length`` letters and occur ``least_count`` times.  The ``form`` of a word is
    the most frequent word that differs by one letter (of equals the first in code-point order),
    if it occurs at least ``least_ratio`` times as often, else null.  Forms may have forms
    themselves; ``root`` is the last of them, or the word itself.  Also returns the number of
    occurrences ``n``, the number of near words ``n_near``, and ``form_n``, the form's own count.
    """
    vocabulary = stored(word_counts(docs, least_length=least_length, least_count=least_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = vocabulary.join(best, "word", "left")
    common = -F.col("best.less") >= least_ratio * F.col("n")
    forms = stored(known.select("word", F.when(common, F.col("best.near")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
