"""Quality rules learned from labelled text statistics.

A decision list is grown by sequential covering: a rule is a conjunction of thresholds
that singles out rejected documents; it is grown on one part of the labelled rows, pruned
on another, and the rows that it covers are set aside before the next rule is grown.  The
list becomes one conditional Spark expression.
"""

import math

from pyspark.sql import functions as F

from cropspark.llm.common import bind, stored

SPACE = r"\x20\x09-\x0D"

#: What rules may test, as expressions of the statistics.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
}


def _repeated_words(words):
    """Words in windows of three that occur twice or more in an array of words."""
    def hashes(w):
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))

    def repeated(ordered):
        same = F.filter(ordered, lambda x, k: (x["h"] == F.get(ordered, k - 1)["h"]) | (x["h"] == F.get(ordered, k + 1)["h"]))
        return F.array_sort(F.transform(same, lambda x: x["i"]))

    def covered(places):
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

    return F.when(F.size(words) < 4, 0).otherwise(bind(bind(F.array_sort(hashes(words)), repeated), covered))


def text_statistics(docs):
    """Counts over the whole text of each row of ``docs`` (doc_id, text); null texts have none.

    Words are parted by ASCII white space.  ``n_repeat_words`` counts the words in windows of
    three words found twice or more, ``n_dup_lines`` lines with a word that equal an earlier one.
    """
    text = F.coalesce("text", F.lit(""))

    def count(pattern):
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    def of_words(words):
        return F.struct(F.size(words).cast("long").alias("n"), _repeated_words(words).cast("long").alias("repeated"))

    def of_lines(lines):
        return F.struct(F.size(lines).cast("long").alias("n"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("repeated"))

    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{SPACE}]"))
    return docs.select(
        "doc_id", bind(F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0)), of_words).alias("words"),
        bind(lines, of_lines).alias("lines"), (F.length(text) - count(f"[{SPACE}]")).alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"), count(r"\p{Lu}").alias("n_capitals"),
        count("!").alias("n_exclamations"), count("[0-9]").alias("n_digits"),
    ).select("doc_id", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", F.col("lines.repeated").alias("n_dup_lines"),
             F.col("words.repeated").alias("n_repeat_words"), F.col("lines.n").alias("n_lines"),
             "n_capitals", "n_exclamations", "n_digits")


def _gain(bad, good, bad_before, good_before):
    """Information gained about bad rows by a narrower condition."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _best_test(counts, barred=()):
    """The test (feature, at or above, level) with the most gain in the growing rows, and what it leaves.

    ``counts`` has (pruning, feature, level): (bad, good).  The second result is a pair of
    (bad, good), for the growing and the pruning rows.  Tests in ``barred``, without their levels,
    are left out.
    """
    best = (0.0, None, None)
    for feature in sorted({key[1] for key in counts}):
        own = {key: n for key, n in counts.items() if key[1] == feature}
        for level in sorted({key[2] for key in own} | {key[2] + 1 for key in own}):
            for above in (True, False):
                if (feature, above) in barred:
                    continue
                left = [tuple(sum(n[c] for key, n in own.items() if key[0] == part and (key[2] >= level) == above)
                              for c in (0, 1)) for part in (False, True)]
                before = [sum(n[c] for key, n in own.items() if not key[0]) for c in (0, 1)]
                best = max(best, (_gain(*left[0], *before), (feature, above, level), left), key=lambda x: x[0])
    return best[1:]


def _holds(tests):
    condition = F.lit(True)
    for feature, above, level in tests:
        value = F.get("levels", feature)
        condition &= value >= level if above else value < level
    return condition


def _grow_rule(rows, most_tests, barred):
    """Tests of one rule after pruning, and the (bad, good) rows that it covers in either part.

    The first test is none of those in ``barred``.
    """
    tests, found = [], []
    while len(tests) < most_tests:
        table = (rows.where(_holds(tests)).select("pruning", "bad", F.posexplode("levels").alias("feature", "level"))
                 .groupBy("pruning", "feature", "level").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect())
        test, left = _best_test({(r["pruning"], r["feature"], r["level"]): (r["bad"], r["n"] - r["bad"]) for r in table}, () if tests else barred)
        if test is None:
            break
        tests.append(test)
        found.append(left)
        if not left[0][1]:
            break
    if not tests:
        return [], None
    worth = [(bad - good) / max(bad + good, 1) for _, (bad, good) in found]
    kept = worth.index(max(worth)) + 1
    return tests[:kept], found[kept - 1]


def learn_rules(statistics, labels, most_rules=8, most_tests=3, thresholds=20, precision=0.9, least_rows=3):
    """Learn rules that reject documents, from all ``labels`` (doc_id, quality 0 or 1).

    A rule is a list of tests (feature, whether at or above, threshold).  A pruned rule must be
    reject ``least_rows`` labelled rows and be right for ``precision`` of all that it covers, and in
    either part alone but for one row, so that a few labels can do.  A rule that isn't is given up, and the next
    one starts with another test; learning ends when no test is left to start with.  Only counts
    by feature and threshold reach the driver.  Without labels of both kinds there are no rules.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 0).cast("int").alias("bad"))
    rows = stored(statistics.where("n_words > 0").join(marked, "doc_id").select(
        "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning"),
        *(F.expr(x).alias(name) for name, x in FEATURES.items())), "labelled-statistics")
    shares = [k / thresholds for k in range(thresholds + 1)]
    ranges = rows.groupBy("bad").agg(*(F.percentile_approx(x, shares, 1000).alias(x) for x in FEATURES)).collect()
    if len(ranges) < 2:
        return []
    cuts = [sorted({v for r in ranges for v in r[x]}) for x in FEATURES]

    def level(name, values):  # how many thresholds the value reaches
        return F.size(F.filter(F.array(*map(F.lit, values)), lambda cut: cut <= F.col(name)))

    rows = stored(rows.select("bad", "pruning", F.array(*map(level, FEATURES, cuts)).alias("levels")), "levels")
    rules, barred = [], set()
    while len(rules) < most_rules:
        tests, covered = _grow_rule(rows, most_tests, barred)
        if not tests:
            break
        bad, good = (sum(x) for x in zip(*covered))
        if bad < max(least_rows, precision * (bad + good)) or any(b < precision * (b + g - 1) for b, g in covered):
            barred.add(tests[0][:2])
            continue
        rows = rows.where(~_holds(tests))
        names = list(FEATURES)
        # A level of 0 or beyond the last threshold holds for all rows or none.
        rules.append([(names[f], above, cuts[f][k - 1] if k else -math.inf) for f, above, k in tests if k <= len(cuts[f])])
    return rules


def verdict(rules):
    """The decision list as one expression over text statistics: false for the first rule that holds."""
    result = F
    for rule in rules:
        holds = F.lit(True)
        for name, above, threshold in rule:
            value = F.expr(FEATURES[name])
            holds &= value >= threshold if above else value < threshold
        result = result.when(holds, False)
    return result.otherwise(True) if rules else F.lit(True)


def judge_quality(docs, labels, least_words=50, most_repeated=0.5):
    """Statistics of each row of ``docs`` (doc_id, text) with ``base_failed`` and ``kept``.

    A text fails the base rules with under ``least_words`` words or with more than
    ``most_repeated`` of its words in repeated windows; else the learned rules decide.
    """
    statistics = stored(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(learn_rules(statistics, labels)))
