import collections
import hashlib
import random
import re

import numpy as np
import pytest

from cropspark.llm import jobs, minhash, spelling
from cropspark.llm.periodic_runs import collapse_runs, find_runs

from .rows import documents, empty, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def groups(nodes, links):
    """Smallest member of the group of each node."""
    root = {x: x for x in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def edited(seed, text, edits):
    draw, words = random.Random(seed), text.split()
    for k in range(edits):
        words[draw.randrange(len(words))] = f"new{seed}x{k}"
    return " ".join(words)


@pytest.mark.parametrize("rounds", [0, 2])
def test_similar_documents_equal_those_of_all_pairs(spark, monkeypatch, rounds):
    monkeypatch.setattr(minhash, "ROUNDS", rounds)
    monkeypatch.setattr(minhash, "COMPARED", 1000)
    base = prose(70)
    texts = {20 + k: edited(k, base, k % 9) for k in range(40)}  # some are linked through others only
    texts |= {80: "Two words", 81: "two  WORDS", 82: "two", 83: "TWO", 84: "Ä x", 85: "ä x"}
    docs = documents(spark, texts.items()).where("doc_id is not null and not (doc_id = 2 and text like '% %')")
    sets = {}
    for row in docs.collect():
        words = WORD.findall(lowered(row["text"]))
        sets[row["doc_id"]] = {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups(sorted(sets), links)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.similar_documents(docs).collect()}
    assert found == {x: (len(sets[x]), expected[x]) for x in sets}


def test_similar_documents_of_odd_rows(spark):
    found = minhash.similar_documents(documents(spark)).collect()
    assert len(found) == documents(spark).count()
    assert {r["component_id"] for r in found if r["doc_id"] is None} == {None, 1}  # a copy of 1, and one like no other
    assert minhash.similar_documents(empty(spark)).count() == 0


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_those_of_all_pairs_of_words(spark):
    draw = random.Random(5)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(4, 7))) for _ in range(150)] + ["q" * 4000, "q" * 3999]
    texts = [" ".join(w.upper() if draw.random() < 0.1 else w for w in words for _ in range(draw.choice([1, 3, 9, 40])))
             for _ in range(2)]
    counts = collections.Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lowered(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: x if x and counts[x] >= 2 * counts[w] else None for w, x in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (2, None), (3, ""), (4, "12 :")], "n long, text string")
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    assert any(form.values()) and spelling.spelling_variants(docs.limit(0)).count() == 0


def runs_by_definition(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + q - start >= max(least, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_those_found_by_definition():
    draw = random.Random(3)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(draw.randint(0, 120))]
        for _ in range(draw.randint(0, 2)):
            if len(words) > 20:
                first, period = draw.randrange(len(words)), draw.randint(1, 30)
                for i in range(first, min(len(words), first + draw.randint(12, 90))):
                    words[i] = words[first + (i - first) % period]
        assert find_runs(np.array(words, np.int64)) == runs_by_definition(words)


def test_texts_keep_one_period_of_each_run(spark):
    docs = documents(spark, [(20, "a b c " * 9 + "d"), (21, "x " * 11), (22, "x " * 12), (23, prose(9, 700) + " " + prose(9, 700))])
    found = collapse_runs(docs).collect()
    assert len(found) == docs.count()
    digests = {(r["doc_id"], r["collapsed_sha256"]): r for r in jobs.periodic_run_digest(docs).collect()}
    for row, text in {(r["doc_id"], r["text"]): r["text"] for r in docs.collect()}.items():
        words = WORD.findall(text or "")
        runs = runs_by_definition(words) if len(words) < 2000 else []
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row[0], left, [tuple(x) for x in runs]) in [(r["doc_id"], r["text"], [tuple(x) for x in r["runs"]]) for r in found]
        own = digests[row[0], hashlib.sha256(left.encode()).hexdigest()]
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        longest = min(((-n, s, q) for s, n, q in runs), default=None)
        assert own["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest() and own["n_runs"] == len(runs)
        assert (own["start"], own["length"], own["period"], own["exponent_milli"]) == (
            (longest[1], -longest[0], longest[2], 1000 * -longest[0] // longest[2]) if longest else (None,) * 4)
    assert collapse_runs(empty(spark)).count() == 0
