"""Near duplicates, repeated passages and benchmark leaks against brute force."""

import re

import numpy as np

from cropspark.llm import simhash
from cropspark.llm.decontamination import contained_items, without_leaks
from cropspark.llm.repeats import without_repeats

from .rows import documents, empty, prose


def test_bit_sliced_pairs_equal_bit_counts():
    draw = np.random.default_rng(0)
    prints = draw.integers(0, 1 << 63, 700, dtype=np.uint64)
    for i in range(300):
        flips = draw.choice(64, draw.integers(0, 8), replace=False)
        prints[i + 300] = prints[i] ^ np.uint64(sum(1 << int(k) for k in flips))
    for radius in (0, 2, 4, 7):
        want = {(i, j) for i in range(700) for j in np.flatnonzero(np.bitwise_count(prints[i] ^ prints) <= radius) if j > i}
        assert {(int(i), int(j)) for i, near in simhash.close_pairs(prints, radius) for j in near} == want


def groups_of(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_brute_force_also_where_blocks_are_common(spark, monkeypatch):
    monkeypatch.setattr(simhash, "COMMON", 4)
    near = [(100 + k, prose(1, 200) + f" tail{k}") for k in range(12)]
    docs = documents(spark, near)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = [int(r["fingerprint"], 16) for r in rows]
    group = groups_of(prints, 4)
    for r, g in zip(rows, group):
        ids = [x["doc_id"] for x, h in zip(rows, group) if h == g and x["doc_id"] is not None]
        assert r["component_id"] == (min(ids) if ids else None)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_repeats_equal_brute_force(spark):
    shared = prose(50, 70)
    docs = documents(spark, [(20, prose(6) + " " + shared + " " + prose(7)), (21, shared), (22, prose(8, 33) + " " + shared)])
    rows, seen = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.collect()], {}
    last = 1 << 62
    for doc, words in rows:
        for k in range(len(words) - 49):
            key = tuple(words[k:k + 50])
            seen[key] = min(seen.get(key, last), last if doc is None else doc)
    want = []
    for doc, words in rows:
        gone = {i for k in range(len(words) - 49) if seen[tuple(words[k:k + 50])] < (last if doc is None else doc)
                for i in range(k, k + 50)}
        want.append((str(doc), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    got = [(str(r["doc_id"]), r["n_words"], r["n_removed"], r["text"]) for r in without_repeats(docs).collect()]
    assert sorted(got) == sorted(want) and any(w[2] for w in want)
    assert without_repeats(empty(spark)).count() == 0


def test_leaks_equal_exact_containment(spark):
    items = [(k, prose(200 + k, n)) for k, n in enumerate((1, 4, 5, 9, 30, 57))] + [(10, None), (11, ""), (12, prose(1, 20))]
    cut = items[5][1].split()
    docs = documents(spark, [(30 + k, f"{prose(k)} {text}, {prose(9, 2000)}") for k, text in items[:6]]
                     + [(40, " ".join(cut[:50]).upper()), (41, " ".join(cut[:40]))])

    def words_of(text):
        return re.findall(r"\w+", (text or "").lower())

    def shingles(text, size):
        words = words_of(text)
        return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()

    def contained(item, text):
        size = min(5, len(words_of(item)))
        return size and len(shingles(item, size) & shingles(text, size)) >= 0.8 * len(shingles(item, size))

    want = {(r["doc_id"], i) for r in docs.collect() for i, text in items if contained(text, r["text"])}
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contained_items(docs, table).collect()} == want
    assert (40, 5) in want and (41, 5) not in want and {(30, 0), (31, 1)} <= want
    clean = without_leaks(docs, table)
    assert clean.columns == docs.columns
    leaked = {i for i, _ in want}
    assert sorted(str(r["doc_id"]) for r in clean.collect() if r["doc_id"] not in leaked) == sorted(
        str(r["doc_id"]) for r in docs.collect() if r["doc_id"] not in leaked)
    assert contained_items(empty(spark), table).count() == 0 == contained_items(docs, table.limit(0)).count()
