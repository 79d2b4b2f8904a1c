"""Token pieces, packing, files and section counts against plain encoding."""

import bisect
import random
import tempfile
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropspark.llm.encoding import encoder, tokenizer_spec
from cropspark.llm.packing import best_fit, pack_documents, sweep
from cropspark.llm.section_tokens import section_token_counts
from cropspark.llm.token_files import read_token_files, write_token_files

from .rows import documents, empty

SPEC = tokenizer_spec()


def plain_ids(text):
    found = encoder(SPEC).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(found, "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB é1.,!'\n\t \x00 日s"), max_size=30), max_size=5))
def test_units_encode_like_whole_texts(texts):
    assert encoder(SPEC).encode(texts) == [plain_ids(x) for x in texts]


def test_pieces_fill_sequences_without_gaps(spark):
    docs = documents(spark)
    pieces = pack_documents(docs, SPEC, capacity=64, end_id=2).collect()
    total = sum(len(plain_ids(r["text"])) // 4 + 1 for r in docs.collect())
    sequences = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["piece"] == 0 or r["length"] == 64
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(r["length"] for r in pieces) == total
    assert len(sequences) <= -(-total // 64) + 2
    assert pack_documents(empty(spark), SPEC).count() == 0


def test_packed_pieces_hold_the_ids_of_their_documents(spark):
    docs, end = documents(spark), np.array([2], "<u4").tobytes()
    texts, at = {}, {}
    for r in pack_documents(docs, SPEC, capacity=64, end_id=2).collect():
        assert len(r["ids"]) == 4 * r["length"]
        at.setdefault((r["doc_id"], r["start"]), []).append(bytes(r["ids"]))
    for r in docs.collect():
        texts.setdefault(r["doc_id"], []).append(plain_ids(r["text"]) + end)
    for name, wholes in texts.items():
        want = {}
        for ids in wholes:
            first = (len(ids) // 4 - 1) % 64 + 1
            for a, b in zip([0, *range(first, len(ids) // 4, 64)], range(first, len(ids) // 4 + 1, 64)):
                want.setdefault(a, []).append(ids[4 * a:4 * b])
        assert {a: sorted(x) for (n, a), x in at.items() if n == name} == {a: sorted(x) for a, x in want.items()}


def test_gaps_take_the_longest_document_that_fits(spark):
    draw = random.Random(3)
    rows = [(i, size, gap, size) for i, (size, gap) in enumerate(
        (draw.choice([7, draw.randint(1, 40)]), draw.random() < 0.5) for _ in range(3000))]
    waiting, want = [], []
    for _, size, gap, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        if not gap:
            waiting.append(size)
        elif waiting:
            want.append((waiting.pop(), size))
    spread = spark.createDataFrame(rows, "id long, size long, gap boolean, free long")
    found = sweep(spread).collect()
    assert sorted((r["size"], r["free"]) for r in found) == sorted(want)
    assert len({r["id"] for r in found}) == len({r["sequence"] for r in found}) == len(want)


def one_by_one(sizes, capacity):
    """Sequences that best fit needs if it places the longest item first, one after another."""
    gaps, opened = [], 0
    for size in sorted(sizes, reverse=True):
        at = bisect.bisect_left(gaps, size)
        opened += at == len(gaps)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        bisect.insort(gaps, gap - size)
    return opened


@pytest.mark.parametrize("sizes", [[60, 50, 40, 40], [5] * 400 + [1 + i * i % 99 for i in range(400)], []])
def test_best_fit_leaves_little_room(spark, sizes):
    places, opened = best_fit(spark.createDataFrame(list(enumerate(sizes)), "id long, size long"), 100)
    filled, rows = {}, places.collect()
    for r in rows:
        filled[r["sequence"]] = filled.get(r["sequence"], 0) + r["size"]
    assert sorted((r["id"], r["size"]) for r in rows) == list(enumerate(sizes))
    assert all(n <= 100 for n in filled.values())
    assert len(filled) == opened <= 1.02 * one_by_one(sizes, 100)


def test_token_files_round_trip(spark):
    docs, folder = documents(spark), tempfile.mkdtemp(prefix="cropspark-tokens-")
    write_token_files(docs, f"{folder}/set", SPEC, end_id=2)
    rows = sorted(read_token_files(spark, f"{folder}/set").collect(), key=lambda r: r["start"])
    end = np.array([2], "<u4").tobytes()
    want = sorted((r["doc_id"] is not None, r["doc_id"] or 0, zlib.crc32(plain_ids(r["text"]) + end)) for r in docs.collect())
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["ids_crc32"]) for r in rows) == want
    assert [(r["doc_id"] is not None, r["doc_id"] or 0) for r in rows] == [w[:2] for w in want]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    write_token_files(empty(spark), f"{folder}/none", SPEC, end_id=2)
    assert read_token_files(spark, f"{folder}/none").count() == 0


@pytest.mark.parametrize("text", ["one two\nthree\n", "\n\na b", "", None, "no line end", "é\nü日\n\n\nx"])
def test_section_counts_follow_token_starts(spark, text):
    rows = section_token_counts(spark.createDataFrame([(1, text)], "doc_id long, text string"), SPEC).collect()
    text = text or ""
    tool = encoder(SPEC)
    starts = np.cumsum([0, *tool.lengths[np.frombuffer(plain_ids(text), "<u4")]])[:-1]
    data = text.encode()
    want = {}
    for start in starts:
        want[data[:start].count(b"\n")] = want.get(data[:start].count(b"\n"), 0) + 1
    assert {r["section"]: r["n_tokens"] for r in rows if r["n_tokens"]} == want
    assert rows[0]["start"] == 0 and max(r["end"] for r in rows) == len(data)
