"""The corpus jobs against plain Python, and the whole pipeline, over tables made up for the test."""

import hashlib
import random
import re
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from cropspark.llm import decontamination, jobs, secrets, simhash
from cropspark.llm.encoding import encoder, tokenizer_spec
from cropspark.llm.quality_rules import judge_quality

from .rows import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = prose(900, 120)
TEXTS = {
    0: None, 1: "", 2: " \n", 3: "word", 4: prose(1, 300), 5: "A b  c\nd", 6: prose(1, 300), 7: f"{prose(2)} {PASSAGE} {prose(3)}",
    8: f"{prose(4)} {PASSAGE}", 9: PASSAGE[100:], 10: "same " * 200, 11: "same " * 90, 12: prose(1, 300).replace("a", "A", 3),
    # These credentials are made up for the test.
    13: "Password: abcdef token=abc api-key='x1y2z3' API_KEY = \"abcdefabcdefabcdefabcdef\" é", 14: "AKIA" + "A" * 16 + " AKIAZ",
    15: f"{'0a' * 12} {'f' * 23} secret:secret=secret", 16: prose(5, 3000),
}


@pytest.fixture(scope="module")
def corpus(spark):
    root = tempfile.mkdtemp(prefix="cropspark-corpus-")
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    return root


def words(text):
    return WORD.findall(text or "")


def test_packed_sequences_and_token_files_hold_all_ids(spark, corpus):
    tool = encoder(tokenizer_spec()).tokenizer
    ids = {k: tool.encode(t or "", add_special_tokens=False).ids + [2] for k, t in TEXTS.items()}
    crc = {k: zlib.crc32(np.array(x, "<u4").tobytes()) for k, x in ids.items()}
    places = defaultdict(list)
    for r in jobs.packed_sequences(spark, corpus).collect():
        own = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(own) == r["length"] and r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(n for x in places.values() for _, n in x) == sum(map(len, ids.values()))
    assert all(sum(n for _, n in x) <= 1024 and sorted(x)[-1][0] == sum(n for _, n in sorted(x)[:-1]) for x in places.values())
    starts = np.cumsum([0, *(len(ids[k]) for k in sorted(ids))]).tolist()
    assert sorted(tuple(r) for r in jobs.token_file_digest(spark, corpus).collect()) == [
        (k, a, len(ids[k]), crc[k]) for k, a in zip(sorted(ids), starts)]


def test_section_counts_equal_the_offsets_of_the_library(spark, corpus):
    tool, expected = encoder(tokenizer_spec()).tokenizer, defaultdict(int)
    for k, text in TEXTS.items():
        text = text or ""
        for begin, _ in tool.encode(text, add_special_tokens=False).offsets:
            expected[k, text.count("\n", 0, begin)] += 1
    found = {(r["doc_id"], r["section"]): r["n_tokens"] for r in jobs.line_token_counts(spark, corpus).collect()}
    assert {k: n for k, n in found.items() if n} == expected and {k for k, _ in found} == set(TEXTS)


def test_secret_spans_of_the_base_kinds(spark, corpus):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = {r["doc_id"]: r for r in jobs.secret_spans(spark, corpus).collect()}
    for k, text in TEXTS.items():
        spans = [("assign", m) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        order = ["assign", "access", "hex"]
        listed = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in sorted(spans, key=lambda x: (x[1].start(), order.index(x[0]))))
        counts = [sum(kind == x for kind, _ in spans) for x in order]
        assert [found[k][f"n_{x}"] for x in order] == counts and found[k]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_repeated_passages(spark, corpus):
    first = {}
    for k in sorted(TEXTS):
        for i in range(len(words(TEXTS[k])) - 49):
            first.setdefault(tuple(words(TEXTS[k])[i:i + 50]), k)
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.repeated_passages(spark, corpus).collect()}
    for k, text in TEXTS.items():
        own = words(text)
        gone = {i + j for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < k for j in range(50)}
        left = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert found[k] == (len(own), len(gone), hashlib.sha256(left.encode()).hexdigest())


def test_fingerprints_and_groups(spark, corpus):
    prints = {}
    for k, text in TEXTS.items():
        own = words("".join(c.lower() if c < "\x80" else c for c in text or ""))
        shingles = [" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {tuple(r) for r in jobs.near_duplicate_groups(spark, corpus).collect()} == {
        (k, f"{p:016x}", group[k]) for k, p in prints.items()}


def test_rules_are_learned_from_a_few_bad_labels(spark):
    draw = random.Random(8)
    texts = [(k, prose(k) if k % 12 else " ".join(w + "#" * draw.randint(0, 2) for w in prose(k).split())) for k in range(720)]
    texts[5] = (5, texts[0][1])  # a wrong label
    labels = spark.createDataFrame([(k, int(k % 12 > 0)) for k, _ in texts], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(texts, "doc_id long, text string"), labels).collect()}
    assert sum(kept[k] for k in kept if k % 12 == 0) <= 6 and sum(not kept[k] for k in kept if k % 12) <= 3


def test_a_lasting_ledger_spares_texts_of_earlier_runs(spark, corpus):
    ledger = tempfile.mkdtemp(prefix="cropspark-ledger-") + "/kept"
    spark.conf.set(secrets.LEDGER_CONF, ledger)
    try:
        first = jobs.secret_spans(spark, corpus).collect()
        size = spark.read.parquet(ledger).count()
        assert sorted(jobs.secret_spans(spark, corpus).collect()) == sorted(first)
        assert spark.read.parquet(ledger).count() == size > 0
    finally:
        spark.conf.unset(secrets.LEDGER_CONF)


CLASHING = ["_hash", "_digest", "_spans", "_doc_id", "_text_hash", "_quality", "score", "digest", "spans", "row", "text_hash", "first_id", "leak_id"]


def test_stages_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a text", *CLASHING), (2, None, *CLASHING)],
                                 ", ".join(["doc_id long, text string", *(f"`{c}` string" for c in CLASHING)]))
    items = spark.createDataFrame([(1, "another text")], "item_id long, text string")
    ledger = tempfile.mkdtemp(prefix="cropspark-ledger-") + "/new"
    for kept in (simhash.one_of_each(docs), decontamination.without_leaks(docs, items), secrets.mask_secrets(docs, ledger)):
        assert kept.columns == docs.columns and sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)


def test_pipeline(spark):
    root = tempfile.mkdtemp(prefix="cropspark-corpus-")
    item = prose(500, 30)
    texts = {k: prose(k, 150) for k in range(200)} | {k: "#$% " * 90 for k in range(200, 300)}
    texts |= {300: texts[7], 301: f"{texts[11]} {item}", 302: f"{prose(302, 150)} password: hunter22hunter"}  # made up for the test
    extra = {c: c for c in CLASHING}
    rows = [(k, t, len(t), *extra) for k, t in texts.items()]
    spark.createDataFrame(rows, ", ".join(["doc_id long, text string, n_chars long", *(f"`{c}` string" for c in extra)])
                          ).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200)) for k in range(300)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert left == [set(range(200)) | {300, 301, 302}, *[set(range(200)) | {301, 302}], *[set(range(200)) | {302}] * 2]
    assert docs.where("doc_id = 302").first()["text"].endswith("[secret]")
    ids = {r["doc_id"]: [] for r in docs.select("doc_id").collect()}
    for r in corpus_pipeline.run(spark, root).collect():
        ids[r["doc_id"]].append((r["start"], bytes(r["ids"])))
    tool = encoder(tokenizer_spec()).tokenizer
    for r in docs.select("doc_id", "text").collect():
        own = np.frombuffer(b"".join(x for _, x in sorted(ids[r["doc_id"]])), "<u4").tolist()
        assert own == tool.encode(r["text"], add_special_tokens=False).ids + [2]
