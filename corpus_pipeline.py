"""Prepares raw documents for training a language model, in five stages.

Each stage takes (spark, docs, root) and returns the documents that go on, with the same
columns; the last returns the pieces of the packed training sequences with their token ids.  ``root`` holds the
tables ``labels`` and ``benchmark``.
"""

from pyspark.sql import functions as F

from cropspark.llm import decontamination, packing, quality_net, secrets, simhash
from cropspark.llm.common import read, stored, unused_name
from cropspark.llm.encoding import tokenizer_spec

#: Documents that score less are rejected.
LEAST_QUALITY = 0.7


def good_quality(spark, docs, root):
    """Drop documents that the quality network rejects."""
    network = quality_net.train(docs, read(spark, root, "labels"))
    score = unused_name(docs, "score")
    scored = quality_net.score_documents(docs, network, column=score)
    return scored.where(F.col(score) >= LEAST_QUALITY).drop(score)


def distinct_documents(spark, docs, root):
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle_words=4, radius=4)


def uncontaminated(spark, docs, root):
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read(spark, root, "benchmark"))


def without_secrets(spark, docs, root):
    """Mask secrets in the texts and bring ``n_chars`` up to date."""
    masked = secrets.mask_secrets(docs, secrets.ledger_folder(spark))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark, docs, root):
    """Tokenize and pack the documents into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_spec(), capacity=1024, end_id=2)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", uncontaminated),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark, root):
    """Apply all stages to the documents in ``root``; each result is stored and read again."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
