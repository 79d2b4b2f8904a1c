"""Small documents made up for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, length string, hash int, `group` string"


def prose(seed, words=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioukmnprst") for _ in range(draw.randint(2, 7))) for _ in range(words))


def documents(spark, extra=()):
    """Nulls, empty and blank texts, ties, repeated rows and ids, a long text and clashing column names."""
    texts = [(1, prose(1)), (2, prose(2)), (3, prose(1)), (4, prose(1) + " end"), (5, None), (6, ""), (7, " \n\t"),
             (8, "word"), (2, prose(2)), (2, prose(3)), (None, prose(4)), (None, prose(1)), (9, prose(5, 30_000)),
             (10, "é ü x  y\n\n z "), (11, "same same same " * 40), *extra]
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
