"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections apart would change the tokens at their borders.  Here the text is
encoded once and each token's span is joined to the sections by position.  A token that
crosses a border counts for the section in which it begins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cropspark.llm.common import map_batches, text_slices
from cropspark.llm.encoding import CHARS, encoder

COUNTS = "doc_id long, section int, start long, end long, n_tokens long"


def section_token_counts(docs, spec, separator="\n"):
    """Tokens of each section of ``docs`` (doc_id, text), one row per section.

    A section reaches up to and including the next ``separator``, so sections cover the
    text without gaps and their counts add up to the count of the whole document.
    ``start`` and ``end`` are UTF-8 byte positions.  A null or empty text has one empty
    section.  ``spec`` is a byte-level tokenizer without normalization.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    mark = separator.encode("utf-8")

    def count(batches):
        tool = encoder(shared.value)
        if not tool.by_unit:
            raise ValueError("section counts need a byte-level tokenizer without normalization")
        lengths = tool.lengths
        for batch in text_slices(batches, chars=CHARS):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            sections, bounds, tokens = [], [], []
            for text, ids in zip(texts, tool.encode(texts)):
                data = text.encode("utf-8")
                sizes = np.array([len(x) + len(mark) for x in data.split(mark)], np.int64)
                ends = np.minimum(np.cumsum(sizes), len(data))
                if len(ends) > 1 and ends[-1] == ends[-2]:  # the text ends with a separator
                    ends = ends[:-1]
                begins = np.cumsum(lengths[np.frombuffer(ids, "<u4")])
                begins = np.concatenate([[0], begins[:-1]]) if len(begins) else begins
                places = np.searchsorted(ends, begins, "right")
                sections.append(len(ends))
                bounds.append(ends)
                tokens.append(np.bincount(places, minlength=len(ends)))
            number = np.array(sections)
            ends = np.concatenate(bounds)
            firsts = np.concatenate([[0], np.cumsum(number)[:-1]])
            starts = np.concatenate([[0], ends[:-1]])
            starts[firsts] = 0
            row = np.repeat(np.arange(len(number)), number)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(row)),
                 pa.array((np.arange(len(row)) - firsts[row]).astype(np.int32)),
                 pa.array(starts), pa.array(ends), pa.array(np.concatenate(tokens).astype(np.int64))],
                ["doc_id", "section", "start", "end", "n_tokens"])

    return map_batches(docs.select("doc_id", F.col("text")), count, COUNTS)
