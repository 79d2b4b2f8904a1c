"""Search for periodic runs: stretches of a text that repeat the same few words over and over.

Periods are searched for scale by scale, each twice as long as the one before.  A run of a
scale always covers a whole block of the text together with its copy one period later, so a
convolution by an exact number-theoretic transform adds up the squared differences between
each block and the words that follow it.  A sum of zero gives a distance at which the block
occurs again; from there the run is extended word by word in both directions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cropspark.llm.common import map_batches, text_slices

#: A prime that leaves 1 when divided by 2 ** 27, and a generator of its multiplicative group.
PRIME, GENERATOR = 2013265921, 31
#: Numbers that are transformed at a time.
TRANSFORMED = 1 << 20
_P = np.uint64(PRIME)


def _powers(root, number):
    powers = np.ones(number, np.uint64)
    step, done = root, 1
    while done < number:
        powers[done:2 * done] = powers[:done] * np.uint64(step) % _P
        step, done = step * step % PRIME, 2 * done
    return powers


def _transform(rows):
    """Number-theoretic transform of each row, with the result in bit-reversed order."""
    size = rows.shape[1]
    while size > 1:
        half = size // 2
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0].copy(), pairs[:, :, 1]
        pairs[:, :, 0] = (a + b) % _P
        pairs[:, :, 1] = (a + _P - b) * _powers(pow(GENERATOR, (PRIME - 1) // size, PRIME), half) % _P
        size = half
    return rows


def _restore(rows):
    """Inverse of :func:`_transform`."""
    number, size = rows.shape[1], 1
    while size < number:
        pairs = rows.reshape(len(rows), -1, 2, size)
        root = pow(GENERATOR, PRIME - 1 - (PRIME - 1) // (2 * size), PRIME)
        a, b = pairs[:, :, 0].copy(), pairs[:, :, 1] * _powers(root, size) % _P
        pairs[:, :, 0] = (a + b) % _P
        pairs[:, :, 1] = (a + _P - b) % _P
        size *= 2
    return rows * np.uint64(pow(number, -1, PRIME)) % _P


def _with_squares(words, room):
    """``words`` as field elements with ``room`` zeros behind, and the running sums of their squares."""
    padded = np.concatenate([words % PRIME, np.zeros(room, np.int64)]).astype(np.uint64)
    return padded, np.concatenate([np.zeros(1, np.uint64), np.cumsum(padded * padded % _P)])


def occurrences(padded, squares, starts, width, nearest):
    """Pairs (start, distance) at which the ``width`` words from a start seem to occur again.

    Distances run from ``nearest`` to twice that, exclusive.  No occurrence is missed; sums
    that only are a multiple of the prime may add some.
    """
    reach = nearest + width - 1
    size = 1 << (reach - 1).bit_length()
    found = []
    rows_at_once = max(1, TRANSFORMED // size)
    for first in range(0, len(starts), rows_at_once):
        own = starts[first:first + rows_at_once]
        blocks, after = (np.zeros((len(own), size), np.uint64) for _ in range(2))
        blocks[:, :width] = padded[own[:, None] + np.arange(width)][:, ::-1]
        after[:, :reach] = padded[own[:, None] + nearest + np.arange(reach)]
        products = _restore(_transform(blocks) * _transform(after) % _P)[:, width - 1:reach]
        at = own[:, None] + nearest + np.arange(nearest)
        sums = (squares[own + width] - squares[own])[:, None] + squares[at + width] - squares[at]
        row, step = np.nonzero((sums + 2 * (_P - products)) % _P == 0)
        found.append((own[row], step + nearest))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _agreeing(words, at, distance, forward):
    """How many words in a row, from ``at`` on or before it, equal the word ``distance`` later."""
    total, step = 0, 64
    while True:
        if forward:
            first = at + total
            last = min(first + step, len(words) - distance)
        else:
            last = at - total
            first = max(last - step, 0)
        if first >= last:
            return total
        differ = np.flatnonzero(words[first:last] != words[first + distance:last + distance])
        if len(differ):
            return total + int(differ[0] if forward else last - first - 1 - differ[-1])
        total, step = total + last - first, 4 * step


def _scales(longest, least):
    """(nearest distance, block width) for periods up to half of ``longest``.

    Within a run of period p at least max(least - p, p) words equal the word p later, and
    any stretch of 2 * width - 1 words holds a whole block.
    """
    nearest = 1
    while 2 * nearest <= longest:
        equal = min(max(least - p, p) for p in range(nearest, min(2 * nearest, max(least, nearest + 1))))
        yield nearest, (equal + 1) // 2
        nearest *= 2


def find_runs(words, ends=(), least=12):
    """All runs in an array of word numbers as sorted (start, length, period).

    A run is a stretch of at least ``least`` words and two periods that no neighbouring word
    extends; its period is the smallest.  ``ends`` are positions that no run passes, in
    order; their words must occur nowhere else.
    """
    number = len(words)
    ends = np.append(ends, number).astype(np.int64)
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    recurs = np.full(number, np.iinfo(np.int64).max)
    recurs[order[:-1][same]] = np.diff(order)[same]
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(number)
    recurs[recurs >= room] = np.iinfo(np.int64).max
    longest = int(np.diff(ends, prepend=0).max())
    padded, squares = _with_squares(words, 2 * longest)
    runs = {}
    for nearest, width in _scales(longest, least):
        blocks = number // width
        # Only a block whose words all occur again soon enough can occur again as a whole.
        soon = recurs[:blocks * width].reshape(-1, width).max(1) < 2 * nearest
        if not soon.any():
            continue
        at, distance = occurrences(padded, squares, np.flatnonzero(soon) * width, width, nearest)
        known = np.zeros(len(at), bool)
        for (start, length), period in runs.items():  # multiples of a known period give the same run
            a, b = np.searchsorted(at, [start, start + length])
            known[a:b] |= (distance[a:b] % period == 0) & (at[a:b] + distance[a:b] + width <= start + length)
        at, distance = at[~known], distance[~known]
        order = np.lexsort((at, distance))
        last = (0, 0)
        for i, d in zip(at[order].tolist(), distance[order].tolist()):
            if last[0] == d and i < last[1]:
                continue
            end = i + _agreeing(words, i, d, True)
            if end < i + width:
                continue
            start = i - _agreeing(words, i, d, False)
            last = (d, end)
            if end + d - start >= max(least, 2 * d):
                runs.setdefault((start, end + d - start), d)
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapse_runs(docs, least=12):
    """Find the periodic runs of each row of ``docs`` (doc_id, text) and keep one period of each.

    Words are parted by ASCII white space.  Returns doc_id, ``n_words``, ``runs``, an array of
    (start, length, period) in words, and ``text``, the words outside runs and in the first
    period of a run, joined by one space.  A word goes if any run holds it after that run's
    first period.  Null texts have no words.  Every row gives one row, repeated ids included.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
              "runs array<struct<start: long, length: long, period: long>>, text string")
    pair = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches):
        for batch in text_slices(batches):
            texts = [(x or "").encode("utf-8").split() for x in batch.column("text").to_pylist()]
            sizes = np.array([len(x) for x in texts])
            numbers = pa.array([w for x in texts for w in (*x, None)], pa.binary()).dictionary_encode().indices
            words = numbers.fill_null(-1).to_numpy().astype(np.int64)
            breaks = np.flatnonzero(words < 0)
            words[breaks] = words.max(initial=0) + 1 + np.arange(len(breaks))  # no run passes the end of a text
            firsts = breaks - sizes
            found = find_runs(words, breaks, least)
            edges = np.zeros(len(words) + 1, np.int64)
            runs = [[] for _ in texts]
            owners = np.searchsorted(breaks, [start for start, _, _ in found])
            for owner, (start, length, period) in zip(owners.tolist(), found):
                edges[start + period] += 1
                edges[start + length] -= 1
                runs[owner].append({"start": start - int(firsts[owner]), "length": length, "period": period})
            gone = np.cumsum(edges) > 0
            left = [b" ".join([w for w, x in zip(text, gone[first:].tolist()) if not x] if own else text).decode("utf-8")
                    for text, first, own in zip(texts, firsts.tolist(), runs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pair), pa.array(left, pa.string())],
                ["doc_id", "n_words", "runs", "text"])

    return map_batches(docs.select("doc_id", F.col("text")), run, schema)
