"""A small convolutional network over bytes that scores the quality of a text.

Learned filters slide over the UTF-8 bytes of the whole document.  Their strongest
response is taken in each of a row of half-overlapping chunks; the mean, largest and
smallest of these over all chunks, with the length, give one probability.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cropspark.llm.common import map_batches, text_slices

WIDTH, FILTERS = 5, 16
#: Bytes by which chunks advance; a chunk has twice as many.
STEP = 256
#: Bytes convolved at a time.
PART = 1 << 13


def _pieces(texts):
    """Bytes of ``texts`` padded to whole steps, the steps of each and its bytes.

    The padding is at least as wide as a filter, so no filter sees two texts at once.
    """
    data = [x.encode("utf-8") for x in texts]
    steps = np.array([-(-(len(x) + WIDTH) // STEP) for x in data])
    padded = b"".join(x.ljust(n * STEP, b"\0") for x, n in zip(data, steps.tolist()))
    return np.frombuffer(padded, np.uint8), steps, np.array([len(x) for x in data])


class ByteNetwork:
    def __init__(self, seed=0):
        random = np.random.default_rng(seed)
        self.taps = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.taps[:, 0] = 0  # padding gives no response
        self.weights = np.zeros(3 * FILTERS + 2, np.float32)

    def _responses(self, data):
        """Strongest response of each filter in every step, and where it is."""
        strongest, places = [], []
        for first in range(0, len(data), PART):
            size = min(PART, len(data) - first)
            part = data[first:first + size + WIDTH - 1]
            part = np.pad(part, (0, size + WIDTH - 1 - len(part)))
            sums = self.taps[0][part[:size]]
            for k in range(1, WIDTH):
                sums += self.taps[k][part[k:k + size]]
            steps = sums.reshape(-1, STEP, FILTERS)
            if self.learning:
                place = steps.argmax(1)
                places.append(place + first + STEP * np.arange(len(steps))[:, None])
                strongest.append(np.take_along_axis(steps, place[:, None], 1)[:, 0])
            else:
                strongest.append(steps.max(1))
        return np.maximum(np.concatenate(strongest), 0), np.concatenate(places) if places else None

    learning = False

    def _features(self, texts):
        """Inputs of the last layer, and for each the responses that they come from."""
        data, steps, sizes = _pieces(texts)
        peaks, places = self._responses(data)
        firsts = np.cumsum(steps) - steps
        following = np.minimum(np.arange(len(peaks)) + 1, np.repeat(firsts + steps - 1, steps))
        chunks = np.maximum(peaks, peaks[following])
        # The last step alone is no chunk of its own unless the text has no other.
        keep = np.ones(len(peaks), bool)
        keep[(firsts + steps - 1)[steps > 1]] = False
        number = np.maximum(steps - 1, 1)
        starts = np.cumsum(number) - number
        kept = chunks[keep]
        features = np.concatenate([
            np.add.reduceat(kept, starts) / number[:, None], np.maximum.reduceat(kept, starts),
            np.minimum.reduceat(kept, starts), np.log1p(np.minimum(sizes, 2 * STEP))[:, None] / 6,
            np.ones((len(texts), 1))], 1).astype(np.float32)
        return features, (data, peaks, places, following, keep, number, starts, kept)

    def score(self, texts):
        """Probability that each text is of good quality."""
        return 1 / (1 + np.exp(-(self._features(texts)[0] @ self.weights).astype(np.float64)))

    def _gradients(self, texts, labels):
        features, (data, peaks, places, following, keep, number, starts, kept) = self._features(texts)
        error = (1 / (1 + np.exp(-features @ self.weights)) - labels) / len(texts)
        mean, high, low = self.weights[:3 * FILTERS].reshape(3, FILTERS)
        owner = np.repeat(np.arange(len(texts)), number)
        top, bottom = features[:, FILTERS:2 * FILTERS], features[:, 2 * FILTERS:3 * FILTERS]
        back = error[owner, None] * (mean / number[owner, None] + high * (kept == top[owner]) + low * (kept == bottom[owner]))
        own = np.flatnonzero(keep)
        later = peaks[following[own]] > peaks[own]
        into = np.zeros_like(peaks)
        np.add.at(into, own, np.where(later, 0, back))
        np.add.at(into, following[own], np.where(later, back, 0))
        into[peaks <= 0] = 0
        taps = np.zeros_like(self.taps)
        step, column = np.nonzero(into)
        padded = np.concatenate([data, np.zeros(WIDTH, np.uint8)])
        for k in range(WIDTH):
            np.add.at(taps[k], (padded[places[step, column] + k], column), into[step, column])
        taps[:, 0] = 0
        return taps, features.T @ error

    def fit(self, texts, labels, epochs=12, batch=32, rate=0.02, seed=0):
        """Fit to texts with labels 0 and 1 by Adam; the rate falls to zero."""
        random = np.random.default_rng(seed)
        labels = np.asarray(labels, np.float32)
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (self.taps, self.weights)]
        self.learning, steps, total = True, 0, epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for first in range(0, len(texts), batch):
                rows, steps = order[first:first + batch], steps + 1
                found = self._gradients([texts[i] for i in rows], labels[rows])
                for value, slope, (one, two) in zip((self.taps, self.weights), found, moments):
                    one += 0.1 * (slope - one)
                    two += 0.01 * (slope * slope - two)
                    scale = rate * (1 - steps / (total + 1)) / (1 - 0.9 ** steps)
                    value -= scale * one / (np.sqrt(two / (1 - 0.99 ** steps)) + 1e-6)
        self.learning = False
        return self


def held_out(doc_id):
    """True for the quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs, labels, sample_rows=3000, longest=50_000):
    """Fit a network to ``labels`` (doc_id, quality) of ``docs`` (doc_id, text).

    At most ``sample_rows`` labelled documents of at most ``longest`` characters are used,
    chosen by a hash of their id, and none that is held out.  Without any, every score is
    one half.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= longest)
            .join(F.broadcast(chosen), "doc_id").limit(sample_rows).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["text"]))
    network = ByteNetwork()
    return network.fit([r["text"] for r in rows], [r["quality"] for r in rows]) if rows else network


def score_documents(docs, network, column="score"):
    """``docs`` with the network's probability of good quality for the whole text.

    A null text is scored like an empty one; all columns are kept, and none of them may
    have the name of the new ``column``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for batch in text_slices(batches):
            found = shared.value.score([x or "" for x in batch.column("text").to_pylist()])
            kept = [batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found)], [*batch.schema.names, column])

    return map_batches(docs, run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
