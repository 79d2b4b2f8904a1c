"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Units of text whose ids a Python worker remembers; beyond, it keeps those just used.
REMEMBERED_UNITS = 600_000

#: Characters of text to hand to an encoder at a time.
CHARS = 3_000_000

#: Where a space does not surely begin a new token: before any white space or the end.
_UNSAFE_SPACE = (r" (?:[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                 r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)|\x00")

_ENCODERS = {}


def tokenizer_spec(path=None):
    """The bytes of a tokenizer file; by default the byte-level BPE in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, one ``bytes`` per text.

    Byte-level BPE never joins text across a space that is followed by a visible
    character, nor between a letter and a stop or single line end, so such texts are cut there
    and the ids of each piece are looked up among those seen before.  Other texts and other tokenizers are encoded whole.
    Strings of special tokens are ordinary text.
    """

    def __init__(self, spec):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec.decode("utf-8"))
        self.tokenizer.encode_special_tokens = True
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        form = json.loads(spec)
        split = form.get("pre_tokenizer") or {}
        self.by_unit = (form.get("normalizer") is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.known = {}
        if self.by_unit:  # units are remembered here, so the library need not do it too
            self.tokenizer.model._resize_cache(0)
        self.lengths = self._token_lengths() if self.by_unit else None

    def _encode(self, texts):
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, units):
        """Remember the ids of ``units``, many of which are encoded as one text."""
        joined = [x for x in units if x.startswith(" ")]
        alone = [x for x in units if not x.startswith(" ")]
        self.known.update(zip(alone, self._encode(alone)))
        for first in range(0, len(joined), 1000):
            part = joined[first:first + 1000]
            ids, = self._encode(["".join(part)])
            ends = np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])
            cuts = np.searchsorted(ends, np.cumsum([len(x.encode("utf-8")) for x in part])) + 1
            bounds = [0, *(4 * cuts).tolist()]
            self.known.update((x, ids[a:b]) for x, a, b in zip(part, bounds, bounds[1:]))

    def _encode_units(self, texts):
        """Encode texts by their units; each distinct unit is looked up once."""
        cut = pc.replace_substring(texts, " ", "\x00 ")
        for border in (r"(\pL)([.,!\n])", r"([\pL\pN\pP]\n)(\pL)"):
            cut = pc.replace_substring_regex(cut, border, "\\1\x00\\2")
        lists = pc.split_pattern(cut, "\x00")
        units = lists.flatten().dictionary_encode()
        distinct = units.dictionary.to_pylist()
        self._learn([x for x in distinct if x not in self.known])
        found = [self.known[x] for x in distinct]
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        ids = pa.array(np.frombuffer(b"".join(found), "<u4"))
        table = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])), ids)
        index = units.indices
        data = table.take(index).flatten().to_numpy().astype("<u4", copy=False).tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes[index.to_numpy()])])
        offsets = lists.offsets.to_numpy()
        bounds = (4 * ends[offsets - offsets[0]]).tolist()
        if len(self.known) > REMEMBERED_UNITS:
            self.known = dict(zip(distinct, found))
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts):
        if not self.by_unit:
            return self._encode(texts)
        column = pa.array(texts, pa.string())
        unsafe = pc.match_substring_regex(column, _UNSAFE_SPACE)
        whole = iter(self._encode(column.filter(unsafe).to_pylist()))
        units = iter(self._encode_units(column.filter(pc.invert(unsafe))))
        return [next(whole if x else units) for x in unsafe.to_pylist()]

    def _token_lengths(self):
        """UTF-8 bytes that each id of a byte-level vocabulary stands for."""
        lengths = np.zeros(self.vocabulary_size, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            lengths[i] = len(token)
        return lengths


def encoder(spec):
    """The worker's encoder for a tokenizer file; built once per Python process."""
    key = hash(spec)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(spec)
    return _ENCODERS[key]
