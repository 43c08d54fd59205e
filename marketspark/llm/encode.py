"""Token ids of whole texts by a public tokenizer file, each distinct word encoded once per worker.

Both supported kinds of file split a text at white space, and letters from
punctuation and digits, before they merge anything, so the ids of a text are
those of these pieces in order.  Most pieces of a corpus repeat; a worker keeps
the ids of those it has met, as sorted keys and one pool of ids (about 30 bytes a piece).
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketspark.llm.words import Words, distinct, span_keys, spread_runs

# White space beyond ASCII: next to a space it can join the same piece.
OTHER_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
KEPT_WORDS = 3_000_000
ASKED = 4096  # pieces given to a library at once, which takes about 2 kB for each
# Kinds of bytes: letters 1, other printable marks 2, the apostrophe 3 (it can belong to the letters after it).
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = 2
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
_KIND[ord("'")] = 3

_OPEN: dict[str, Encoder] = {}


class Memory:
    """The ids of known pieces: sorted 64-bit keys, and where each piece's ids lie in one pool."""

    def __init__(self):
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.size, self.pool = np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def __len__(self) -> int:
        return len(self.keys)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the (sorted) ``keys`` that are not known."""
        at = np.searchsorted(self.keys, keys)
        found = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        found[inside] = self.keys[at[inside]] == keys[inside]
        return np.flatnonzero(~found)

    def add(self, keys: np.ndarray, ids: list[bytes]) -> None:
        """Remember the ids (little-endian unsigned 32-bit) of new, sorted ``keys``."""
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        where = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, where, keys)
        self.at = np.insert(self.at, where, len(self.pool) + np.cumsum(size) - size)
        self.size = np.insert(self.size, where, size)
        self.pool = np.concatenate([self.pool, np.frombuffer(b"".join(ids), "<u4")])


class Encoder:
    """Encodes batches of texts with the tokenizer file at ``path``.

    A piece is a run of letters or of other characters of a word, the first
    with the white space before it.  ``kept`` bounds the number of pieces whose
    ids a worker remembers; when it is reached the memory starts anew.  Pieces
    are known by 64-bit keys, which ignore case if the file does.
    """

    splits_words = True
    ignores_case = False
    whole_texts = OTHER_SPACE  # texts that hold one of these are encoded whole

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.kept, self.known = kept, Memory()

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, the n + 1 bounds between texts); null counts as empty."""
        words = Words(texts)
        n = len(words.bounds) - 1
        ends = np.zeros(len(words.data) + 1, bool)
        ends[words.end] = ends[words.bounds] = True
        if self.splits_words:
            kind = _KIND[words.data]
            before, after = kind[:-1], kind[1:]
            ends[1:-1] |= ((before == 1) & (after > 1)) | ((before == 2) & (after == 1))
        cut = np.flatnonzero(ends)
        start, end = cut[:-1], cut[1:]
        of_text = np.searchsorted(start, words.bounds)
        odd = pc.match_substring_regex(texts.fill_null(""), self.whole_texts).to_numpy(zero_copy_only=False)
        keys = span_keys(words.data, start, end, fold=self.ignores_case)
        codes, at = distinct(keys)
        order = np.argsort(keys[at])
        at, rank = at[order], np.empty(len(at), np.int64)
        rank[order] = np.arange(len(at))
        names = keys[at]
        new = self.known.missing(names)
        if len(self.known) + len(new) > self.kept:
            self.known, new = Memory(), np.arange(len(names))
        if len(new):
            raw = words.data.tobytes()
            pieces = [raw[s:e].decode("utf-8", "replace") for s, e in zip(start[at[new]].tolist(), end[at[new]].tolist(), strict=True)]
            found = [self._ids(pieces[n : n + ASKED]) for n in range(0, len(pieces), ASKED)]
            self.known.add(names[new], [ids for some in found for ids in some])
        known = self.known
        place = np.searchsorted(known.keys, names)[rank[codes]]
        count = known.size[place].astype(np.int64)
        flat = known.pool[spread_runs(known.at[place], count)]
        bounds = np.concatenate([[0], np.cumsum(count)])[of_text]
        if not odd.any():
            return flat, bounds
        whole = dict(zip(np.flatnonzero(odd), self._ids(texts.filter(pa.array(odd)).to_pylist()), strict=True))
        parts = [np.frombuffer(whole[i], "<u4") if i in whole else flat[bounds[i] : bounds[i + 1]] for i in range(n)]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def encoder(path: str) -> Encoder:
    """The worker's encoder for the tokenizer file at ``path``, opened once."""
    if path not in _OPEN:
        _OPEN[path] = Encoder(path)
    return _OPEN[path]


def append_id(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))
