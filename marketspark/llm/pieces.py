"""SentencePiece encoding and decoding of whole texts in numpy, equal to the library's ids.

The model merges neighbouring pieces, best first, so the encoding of a word is
the one chain of pieces in which no two neighbours would have merged otherwise.
It is found by a Viterbi pass from left to right: for every end, all substrings
of known length are looked up by hash among the sorted pieces, and the longest
one that may follow the best chain before it is kept as the way back.  Words of
equal length advance together; each distinct word is encoded once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketspark.llm.encode import KEPT_WORDS, OTHER_SPACE, Encoder, Memory
from marketspark.llm.words import blocks, spread_runs

MARK = "▁"  # stands for a space in pieces
KEPT_PAIRS = 1_000_000
ALONE = 32  # runs this many times longer than their number are encoded one by one
_BASE = np.uint64(0x9E3779B97F4A7C15)

_OPEN: dict[str, PieceEncoder] = {}


class PieceEncoder(Encoder):
    """Encodes and decodes with the SentencePiece model file at ``path`` (merging kind, with byte fallback)."""

    splits_words = False
    whole_texts = OTHER_SPACE[:-1] + MARK + "]"  # a literal mark merges with the spaces beside it

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.kept, self.known, self.size = kept, Memory(), size
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.name = {i: model.id_to_piece(i) for i in plain}
        self.worth = {self.name[i]: (model.get_score(i), i) for i in plain}
        self.byte = {int(model.id_to_piece(i)[3:-1], 16): i for i in range(size) if model.is_byte(i)}
        known = [i for i in plain if self._merged(self.name[i]) == [self.name[i]]]
        self.id_of = {self.name[i]: i for i in known}
        hashes = np.array([self._hash(self.name[i]) for i in known], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(known, np.int64)[order]
        beside = {ord(a) << 32 | ord(b) for i in known for a, b in zip(self.name[i], self.name[i][1:], strict=False)}
        self.beside = np.array(sorted(beside), np.uint64)
        self.byte_ids = np.array([self.byte.get(b, 0) for b in range(256)])
        self.longest = max(len(self.name[i]) for i in known)
        self.follows: dict[int, bool] = {}
        raw = [self.name[i].replace(MARK, " ").encode() if i in self.name else b"" for i in range(size)]
        for value, i in self.byte.items():
            raw[i] = bytes([value])
        self.raw_size = np.array([len(x) for x in raw])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)

    @staticmethod
    def _hash(piece: str) -> int:
        out = 0
        for c in piece:
            out = (out * int(_BASE) + ord(c) + 1) % 2**64
        return out

    def _merged(self, text: str) -> list[str]:
        """``text`` merged step by step; only for single pieces and pairs of them."""
        parts = list(text)
        while len(parts) > 1:
            best = max(
                ((self.worth[a + b][0], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.worth),
                default=None,
            )
            if best is None:
                break
            parts[-best[1] : -best[1] + 2] = ["".join(parts[-best[1] : -best[1] + 2])]
        return parts

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of pieces as it is; characters outside the model never merge."""
        out = (before >= self.size) | (piece >= self.size)
        pairs, where = np.unique(before[~out] * self.size + piece[~out], return_inverse=True)
        if len(self.follows) > KEPT_PAIRS:
            self.follows = {}
        out[~out] = np.array([self._apart(p) for p in pairs.tolist()], bool)[where]
        return out

    def _apart(self, pair: int) -> bool:
        if pair not in self.follows:
            a, b = self.name[pair // self.size], self.name[pair % self.size]
            self.follows[pair] = self._merged(a + b) == [a, b]
        return self.follows[pair]

    def _one_run(self, text: str) -> list[int]:
        """The pieces of a single long run, found like those of :meth:`_viterbi` but character by character."""
        last, step = [-1] * (len(text) + 1), [1] * (len(text) + 1)
        for j in range(1, len(text) + 1):
            for length in range(min(j, self.longest), 0, -1):
                piece = self.id_of.get(text[j - length : j], self.size + ord(text[j - 1]) if length == 1 else None)
                if piece is None:
                    continue
                before = last[j - length]
                if j == length or max(before, piece) >= self.size or self._apart(before * self.size + piece):
                    last[j], step[j] = piece, length
                    break
        out, end = [], len(text)
        while end:
            out.append(last[end])
            end -= step[end]
        return out[::-1]

    def _viterbi(self, chars: np.ndarray) -> np.ndarray:
        """Pieces of words of one length, from the last to the first, filled up with -1.

        ``chars`` has words x places; a character without a piece is numbered from ``size``.
        """
        words, places = chars.shape
        total = np.zeros((words, places + 1), np.uint64)
        for j in range(places):
            total[:, j + 1] = total[:, j] * _BASE + chars[:, j] + np.uint64(1)
        power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(self.longest, _BASE)]))
        last, step = np.full((words, places + 1), -1), np.ones((words, places + 1), np.int64)
        for j in range(1, places + 1):
            open_ = np.arange(words)
            for length in range(min(j, self.longest), 0, -1):
                i = j - length
                key = total[open_, j] - total[open_, i] * power[length]
                at = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
                piece = np.where(self.hashes[at] == key, self.ids[at], -1)
                if length == 1:
                    piece = np.where(piece < 0, self.size + chars[open_, i].astype(np.int64), piece)
                fits = piece >= 0
                if i:
                    fits[fits] = self._may_follow(last[open_[fits], i], piece[fits])
                last[open_[fits], j], step[open_[fits], j] = piece[fits], length
                open_ = open_[~fits]
                if not len(open_):
                    break
        out, end, rows = np.full((words, places), -1), np.full(words, places), np.arange(words)
        for n in range(places):
            out[:, n] = np.where(end > 0, last[rows, end], -1)
            end = np.maximum(end - step[rows, end], 0)
        return out

    def _ids(self, texts: list[str]) -> list[bytes]:
        chars = np.frombuffer("".join(texts).replace(" ", MARK).encode("utf-32-le"), "<u4").astype(np.uint64)
        bounds = np.cumsum([0, *map(len, texts)])
        pair = chars[:-1] << np.uint64(32) | chars[1:]
        ends = np.ones(len(chars) + 1, bool)
        ends[1:-1] = self.beside[np.minimum(np.searchsorted(self.beside, pair), len(self.beside) - 1)] != pair
        ends[bounds] = True
        ends = np.flatnonzero(ends)
        start, length = ends[:-1], np.diff(ends)
        runs, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in np.unique(length).tolist():
            same = np.flatnonzero(length == size)
            if size > ALONE * len(same):
                for run in same.tolist():
                    found.append(np.array(self._one_run("".join(map(chr, chars[start[run] : start[run] + size].tolist())))))
                    runs.append(np.full(len(found[-1]), run))
                continue
            for some in np.array_split(same, -(-len(same) * size // 200_000)):
                ids = self._viterbi(chars[start[some][:, None] + np.arange(size)])[:, ::-1]
                runs.append(np.repeat(some, (ids >= 0).sum(1)))
                found.append(ids[ids >= 0])
        runs, ids = np.concatenate(runs), np.concatenate(found)
        order = np.argsort(runs, kind="stable")
        runs, ids = runs[order], ids[order]
        # A character without a piece becomes its UTF-8 bytes.
        code = ids - self.size
        taken = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        out = np.repeat(ids, taken)
        raw = "".join(map(chr, code[code >= 0].tolist())).encode()
        out[np.repeat(code >= 0, taken)] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        until = np.concatenate([[0], np.cumsum(taken)])[np.searchsorted(runs, np.searchsorted(start, bounds))].tolist()
        data = out.astype("<u4").tobytes()
        return [data[4 * low : 4 * high] for low, high in zip(until[:-1], until[1:], strict=True)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, the n + 1 bounds between texts); null and empty texts have none."""
        texts = texts.fill_null("")
        marked = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))
        return super().encode(pc.if_else(pc.equal(texts, ""), texts, marked))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts that ``encode`` made the ids from; a literal ``▁`` in them comes back as a space."""
        size = self.raw_size[ids]
        data = self.raw[spread_runs((np.cumsum(self.raw_size) - self.raw_size)[ids], size)]
        at = np.concatenate([[0], np.cumsum(size)])[bounds]
        marked = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(at.tobytes()), pa.py_buffer(data.tobytes()))
        return pc.utf8_slice_codeunits(marked, 1)


def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for the model file at ``path``, opened once."""
    if path not in _OPEN:
        _OPEN[path] = PieceEncoder(path)
    return _OPEN[path]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row of ``docs``, and ``decoded``.

    ``decoded`` is the text made from the ids again, as a check or a sample of
    what a model sees.  Null and empty texts have no ids and decode to an empty text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for block in blocks(batches, "text"):
            ids, bounds = encoder.encode(block.column("text"))
            raw, at = ids.astype("<u4").tobytes(), bounds * 4
            found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.tobytes()), pa.py_buffer(raw)])
            columns = [block.column("doc_id").cast(pa.int64()), found.cast(pa.binary()), encoder.decode(ids, bounds).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")
