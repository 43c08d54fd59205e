"""Byte-level BPE from a file of ranks, encoding and decoding, in time linear in the text.

Merging a piece step by step gives the one chain of tokens in which no two
neighbours would have merged otherwise.  That chain is found without merging:
bytes are written as Latin-1 characters, an Aho-Corasick automaton lists every
token in the piece, and the longest one that may follow the chain so far is
taken.  Where none may follow, the last token gives way to the next shorter one.
A prefix has only one valid chain, so no place is entered twice.  Whether two
tokens may stand side by side is worked out once per pair and worker.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketspark.llm.encode import KEPT_WORDS, Encoder, Memory
from marketspark.llm.words import blocks, spread_runs

# The split pattern of the public rank files; merges never cross its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PAIRS = 2_000_000

_OPEN: dict[tuple[str, str], RankEncoder] = {}


class RankEncoder(Encoder):
    """Encodes and decodes with the rank file at ``path``, each match of ``pattern`` on its own.

    The file has a token in base 64 and its rank on every line; every single byte is a token.
    """

    def __init__(self, path: str, pattern: str = PATTERN, kept: int = KEPT_WORDS):
        import ahocorasick
        import regex

        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        raw = {int(rank): base64.b64decode(token) for token, rank in pairs}
        self.name = {rank: token.decode("latin-1") for rank, token in raw.items()}
        self.rank = {token: rank for rank, token in self.name.items()}
        self.matches = regex.compile(pattern).findall
        self.tokens = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            self.tokens.add_word(token, rank)
        self.tokens.make_automaton()
        self.kept, self.known = kept, Memory()
        self.made: dict[int, tuple[int, int] | tuple[()] | None] = {}
        self.beside: dict[tuple[int, int], bool] = {}
        self.raw_size = np.array([len(raw.get(i, b"")) for i in range(max(raw) + 1)])
        self.raw = np.frombuffer(b"".join(raw.get(i, b"") for i in range(max(raw) + 1)), np.uint8)

    def _halves(self, token: int) -> tuple[int, int] | tuple[()] | None:
        """The two tokens that merge into ``token``; () for a byte, None if merging never makes it."""
        if token not in self.made:
            name, found = self.name[token], () if len(self.name[token]) == 1 else None
            for i in range(1, len(name)):
                left, right = self.rank.get(name[:i]), self.rank.get(name[i:])
                if left is not None and right is not None and self._halves(left) is not None and self._halves(right) is not None:
                    if self._apart(left, right, token):
                        found = left, right
                        break
            self.made[token] = found
        return self.made[token]

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at one side of ``token`` while it is merged, each with the rank of the merge that takes it."""
        edge = [(token, math.inf)]
        while halves := self._halves(token):
            edge.append((halves[side], token))
            token = halves[side]
        return edge

    def _apart(self, left: int, right: int, limit: float = math.inf) -> bool:
        """Whether no merge of a rank below ``limit`` joins the neighbours ``left`` and ``right``."""
        starts = self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in starts:
                rank = self.rank.get(self.name[a] + self.name[b])
                # Of equal merges the leftmost is made first.
                if rank is not None and rank < limit and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_match(self, piece: bytes) -> list[int]:
        """The ids of one match of the pattern."""
        text = piece.decode("latin-1")
        if text in self.rank:
            return [self.rank[text]]
        name, beside = self.name, self.beside
        open_ = [[] for _ in text]  # tokens not tried yet from each byte on, the longest last
        for end, token in self.tokens.iter(text):
            open_[end + 1 - len(name[token])].append(token)
        out, at = [], 0
        while at < len(text):
            fits = False
            while open_[at] and not fits:
                token = open_[at].pop()
                if not out:
                    fits = self._halves(token) is not None
                    continue
                pair = out[-1], token
                fits = beside.get(pair)
                if fits is None:
                    fits = beside[pair] = self._halves(token) is not None and self._apart(*pair)
            if fits:
                out.append(token)
                at += len(name[token])
            else:
                at -= len(name[out.pop()])
        return out

    def _ids(self, texts: list[str]) -> list[bytes]:
        if len(self.beside) > KEPT_PAIRS:
            self.beside = {}
        found = ([i for match in self.matches(text) for i in self.encode_match(match.encode())] for text in texts)
        return [np.array(ids, "<u4").tobytes() for ids in found]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The bytes of each text that ``encode`` made the ids from."""
        size = self.raw_size[ids]
        data = self.raw[spread_runs((np.cumsum(self.raw_size) - self.raw_size)[ids], size)]
        at = np.concatenate([[0], np.cumsum(size)])[bounds]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(at.tobytes()), pa.py_buffer(data.tobytes())])


def rank_encoder(path: str, pattern: str = PATTERN) -> RankEncoder:
    """The worker's encoder for the rank file at ``path``, opened once."""
    if (path, pattern) not in _OPEN:
        _OPEN[path, pattern] = RankEncoder(path, pattern)
    return _OPEN[path, pattern]


def encode_documents(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the bytes made from the ids again) of every row of ``docs``.

    Null and empty texts have no ids.  Rows that repeat are encoded each on its
    own, other columns are ignored, and an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks, pattern)
        for block in blocks(batches, "text"):
            ids, bounds = encoder.encode(block.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            columns = [block.column("doc_id").cast(pa.int64()), lists, encoder.decode(ids, bounds).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")
