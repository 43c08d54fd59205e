"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Both tokenizers cut the same bytes.  Wherever both end a token, the text falls
into groups, and every token of one tokenizer in a group is linked to every
token of the other there.  Groups are found by pointer jumping: each token
points to the token that overlaps it and reaches farthest to the right, and all
pointers are doubled until they rest on the last token of their group.

Links are counted in pages of documents.  A page lists its distinct id pairs
once, so only those are shuffled to be counted over the corpus, and the counts
return to the page, where its documents are summed.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.encode import KEPT_WORDS, Encoder, Memory
from marketspark.llm.words import blocks, spread_runs, text_bytes
from marketspark.session import stored

BLOCK = 1 << 19  # text bytes aligned at once
PAGE_LINKS = 1_000_000  # distinct links of documents that close a page; one long document may exceed that
GUARD = "\x01"  # a character that no piece of a model holds, so nothing merges across it

_OPEN: dict[tuple[str, str], Aligner] = {}


def byte_level_bytes(token: str) -> bytes:
    """The bytes that a byte-level vocabulary writes as ``token``: printable ones as they are, others from U+0100 on."""
    return bytes(_BYTE_OF[c] for c in token)


_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PRINTED}
_BYTE_OF |= {chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class ByteLevelEncoder(Encoder):
    """A byte-level tokenizer file, with the bytes of each id."""

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        super().__init__(path, kept)
        names = {i: token for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.raw = [byte_level_bytes(names[i]) if i in names else b"" for i in range(max(names) + 1)]


class LibraryPieceEncoder(Encoder):
    """A SentencePiece model run by its library, with the bytes of each id."""

    splits_words = False

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.kept, self.known = kept, Memory()
        self.skipped = len(model.encode(GUARD))
        names = map(model.id_to_piece, range(model.vocab_size()))
        self.raw = [bytes([int(x[3:-1], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.model.encode([GUARD + text for text in texts], num_threads=1)
        return [np.array(ids[self.skipped :], "<u4").tobytes() for ids in found]


class TokenBytes:
    """The bytes of token ids, looked up for many ids at once."""

    def __init__(self, raw: list[bytes]):
        self.size = np.array([len(x) for x in raw])
        self.at = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(raw), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.data[spread_runs(self.at[ids], self.size[ids])]


def group_ends(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(group of each A token, group of each B token, number of groups) from the ascending byte ends of both."""
    n = len(end_a)
    over_a = np.searchsorted(end_b, end_a)  # the token that holds the last byte reaches farthest
    over_b = np.searchsorted(end_a, end_b)
    own = np.arange(n, n + len(end_b))
    after = np.concatenate([n + over_a, np.where(end_a[over_b] > end_b, over_b, own) if n else own])
    while True:
        farther = after[after]
        if (farther == after).all():
            break
        after = farther
    last = after[n:] == own
    number = np.cumsum(last) - 1
    return number[after[:n] - n], number[after[n:] - n], int(last.sum())


@dataclass
class Alignment:
    """Aligned texts: tokens of text ``t`` are ``a[a_at[t] : a_at[t + 1]]``, likewise for ``b``; groups run on over texts."""

    a: np.ndarray
    b: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    groups: int

    def written(self, decimals: TokenBytes) -> tuple[np.ndarray, np.ndarray]:
        """(characters, where each text begins) of all groups as ``a1,a2|b1;a3|b2,b3``, each text with a mark at its end."""
        a_of = np.bincount(self.a_group, minlength=self.groups)
        b_of = np.bincount(self.b_group, minlength=self.groups)
        a_until, b_until = np.cumsum(a_of), np.cumsum(b_of)
        ids = np.empty(len(self.a) + len(self.b), np.int64)
        ids[np.arange(len(self.a)) + (b_until - b_of)[self.a_group]] = self.a
        ids[np.arange(len(self.b)) + a_until[self.b_group]] = self.b
        out, end = decimals.join(ids), np.cumsum(decimals.size[ids])
        out[end[a_until + b_until - b_of - 1] - 1] = ord("|")
        out[end[a_until + b_until - 1] - 1] = ord(";")
        return out, np.concatenate([[0], end])[self.a_at + self.b_at]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, id pair, number of links) for every distinct pair of each text, in order; a pair is ``a << 32 | b``."""
        a_group, a, a_times = _repeats(self.a_group, self.a)
        b_group, b, b_times = _repeats(self.b_group, self.b)
        b_of = np.bincount(b_group, minlength=self.groups)
        partners = b_of[a_group]
        left = np.repeat(np.arange(len(a)), partners)
        right = spread_runs((np.cumsum(b_of) - b_of)[a_group], partners)
        ends = np.searchsorted(self.a_group, np.arange(self.groups))  # a group's first token tells its text
        text = (np.searchsorted(self.a_at, ends, "right") - 1)[a_group[left]]
        pair, times = a[left] << 32 | b[right], a_times[left] * b_times[right]
        names, code = np.unique(pair, return_inverse=True)
        key = text << 32 | code
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        key = key[order][first]
        return key >> 32, names[key & 0xFFFFFFFF], np.add.reduceat(times[order], first) if len(first) else times


def _repeats(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) in order, each with its number of tokens."""
    key = np.sort(group << 32 | ids, kind="stable")
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first] >> 32, key[first] & 0xFFFFFFFF, np.diff(first, append=len(key))


class Aligner:
    """Aligns texts by the byte-level tokenizer file ``a`` and the SentencePiece model file ``b``."""

    def __init__(self, a: str, b: str):
        self.a, self.b = ByteLevelEncoder(a), LibraryPieceEncoder(b)
        self.a_bytes, self.b_bytes = TokenBytes(self.a.raw), TokenBytes(self.b.raw)
        self.decimals = TokenBytes([b"%d," % i for i in range(max(len(self.a.raw), len(self.b.raw)))])

    def align(self, texts: pa.Array) -> Alignment:
        """Each text with a space before it; those that are null, empty or not given back by their tokens have none."""
        texts = texts.fill_null("")
        marked = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))
        marked = pc.if_else(pc.equal(texts, ""), texts, marked)
        data, bounds = text_bytes(marked)
        found = []
        whole = np.ones(len(texts), bool)
        for encoder, table in ((self.a, self.a_bytes), (self.b, self.b_bytes)):
            ids, at = encoder.encode(marked)
            ids = ids.astype(np.int64)
            joined = table.join(ids)
            size = np.diff(np.concatenate([[0], np.cumsum(table.size[ids])])[at])
            if len(joined) != len(data) or (size != np.diff(bounds)).any() or (joined != data).any():
                start = np.cumsum(size) - size
                for t in range(len(texts)):
                    whole[t] &= joined[start[t] : start[t] + size[t]].tobytes() == data[bounds[t] : bounds[t + 1]].tobytes()
            found.append((ids, at))
        if not whole.all():
            found = [(ids[np.repeat(whole, np.diff(at))], np.cumsum([0, *np.diff(at) * whole])) for ids, at in found]
        (a, a_at), (b, b_at) = found
        groups = group_ends(np.cumsum(self.a_bytes.size[a]), np.cumsum(self.b_bytes.size[b]))
        return Alignment(a, b, a_at, b_at, *groups)


def aligner(a: str, b: str) -> Aligner:
    """The worker's aligner for two tokenizer files, opened once."""
    if (a, b) not in _OPEN:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _OPEN[a, b] = Aligner(a, b)
    return _OPEN[a, b]


def aligned_groups(docs: DataFrame, a: str, b: str) -> DataFrame:
    """``doc_id`` and ``groups`` of every row: both tokenizers' ids by group, as ``a1,a2|b1;a3|b2,b3`` (without tokens '')."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(a, b)
        for block in blocks(batches, "text", BLOCK):
            out, at = tool.align(block.column("text")).written(tool.decimals)
            raw = out.tobytes().decode("ascii")
            names = [raw[low : max(low, high - 1)] for low, high in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), pa.array(names, pa.string())], ["doc_id", "groups"])

    return docs.select("doc_id", "text").mapInArrow(write, "doc_id long, groups string")


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
PAGE_SCHEMA = (
    "page long, doc_id array<long>, " + "".join(f"{name} array<long>, " for name in _COUNTS)
    + "groups_sha256 array<string>, n_pairs array<long>, places binary, times binary, pairs array<long>, pair_docs array<long>"
)


def _planes(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers byte by byte of equal weight, which compresses well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _page(number: int, parts: list[tuple[dict, np.ndarray, np.ndarray]]) -> dict:
    """One row for the documents of several blocks, their links pointing into the page's sorted distinct pairs."""
    pairs, place = np.unique(np.concatenate([pair for _, pair, _ in parts]), return_inverse=True)
    row = {name: [x for columns, _, _ in parts for x in columns[name]] for name in parts[0][0]}
    times = np.concatenate([times for _, _, times in parts])
    held = np.bincount(place, minlength=len(pairs))
    return row | {"page": number, "places": _planes(place), "times": _planes(times), "pairs": pairs, "pair_docs": held}


def link_pages(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Pages of aligned documents (``PAGE_SCHEMA``) with the distinct pairs that each holds."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, number, parts, held = aligner(a, b), TaskContext.get().partitionId() << 32, [], 0
        kinds = {"page": pa.int64(), "groups_sha256": pa.list_(pa.string()), "places": pa.binary(), "times": pa.binary()}
        order = [part.split()[0] for part in PAGE_SCHEMA.split(", ")]
        schema = pa.schema([(name, kinds.get(name, pa.list_(pa.int64()))) for name in order])
        for block in blocks(batches, "text", BLOCK):
            found = tool.align(block.column("text"))
            text, pair, times = found.links()
            n = block.num_rows
            characters, at = found.written(tool.decimals)
            spans = zip(at[:-1].tolist(), at[1:].tolist(), strict=True)
            of_text = np.searchsorted(found.a_at, np.searchsorted(found.a_group, np.arange(found.groups)), "right") - 1
            columns = {
                "doc_id": block.column("doc_id").to_pylist(),
                "n_a": np.diff(found.a_at),
                "n_b": np.diff(found.b_at),
                "n_groups": np.bincount(of_text, minlength=n),
                "n_links": np.bincount(text, times, n).astype(np.int64),
                "groups_sha256": [hashlib.sha256(characters[low : high - 1]).hexdigest() if high > low else "" for low, high in spans],
                "n_pairs": np.bincount(text, minlength=n),
            }
            parts.append((columns, pair, times.astype(np.uint32)))
            held += len(pair)
            if held >= PAGE_LINKS:
                yield pa.RecordBatch.from_pylist([_page(number, parts)], schema)
                number, parts, held = number + 1, [], 0
        if parts:
            yield pa.RecordBatch.from_pylist([_page(number, parts)], schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, PAGE_SCHEMA)


def link_statistics(docs: DataFrame, a: str, b: str) -> DataFrame:
    """How well the linked tokens of every document agree with the whole corpus.

    ``a`` is a byte-level tokenizer file, ``b`` a SentencePiece model file.  The
    count of an id pair is the number of documents that hold it linked.  One row
    per row of ``docs``: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    ``n_best``, its links whose count is the highest of their A id; ``count_sum``,
    the counts of its links added up; ``groups_sha256``, a digest of what
    :func:`aligned_groups` writes.  Documents without tokens have zeros and ''.
    Repeated rows count as documents of their own; other columns are ignored; an
    empty table gives no rows.
    """
    pages = stored(link_pages(docs, a, b), "link-pages")
    held = pages.select("page", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "x"))
    held = held.select("page", "place", F.col("x.pairs").alias("pair"), F.col("x.pair_docs").alias("docs"))
    counts = held.groupBy("pair").agg(F.sum("docs").alias("count"))
    # An A id has at most as many partners as the other vocabulary has ids.
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "count", (F.col("count") == highest).alias("best"))
    known = held.select(F.col("page").alias("of_page"), "place", "pair").join(counts, "pair").drop("pair")

    def total(page: pa.Table, found: pa.Table) -> pa.Table:
        row = page.drop_columns(["page"]).to_pylist()[0]
        count, best = np.zeros((2, found.num_rows), np.int64)
        place = found["place"].to_numpy()
        count[place], best[place] = found["count"].to_numpy(), found["best"].to_numpy()
        at, times = _from_planes(row.pop("places")), _from_planes(row.pop("times"))
        document = np.repeat(np.arange(len(row["doc_id"])), row.pop("n_pairs"))
        # Running sums stay exact where sums of floats would not.
        ends = np.searchsorted(document, np.arange(len(row["doc_id"]) + 1))
        for name, values in (("n_best", best), ("count_sum", count)):
            row[name] = np.diff(np.concatenate([[0], np.cumsum(values[at] * times)])[ends])
        return pa.table({name: pa.array(row[name], pa.string() if name == "groups_sha256" else pa.int64()) for name in names})

    names = ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in names)
    pages = pages.drop("pairs", "pair_docs")
    return pages.groupBy("page").cogroup(known.groupBy("of_page")).applyInArrow(total, schema)
