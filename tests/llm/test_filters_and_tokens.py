"""Filter audit, token alignment and rank-file encoding on made-up texts, against plain-Python versions."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketspark.llm import alignment, byte_pairs, filter_audit, queries

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, lang string, page string, part string, pair long"


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    parts = [*"abSTev.,'!(12_ \n\t", "'re", "’s", "é", "́", "İ", "½", "中文", "\x1c", "\xa0", "  ", "aaaa", "ing the", "Привет", "🙂", "<|endoftext|>"]
    out = [None, "", " ", "\x01", "one", "a ▁ mark", "▁", "x" * 9000, "ab" * 4000 + "c", "中" * 3000, "\x00", "<s>", "<0x41>"]
    return out + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)] + ["one", "one"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "p", "q", 1) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_rank_file_ids_equal_step_by_step_merging(spark, docs):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in byte_pairs.encode_documents(docs, path).collect()}
    assert got == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(made_up_texts())}
    assert byte_pairs.encode_documents(docs.limit(0), path).count() == 0


def test_an_unreachable_token_is_only_used_for_a_whole_piece(tmp_path):
    import tiktoken

    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"cab": 259, b"bcd": 260, b"aa": 261, b"aaa": 262}
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % r for t, r in ranks.items()))
    library = tiktoken.Encoding("own", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    own, rng = byte_pairs.RankEncoder(str(tmp_path / "ranks"), r"\S+|\s+"), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        assert own.encode_match(text.encode()) == library.encode_ordinary(text)


def plain_alignment(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> list[tuple[list[int], list[int]]]:
    groups, left, right, i, j = [], [], [], 0, 0
    reach_a = reach_b = 0
    while i < len(a) or j < len(b):
        if reach_a <= reach_b and i < len(a):
            left.append(a[i][0])
            reach_a, i = reach_a + len(a[i][1]), i + 1
        else:
            right.append(b[j][0])
            reach_b, j = reach_b + len(b[j][1]), j + 1
        if reach_a == reach_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_token_links(spark, docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    one, other = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    groups, held = {}, Counter()
    for i, text in enumerate(made_up_texts()):
        a = [(x, alignment.byte_level_bytes(one.id_to_token(x))) for x in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        names = [(x, other.id_to_piece(x)) for x in other.encode(text or "")]
        b = [(x, bytes([int(n[3:5], 16)]) if other.is_byte(x) else n.replace("▁", " ").encode()) for x, n in names]
        same = text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode()
        groups[i] = plain_alignment(a, b) if same else []
        held.update({(x, y) for left, right in groups[i] for x in left for y in right})
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    want, written = {}, {}
    for i, found in groups.items():
        links = [(x, y) for left, right in found for x in left for y in right]
        written[i] = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        want[i] = (
            sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(links),
            sum(held[link] == best[link[0]] for link in links), sum(held[link] for link in links),
            hashlib.sha256(written[i].encode()).hexdigest() if found else "",
        )
    assert {r.doc_id: r.groups for r in alignment.aligned_groups(docs, *paths).collect()} == written
    got = alignment.link_statistics(docs, *paths)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert sum(x[0] > 0 for x in want.values()) > 150 and want[6][0] == 0
    assert alignment.link_statistics(docs.limit(0), *paths).count() == 0


def test_a_page_of_several_blocks_counts_like_one_block():
    paths = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    tool = alignment.Aligner(*paths)
    texts = pa.array(made_up_texts())
    parts = []
    for at in range(0, len(texts), 40):
        found = tool.align(texts.slice(at, 40))
        text, pair, times = found.links()
        parts.append(({"doc_id": list(range(at, at + len(found.a_at) - 1))}, pair, times))
    page = alignment._page(5, parts)
    place, times = alignment._from_planes(page["places"]), alignment._from_planes(page["times"])
    whole = tool.align(texts).links()
    assert (page["pairs"][place] == whole[1]).all() and (times == whole[2]).all()
    assert (page["pair_docs"] == [(whole[1] == p).sum() for p in page["pairs"]]).all()


def plain_failures(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return "".join(name for name, failed in checks.items() if failed)


def test_filters_in_every_order(spark, tmp_path):
    rng = random.Random(4)
    base = [" ".join(rng.choices([*"abcdefgh", "Word", "ONE", *map(str, range(n))], k=n)) for n in (3, 150, 210, 400, 400, 230)]
    base += ["", None, "\t a#b \n", "# " * 300, "Ab"]
    rows = [(i, rng.choice(base), rng.choice(["en", "de", None, ""]), "p", "q", 1) for i in range(90)] + [(None, base[2], "en", "p", "q", 1)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)] + [(4, None, 0), (None, 1, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    good, toxic = ({r[0] for r in labels if r[at] == 1 and r[0] is not None} for at in (1, 2))
    first = {}
    for i, text, *_ in rows[:90]:
        first.setdefault(text or "", i)
    want = {}
    for part in ("en", "de", ""):
        mine = [(i, plain_failures(t or "") + ("E" if first[t or ""] != i else "")) for i, t, lang, *_ in rows if (lang or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, fails) for i, fails in left if name in fails]
                redundant = sum(name in fails for _, fails in mine) - len(gone)
                left = [x for x in left if x not in gone]
                shapley[name] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), redundant, sum(fails == name for _, fails in mine),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        for (which, order, step), counts in want.items():
            if which == part:
                counts.append(shapley[order[step - 1]])
    got = queries.filter_order_audit(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", *filter_audit.COUNTS, "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == want
    cells = spark.createDataFrame([], "part string, fails string, docs long, good long, toxic long")
    assert filter_audit.audit_orders(cells, "AB").count() == 0
    assert got.where(F.col("kept").isNull()).count() == 0
