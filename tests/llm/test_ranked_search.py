"""Ranked search against scoring every document for every item; all texts are invented."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from riskfold.llm import ranked_search

SCHEMA = "doc_id bigint, text string, score int"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(documents, items, top: int = 50) -> set[tuple]:
    docs = [(i, Counter(terms(t))) for i, t in documents if i is not None]
    n, every = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, words in wanted.items():
        scored = []
        for doc, count in docs:
            m = 50 + 50 * count.total() * n // every if every else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * count[t] // (1000 * count[t] + 20 * m)) for t in words if count[t]
            )
            scored += [(-score, doc)] if score > 0 else []
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)}
    return out


def invented() -> tuple[list, list]:
    draw = np.random.default_rng(8)
    kinds = [f"wörd{i}" if i % 3 else f"T{i}" for i in range(400)]
    odds = 1 / np.arange(1, 401)
    text = lambda n: " ".join(draw.choice(kinds, n, p=odds / odds.sum()))
    documents = [(i, text(int(draw.integers(1, 200)))) for i in range(700)]
    documents += [(700 + i, documents[5][1]) for i in range(120)]  # ties that reach over the last rank
    documents += [(900, None), (901, ""), (902, "... !"), (903, "t0 " * 20_000), (None, documents[5][1])]
    items = [(i, text(int(draw.integers(1, 60)))) for i in range(25)]
    return documents, [*items, (30, documents[5][1]), (31, None), (32, "nowhere"), (3, "t0, T3!"), (None, "T6")]


def test_ranking(spark, monkeypatch):
    documents, items = invented()
    frame = spark.createDataFrame([(*d, 1) for d in documents], SCHEMA).repartition(5)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    want = plain_ranking(documents, items)
    assert {tuple(r) for r in ranked_search.search(frame, queries).collect()} == want
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 1500)  # several blocks of items
    assert {tuple(r) for r in ranked_search.search(frame, queries).collect()} == want


def test_pieces_and_short_reads(spark):
    """Many small pieces and a short first read take the same documents."""
    documents, items = invented()
    import pyarrow as pa

    from riskfold.llm.ranked_search import Corpus, _Lists, _terms

    batch = pa.record_batch([pa.array([i for i, _ in documents[:700]]), pa.array([t for _, t in documents[:700]])], names=["doc_id", "text"])
    keys = np.unique(_terms(pa.array([items[0][1]]))[1])
    corpus = Corpus(700, 70_000, np.arange(1, len(keys) + 1) * 100)
    whole = _Lists(batch, keys, corpus).best(np.arange(len(keys)), *np.zeros((2, 0), np.int64), 10)
    best = tuple(np.zeros((2, 0), np.int64))
    for at in range(0, 700, 33):
        best = _Lists(batch.slice(at, 33), keys, corpus).best(np.arange(len(keys)), *best, 10)
    assert [x.tolist() for x in best] == [x.tolist() for x in whole]


def test_empty_tables(spark):
    documents, items = (spark.createDataFrame([(1, "a b")], f"{x} bigint, text string") for x in ("doc_id", "item_id"))
    assert ranked_search.search(documents.where("false"), items).count() == 0
    assert ranked_search.search(documents, items.where("false")).count() == 0
    assert ranked_search.search(documents, items).count() == 1
