"""Runs of repeated words against a search of every period at every place; all texts are invented."""

from __future__ import annotations

import numpy as np

from riskfold.llm import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch for each period, the smallest period of a stretch only."""
    best: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(6, 4 * period):
                    best.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in best.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts() -> list[str | None]:
    draw = np.random.default_rng(5)
    made: list[str | None] = [None, "", " \n ", "one", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", "x " + "a b c " * 40 + "a b y", "z" * 9000]
    for _ in range(300):  # few kinds of words make many runs, also nested and overlapping ones
        made.append(" ".join(draw.choice(list("abcd")[: draw.integers(1, 5)], draw.integers(1, 60))))
    for _ in range(60):
        words = draw.choice(list("abcdefghijklmnop"), 80).tolist()
        period, start = int(draw.integers(1, 15)), int(draw.integers(0, 60))
        cycle = words[start : start + period]
        made.append("\t".join(words[:start] + (cycle * 9)[: int(draw.integers(4 * period, 8 * period + 1))] + words[start:]))
    return [*made, " ".join(made[-40:]), ("line with six words in it\n" * 700) * 2]


def test_runs_and_collapsed_texts(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    frame = spark.createDataFrame([*rows, rows[9], (None, "b " * 8, None)], "doc_id bigint, text string, runs string").repartition(3)
    result = periodic_runs.find_runs(frame).collect()
    assert len(result) == len(rows) + 2
    for r in result:
        words = ((rows[r.doc_id][1] if r.doc_id is not None else "b " * 8) or "").split()
        want = all_runs(words)
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (len(words), want, collapsed(words, want)), r.doc_id


def test_no_texts(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
