"""Order MinHash fingerprints against a version that orders all shingles anew for each slot; all texts are invented."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskfold.llm import order_minhash

U64, LOW = 2**64, 2**30 - 1


def chained(*values: bytes) -> int:
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def signed(x: int) -> int:
    return x - U64 if x >= 2**63 else x


def plain_fingerprint(text: str | None) -> str:
    words = (text or "").encode().split() or [b""]
    marks, seen = [], Counter()
    for i in range(max(1, len(words) - 2)):
        mark = chained(*words[i : i + 3]) & ~LOW
        before = seen[mark]
        seen[mark] += 1
        if before:
            mark = chained(mark.to_bytes(8, "little"), before.to_bytes(4, "little")) & ~LOW
        marks.append((mark, i))
    out = ""
    for slot in range(64):
        bound = slot * 2**58 - 2**63
        smallest = sorted(marks, key=lambda m: (signed(m[0]) + m[1] - bound) % U64)[:2]
        out += f"{chained(*((m >> 30).to_bytes(8, 'little') for m, _ in sorted(smallest, key=lambda m: m[1]))) & 0xFFFF:04x}"
    return out


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def prints(spark):
    base, other = words(1, 900), words(2, 900)
    texts = {
        "none": None, "empty": "", "blank": " \n\t ", "one": "one", "two": "one two", "three": "one\ttwo\nthree", "same": "again " * 3000, "long": "x" * 50_000,
        "base": " ".join(base), "copy": " ".join(base), "edited": " ".join("new" if i % 90 == 7 else w for i, w in enumerate(base)),
        "moved": " ".join(base[450:] + base[:450]), "shuffled": " ".join(np.random.default_rng(3).permutation(np.array(base).reshape(-1, 6)).ravel()),
        "half": " ".join(base[:450] + other[450:]), "other": " ".join(other), "lines": "a line of words\n" * 40 + " ".join(other[:50]),
    }
    rows = spark.createDataFrame([(k, v, 7) for k, v in texts.items()], "name string, text string, words int")
    rows = order_minhash.with_fingerprint(rows, "text", "print")
    assert rows.columns == ["name", "text", "words", "print"]
    return texts, rows


def test_every_text_has_the_plain_fingerprint(prints):
    texts, rows = prints
    assert {r["name"]: r["print"] for r in rows.collect()} == {k: plain_fingerprint(v) for k, v in texts.items()}


def test_likeness_falls_with_edits_and_order(prints):
    _, rows = prints
    base = rows.where("name = 'base'").select(F.col("print").alias("own"))
    near = {r["name"]: r["near"] for r in rows.join(F.broadcast(base)).select("name", order_minhash.likeness(F.col("own"), F.col("print")).alias("near")).collect()}
    assert near["copy"] == 1 and near["other"] == near["none"] == 0
    assert near["edited"] > near["moved"] > near["half"] > 0
    assert near["edited"] > near["shuffled"]


def test_no_rows(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert order_minhash.with_fingerprint(nothing, "text", "print").count() == 0
