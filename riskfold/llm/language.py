"""Language of texts, and of the spans of mixed ones, from character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm import rolling

#: Slots for hashed character n-grams; with the number of languages they bound the broadcast model.
SLOTS = 1 << 16
#: Labelled texts that a model learns from, about: a seeded sample if there are more.
LEARNED = 20_000
#: Log-probability that a change of language between two words costs.
SWITCH = 12.0
#: A language is a candidate for a script that has this share of its letters.
USES = 0.02
#: Bytes of text whose n-grams are scored at a time, and whose words are labelled at a time.
SCORED, LABELLED = rolling.CHUNK, 12 * rolling.CHUNK
#: First code point of each script range, and the number of its script: 0 none, 1 Latin, 2 Greek, 3 Cyrillic, 4 Armenian,
#: 5 Hebrew, 6 Arabic, 7 Indic, 8 Thai and Lao, 9 Georgian, 10 Hangul, 11 Kana, 12 Han, 13 other.
RANGES = (
    (0x0, 0), (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xAA, 1), (0xAB, 0), (0xB5, 1), (0xB6, 0), (0xBA, 1), (0xBB, 0),
    (0xC0, 1), (0xD7, 0), (0xD8, 1), (0xF7, 0), (0xF8, 1), (0x2B9, 0), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5),
    (0x600, 6), (0x780, 13), (0x900, 7), (0xE00, 8), (0xF00, 13), (0x10A0, 9), (0x1100, 10), (0x1200, 13), (0x1E00, 1), (0x1F00, 2),
    (0x2000, 0), (0x2C00, 13), (0x2E00, 0), (0x3040, 11), (0x3100, 13), (0x3130, 10), (0x3190, 0), (0x3400, 12), (0xA000, 13),
    (0xAC00, 10), (0xD800, 0), (0xF900, 12), (0xFB00, 1), (0xFB07, 13), (0xFE00, 0), (0xFE70, 6), (0xFF00, 0), (0xFF66, 11), (0xFFA0, 10), (0xFFE0, 0),
    (0x10000, 13), (0x1F000, 0), (0x20000, 12), (0x323B0, 0),
)
SCRIPTS = 14
UNKNOWN = "und"
SPANS = "array<struct<lang:string,first_word:int,words:int>>"
_SPAN = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())]))


@cache
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case form, and its script if it is a letter, else 0."""
    points = np.arange(0x110000)
    starts, scripts = np.array(RANGES).T
    script = scripts[np.searchsorted(starts, points, side="right") - 1].astype(np.int8)
    letter = np.array([chr(x).isalpha() for x in points])
    lower = np.array([ord(y) if len(y := chr(x).lower()) == 1 else x for x in points], np.uint32)
    return lower, np.where(letter, np.maximum(script, 1), 0).astype(np.int8)


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Slots of all character n-grams and where each word's begin, then each word's text, letters and script.

    A word is a run of letters.  Its n-grams are pairs and triples of characters, its two edges among them.
    """
    lower, scripts = _alphabet()
    texts = texts.fill_null("").to_pylist()
    points = lower[np.frombuffer(("\n" + "\n".join(texts) + "\n\n").encode("utf-32-le"), np.uint32)].astype(np.uint64)
    script = scripts[points]
    letter = script > 0
    points[~letter] = 0
    at = np.flatnonzero(letter[1:] | letter[:-1]) + 1
    last, middle, first = points[at], points[at - 1], points[np.maximum(at - 2, 0)]
    first[middle == 0] = 0
    pair = last * np.uint64(rolling.BASE) + middle * np.uint64(rolling.SECOND_BASE)
    slots = np.stack([rolling.mix(x) % np.uint64(SLOTS) for x in (pair, pair + (first + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))], axis=1)
    begins = np.flatnonzero(middle == 0)
    starts = at[begins]
    ends = np.cumsum([len(x) + 1 for x in texts])
    return slots.astype(np.int64), begins, np.searchsorted(ends, starts - 1, side="right"), np.diff(begins, append=len(at)) - 1, script[starts]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, log-probabilities by (slot, language), and whether (script, language) are candidates."""

    languages: list[str]
    scores: np.ndarray
    candidates: np.ndarray

    def word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and letters of each word, and its log-probability in each language."""
        slots, begins, row, letters, script = _words(texts)
        if not len(row):
            return row, letters, np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.scores[slots[:, 0]] + self.scores[slots[:, 1]], begins, axis=0)
        able = self.candidates[script]
        # A script that no language uses says nothing.
        return row, letters, np.where(able, scores, np.where(able.any(axis=1, keepdims=True), np.float32(-1e4), np.float32(0)))

    def label(self, row: np.ndarray, scores: np.ndarray, texts: int) -> np.ndarray:
        """The language of each word on the likeliest path through its text, for all texts at once."""
        count = np.bincount(row, minlength=texts)
        order = np.argsort(-count, kind="stable")
        first, count = (np.cumsum(count) - count)[order], count[order]
        live = np.searchsorted(-count, -np.arange(count.max(initial=0)), side="left")
        best, moved = np.zeros(len(row), np.int16), np.zeros(scores.shape, bool)
        so_far = np.zeros((texts, len(self.languages)))
        for step, lanes in enumerate(live):
            word, now = first[:lanes] + step, so_far[:lanes]
            top = now.argmax(axis=1)
            change = now[np.arange(lanes), top][:, None] - SWITCH
            best[word], moved[word] = top, change > now
            so_far[:lanes] = np.maximum(now, change) + scores[word]
        state, out = so_far.argmax(axis=1), np.zeros(len(row), np.int16)
        for step in range(len(live) - 1, -1, -1):
            lanes = live[step]
            word, now = first[:lanes] + step, state[:lanes]
            out[word] = now
            state[:lanes] = np.where(moved[word, now], best[word], now)
        return out


def learn_languages(documents: DataFrame, language: str = "lang", seed: int = 4) -> LanguageModel:
    """Count character n-grams and scripts of each language in labelled texts.

    Of more than ``LEARNED`` texts a seeded sample of about that many is used.  Rows without a text or a label are ignored.
    """
    rows = documents.where(F.col("text").isNotNull() & F.col(language).isNotNull()).select("text", F.col(language).alias("lang"))
    rows = rows.sample(min(1.0, LEARNED / max(1, rows.count())), seed=seed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text", SCORED):
            names, own = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            slots, begins, row, letters, script = _words(batch.column("text"))
            where = np.repeat(own[row], np.diff(begins, append=len(slots)))
            width = SLOTS + SCRIPTS
            total = np.bincount((where[:, None] * width + slots).ravel(), minlength=len(names) * width)
            total += np.bincount(own[row] * width + SLOTS + script, letters, len(names) * width).astype(np.int64)
            found = np.flatnonzero(total)
            yield pa.record_batch(
                [pa.array(names[found // width].tolist(), pa.string()), pa.array(found % width), pa.array(total[found])], names=["lang", "slot", "n"]
            )

    counts = rows.mapInArrow(count, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages, own = np.unique(np.array(counts.column("lang").to_pylist(), object), return_inverse=True)
    table = np.zeros((SLOTS + SCRIPTS, len(languages)))
    table[counts.column("slot").to_numpy(), own] = counts.column("n").to_numpy()
    grams, scripts = table[:SLOTS] + 0.5, table[SLOTS:]
    uses = scripts >= USES * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages.tolist(), np.log(grams / grams.sum(axis=0)).astype(np.float32), uses & (scripts > 0))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Label the words of every text with a language, and the text with the one of most letters.

    The script of a word leaves some languages as candidates.  Each word gets a log-probability in each; the likeliest
    path over all words pays ``SWITCH`` for every change, which keeps short foreign-looking words in their span.

    Returns one row for each input row: doc_id, lang_pred, score (share of letters in that language) and spans (language,
    first word and number of words, counting runs of letters).  Null texts, texts without a letter, and all texts under a
    model without languages are ``und`` with score 0 and no spans.  Of languages with equally many letters the first by name wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in rolling.slices(batches, "text", LABELLED):
            parts, before, size = [], 0, batch.num_rows
            for piece in rolling.slices(iter([batch]), "text", SCORED) if model.languages else ():
                row, letters, scores = model.word_scores(piece.column("text"))
                parts.append((row + before, letters, scores))
                before += piece.num_rows
            row, letters, scores = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 2 + (np.zeros((0, 1)),)
            label = model.label(row, scores, size) if len(row) else row
            width = max(1, len(model.languages))
            share = np.bincount(row * width + label, letters, size * width).reshape(size, width)
            total, top = share.sum(axis=1), share.argmax(axis=1)
            first = np.ones(len(row), bool)
            first[1:] = (row[1:] != row[:-1]) | (label[1:] != label[:-1])
            at = np.flatnonzero(first)
            inner = at - np.searchsorted(row, row[at])
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(label[at].astype(np.int64))), pa.array(inner.astype(np.int32)), pa.array(np.diff(at, append=len(row)).astype(np.int32))],
                fields=list(_SPAN.value_type),
            )
            offsets = np.concatenate(([0], np.cumsum(np.bincount(row[at], minlength=size)))).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column("doc_id"), names.take(pa.array(np.where(total > 0, top, len(model.languages)))),
                    pa.array(share.max(axis=1) / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(offsets), spans),
                ],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(identify, f"doc_id bigint, lang_pred string, score double, spans {SPANS}")
