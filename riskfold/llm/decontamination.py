"""Search of benchmark passages in training texts, with built-in column functions only."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.session import work_root

#: Up to this many distinct benchmark windows (some 300 MB) are broadcast; a larger set is joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
#: What parts words: all of ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; null has none."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find every occurrence of benchmark text, by windows of ``window`` consecutive words.

    An item with fewer words is one window.  The distinct windows form a hash set, which is broadcast
    if it is small enough.  Each text is scanned once: all its token windows are hashed, probe the set, and a hit
    counts only if the words themselves are equal.

    Returns one row for each doc_id: n_words, n_hit (words inside any occurrence), items (ids of the
    items that occur, as sorted text) and spans (start and number of words of each hit window).  Null and
    empty texts have no words.  Items without words are never found; an item without an id marks words but is
    not named.  Rows that share a doc_id, or have none, are judged as one document: hits are united and the
    longest text counts.
    """
    work_root(documents.sparkSession)
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("words")).where("size(words) > 0")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))))
    windows = (
        words.select("item", "words", start.alias("at")).select("item", F.slice("words", F.col("at"), window).alias("gram"))
        .groupBy("gram").agg(F.collect_set("item").alias("found"))
        .select("gram", "found", F.size("gram").alias("width"), F.xxhash64("gram").alias("key")).checkpoint()
    )
    widths = sorted(r.width for r in windows.select("width").distinct().collect())
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    texts = documents.select(F.col("doc_id"), normal_words(F.col("text")).alias("words"))
    # The first key is null: it keeps a row for texts without a hit.  Windows of each width follow.
    # The outer form of explode spares a filter on its size, which would compute all keys twice.
    keys, before = [F.array(F.lit(None).cast("bigint"))], F.lit(1)
    offset = F.lit(0)
    for width in widths:
        places = F.size("words") - width + 1
        keys.append(F.when(places > 0, F.transform(F.sequence(F.lit(1), F.greatest(places, F.lit(1))), _window(width))).otherwise(F.array().cast("array<bigint>")))
        offset = F.when(F.col("width") == width, before).otherwise(offset)
        before = before + F.greatest(places, F.lit(0))
    probes = texts.select("doc_id", "words", F.concat(*keys).alias("keys")).select("doc_id", "words", F.posexplode_outer("keys").alias("at", "probe"))
    same = (F.col("probe") == F.col("key")) & (F.slice("words", F.col("at") - offset + 1, F.col("width")) == F.col("gram"))
    hits = probes.join(windows, same, "left").where("at = 0 or key is not null")
    span = F.when(F.col("key").isNotNull(), F.struct((F.col("at") - offset).alias("start"), F.col("width").alias("words")))
    found = hits.select("doc_id", F.size("words").alias("n_words"), span.alias("span"), "found").groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items"),
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["words"] - 1)))
    return found.select("doc_id", "n_words", F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"), "items", "spans")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.  Each row without a doc_id is judged alone."""
    work_root(documents.sparkSession)

    def clean(rows: DataFrame, texts: DataFrame) -> DataFrame:
        return rows.join(find_benchmark_text(texts, benchmark, window).where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")

    named = documents.where("doc_id is not null")
    # The keys of the other rows are stored, because they could differ if they were made again for the removal.
    others = documents.where("doc_id is null").select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("doc_id")).checkpoint()
    if others.isEmpty():
        return clean(named, named)
    return clean(named, named).unionByName(clean(others, others.select("doc_id", "row.text")).select("row.*"))


def _window(width: int) -> Callable[[Column], Column]:
    """The hash of the window of a text that begins at a word."""
    return lambda i: F.xxhash64(F.slice("words", i, width))
