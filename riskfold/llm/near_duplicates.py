"""Groups of near-duplicate texts by MinHash with tensored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm import buckets, rolling
from riskfold.session import job_path, work_root

#: Each of the two collections holds this many keys of two minhashes; their pairs form SIDE * SIDE tables.
SIDE = 10
#: Documents behind one bucket of table keys.
PER_BUCKET = 10_000
#: Texts around a hub from which is told how frequent their differences from it are.
SAMPLE = 32
#: Up to this many document ids are broadcast to pick their texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("near", pa.int64()), ("far", pa.int64()), ("parts", pa.binary())])
MARK = "key bigint, doc_id bigint, root bigint, n int, size int, at int, offers boolean, seeks boolean"
MARK_NAMES = [x.split()[0] for x in MARK.split(", ")]
#: A hub and the tables, one bit each, in which a text meets it.
_MET = np.dtype([("hub", np.int64), ("low", np.int64), ("high", np.int64)])
SIGNATURE = "doc_id bigint, n_shingles bigint, near bigint, far bigint, parts binary"
_multipliers = np.random.default_rng(6).integers(0, 2**63, 4 * SIDE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of word shingles overlap by ``percent`` or more, directly or through others.

    Words are parted by ASCII white space, A-Z lower-cased.  A text of fewer than
    ``words`` words has one shingle, all of it; one without words has none and is
    linked with nothing.

    A table needs keys of four minhashes to be selective and a hundred tables to miss no
    link.  Instead of 400 minhashes, 40 are computed: two collections of ten keys of two, and
    every pair of a key from each forms the key of one table.  Texts at the threshold then
    miss each other in all tables once in some 14,000 times.  Texts with equal sets are first
    folded into the one with the smallest id.  First every text of a table entry is compared
    with small ids there, the hubs, which joins most groups.  Links between texts that miss
    their hub but not each other are then found by what both changed, see ``_join_around_hubs``.
    Each link is confirmed on the full sets.

    Returns one row for each doc_id: n_shingles, component_id (the smallest id reachable)
    and kept (whether that is its own).  Rows that share a doc_id count as one document, with
    the largest of their sets.  Rows without a doc_id cannot be linked and are left out.
    """
    work_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text"):
            row, shingle = _shingles(batch.column("text"), words)
            size = batch.num_rows
            count = np.bincount(row, minlength=size)
            some = np.flatnonzero(count)
            begins = np.searchsorted(row, some)
            sums, parts = np.zeros((2, size), np.uint64), np.zeros((size, 2 * SIDE), np.uint64)
            if len(some):
                for i, by in enumerate((rolling.BASE, rolling.SECOND_BASE)):
                    sums[i, some] = np.add.reduceat(rolling.mix(shingle * np.uint64(by)), begins)
                low = [np.minimum.reduceat(shingle * m, begins) for m in _multipliers]
                for i in range(2 * SIDE):
                    parts[some, i] = rolling.mix(low[2 * i] * np.uint64(3) + rolling.mix(low[2 * i + 1]) + np.uint64(i))
            columns = [batch.column("doc_id"), pa.array(count.astype(np.int64)), *(pa.array(x.view(np.int64)) for x in sums)]
            yield pa.record_batch([*columns, pa.array([x.tobytes() for x in parts], pa.binary())], schema=_SIGNATURE)

    signed = texts.mapInArrow(sign, SIGNATURE).groupBy("doc_id").agg(F.max(F.struct("n_shingles", "near", "far", "parts")).alias("s"))
    signed = signed.select("doc_id", "s.*").checkpoint()
    leaders = signed.where("n_shingles > 0").groupBy("near", "far", "n_shingles").agg(F.min_by(F.struct("doc_id", "parts"), "doc_id").alias("lead"))
    n = max(1, -(-signed.count() // PER_BUCKET))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            order = np.argsort(ids)
            ids = ids[order]
            key = _table_keys(batch.column("parts"))[order].reshape(-1)
            row = np.repeat(np.arange(len(ids)), SIDE * SIDE)
            order, group, begins = buckets.key_groups(key)
            hub = order[begins]
            near = np.ones(len(order), bool)
            near[begins] = False
            own, met = _tables_met(row[order[near]], row[hub[group[near]]], order[near] % (SIDE * SIDE))
            met["hub"] = ids[met["hub"]]
            keys = key[hub]
            yield buckets.batch(
                buckets.blocks(
                    n, ids, row[hub], np.zeros(len(hub), np.int64), (hub % (SIDE * SIDE)).astype(np.uint8), (keys >> np.uint64(32)).astype(np.uint32),
                    ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(n)).astype(np.int64),
                )
                + buckets.answers(n, ids, own, np.zeros(len(own), np.int64), met)
            )

    def meet(table: pa.Table) -> pa.Table:
        (docs, _, number, keys), (settled, _, hubs) = buckets.gathered(table, np.uint32, np.uint8, _MET)
        order = np.argsort(docs, kind="stable")
        docs, number, keys = docs[order], number[order], keys[order]
        order, group, begins = buckets.key_groups(keys)
        own, hub = docs[order], docs[order[begins]][group] if len(order) else docs
        apart = own != hub
        own, met = _tables_met(own[apart], hub[apart], number[order][apart])
        own, met = np.concatenate((settled, own)), np.concatenate((hubs, met))
        return pa.table({"doc_id": own} | {x: np.ascontiguousarray(met[x]) for x in _MET.names})

    # Full tasks settle more entries themselves, which leaves fewer hubs.
    pairs = (
        leaders.select("lead.*").coalesce(n).mapInArrow(tables, buckets.BLOCK).groupBy("bucket").applyInArrow(meet, "doc_id bigint, hub bigint, low bigint, high bigint")
        .groupBy("doc_id", "hub").agg(F.bit_or("low").alias("low"), F.bit_or("high").alias("high"))
    )

    pairs = pairs.checkpoint()
    groups = connected(_confirmed(pairs.select("doc_id", "hub"), texts, words, percent))
    groups = _join_around_hubs(_frames(pairs, groups), groups, texts, words, percent)
    leaders = leaders.select("near", "far", "n_shingles", F.col("lead.doc_id").alias("leader"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "leader")).otherwise(F.col("doc_id"))
    return (
        signed.drop("parts").join(leaders, ["near", "far", "n_shingles"], "left")
        .join(groups.withColumnRenamed("node", "leader"), "leader", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def _tables_met(own: np.ndarray, hub: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a text and a hub, with all tables in which they meet."""
    order = np.lexsort((hub, own))
    own, hub, table = own[order], hub[order], table[order].astype(np.int64)
    first = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (np.diff(hub, prepend=-1) != 0))
    met = np.zeros(len(first), _MET)
    if len(first):
        half = SIDE * SIDE // 2
        met["hub"] = hub[first]
        met["low"] = np.bitwise_or.reduceat(np.where(table < half, np.int64(1) << (table % half), 0), first)
        met["high"] = np.bitwise_or.reduceat(np.where(table < half, 0, np.int64(1) << (table % half)), first)
    return own[first], met


def _frames(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts with the roots of the last hubs of their table entries: texts of one entry then have one in common.

    The hub that a text meets in an entry may have met a smaller one there, which then is the last.
    """
    roots = groups.toDF("hub", "root")
    met = pairs.join(roots, "hub", "left").withColumn("root", F.coalesce("root", "hub")).checkpoint()
    beyond = met.groupBy(F.col("doc_id").alias("own"), F.col("root").alias("next")).agg(F.bit_or("low").alias("next_low"), F.bit_or("high").alias("next_high"))
    further = met.join(beyond, (F.col("hub") == F.col("own")) & (F.col("low").bitwiseAND(F.col("next_low")) + F.col("high").bitwiseAND(F.col("next_high")) > 0))
    left = beyond.groupBy(F.col("own").alias("hub")).agg(F.bit_or("next_low").alias("next_low"), F.bit_or("next_high").alias("next_high"))
    last = met.join(left, "hub", "left").where(
        F.col("next_low").isNull() | (F.col("low").bitwiseAND(F.bitwise_not("next_low")) + F.col("high").bitwiseAND(F.bitwise_not("next_high")) > 0)
    )
    frames = last.select("doc_id", "root").union(further.select("doc_id", "next")).union(met.select("hub", "root"))
    return frames.toDF("doc_id", "hub").where("doc_id <> hub").distinct()


def _with_texts(pairs: DataFrame, texts: DataFrame, *more: str) -> DataFrame:
    """Pairs (doc_id, hub) with the texts of both."""
    pairs = pairs.checkpoint()
    paired = pairs.select("doc_id").distinct().union(pairs.select("hub").distinct()).distinct().checkpoint()
    some = texts.join(F.broadcast(paired) if paired.count() <= BROADCAST_IDS else paired, "doc_id", "left_semi")
    hubs = some.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text"))
    return pairs.join(some, "doc_id").join(hubs, "hub").select("doc_id", "hub", *more, "text", "hub_text")


def _differences(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, ...]:
    """Sizes of both sets in each row; and row, shingle and side (1 for the hub) of all shingles that only one of them holds."""
    (row, shingle), (hub_row, hub) = (_shingles(batch.column(x), words) for x in ("text", "hub_text"))
    rows, both = np.concatenate((row, hub_row)), np.concatenate((shingle, hub))
    side = np.repeat(np.array([0, 1], np.int8), [len(row), len(hub_row)])
    order = np.lexsort((both, rows))
    rows, both, side = rows[order], both[order], side[order]
    same = (rows[1:] == rows[:-1]) & (both[1:] == both[:-1])
    alone = ~(np.append(same, False) | np.append(False, same))[: len(rows)]
    return np.bincount(row, minlength=batch.num_rows), np.bincount(hub_row, minlength=batch.num_rows), rows[alone], both[alone], side[alone]


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough, as links (a, b)."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text", rolling.CHUNK):
            n, hub_n, row, _, _ = _differences(batch, words)
            apart = np.bincount(row, minlength=batch.num_rows)
            near = (100 + percent) * apart <= (100 - percent) * (n + hub_n)
            yield batch.select(["doc_id", "hub"]).filter(pa.array(near))

    return _with_texts(pairs, texts).mapInArrow(confirm, "doc_id bigint, hub bigint").toDF("a", "b")


def _join_around_hubs(frames: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Join groups by the links between their texts that share a hub, without comparing all of them.

    A text is described by its differences from the hub.  Two texts x and y with a and b differences, c of them in common, are
    a + b - 2c apart, so for a link c must be large: if x is not linked with the hub itself, less than half of the differences of y may
    come before the first common one, in any order.  With the rarest first, these are changes that hardly any other text
    has, and most texts around a hub never meet.  Those that do are compared in full.

    What is rare is told from ``SAMPLE`` texts around each hub; this order affects the time only, not the result.
    """
    roots = groups.withColumnRenamed("node", "doc_id")
    members = frames.join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    split = members.groupBy("hub").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    around = members.join(split.select("hub"), "hub").checkpoint()

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text", rolling.CHUNK):
            _, _, row, shingle, _ = _differences(batch, words)
            yield pa.record_batch([batch.column("hub").take(pa.array(row)), pa.array(shingle.view(np.int64))], names=["hub", "key"])

    place = F.row_number().over(Window.partitionBy("hub").orderBy(F.xxhash64("doc_id")))
    sample = around.select("doc_id", "hub").withColumn("place", place).where(F.col("place") <= SAMPLE).drop("place")
    common = _with_texts(sample, texts).mapInArrow(differing, "hub bigint, key bigint").groupBy("hub", "key").count().where("count > 1")
    common = common.groupBy("hub").agg(F.sort_array(F.collect_list(F.struct(F.shiftright("key", 32).cast("int").alias("key"), F.col("count").cast("tinyint").alias("count")))).alias("common"))
    common = common.select("hub", "common.key", "common.count")

    apart, alike = 100 - percent, 100 + percent

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text", rolling.CHUNK):
            n, hub_n, row, shingle, side = _differences(batch, words)
            frequent = np.zeros(len(row), np.int64)
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
            for i, (keys, counts) in enumerate(zip(batch.column("key"), batch.column("count"), strict=True)):
                if keys.is_valid and edges[i] < edges[i + 1]:
                    keys, own = keys.values.to_numpy(), (shingle[edges[i] : edges[i + 1]].view(np.int64) >> 32).astype(np.int32)
                    at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    frequent[edges[i] : edges[i + 1]] = np.where(keys[at] == own, counts.values.to_numpy()[at], 0)
            order = np.lexsort((shingle, side, frequent, row))
            row, shingle = row[order], shingle[order]
            at, size = np.arange(len(row)) - edges[row], np.diff(edges)
            reach = apart * n * (100 + percent) // percent  # in shingles times ``alike``, like all below
            offers = (2 * alike * at < (alike * size + apart * (n - hub_n))[row]) & (alike * at <= reach[row])
            linked = alike * size <= apart * (n + hub_n)
            seeks = (alike * at <= reach[row]) & ~linked[row]
            sent, own = np.flatnonzero(offers | seeks), np.flatnonzero(linked)
            hub = batch.column("hub").to_numpy()
            # A text meets others around the same hub only, so the hub is part of the key.  A link with the hub itself is a row without a place.
            key = rolling.mix(shingle[sent] + rolling.mix(hub.view(np.uint64))[row[sent]]).view(np.int64)
            row, place, key = np.append(row[sent], own), np.append(at[sent], 0 * own - 1), np.append(key, hub[own])
            offers, seeks = np.append(offers[sent], own < 0), np.append(seeks[sent], own < 0)
            doc, root = (batch.column(x).take(pa.array(row)) for x in ("doc_id", "root"))
            counts = (pa.array(x.astype(np.int32)) for x in (n[row], size[row], place))
            yield pa.record_batch([pa.array(key), doc, root, *counts, pa.array(offers), pa.array(seeks)], names=MARK_NAMES)

    rows = _with_texts(around.select("doc_id", "hub", "root"), texts, "root").join(common, "hub", "left")
    path = job_path(texts.sparkSession, "near_duplicates", uuid.uuid4().hex)
    rows.mapInArrow(mark, MARK).write.parquet(path)
    marks = texts.sparkSession.read.parquet(path)
    groups = connected(groups.toDF("a", "b").union(marks.where("at < 0").select("doc_id", "key")))
    # Most differences are in one text only; the others are few.
    shared = marks.where("at >= 0").groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("seeks").alias("sought"), F.max("offers").alias("offered"))
    marks = marks.where("at >= 0").join(shared.where("low < high and sought and offered").select("key"), "key")
    # Links with hubs have joined many of these texts by now.
    marks = marks.drop("root").join(groups.toDF("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")).checkpoint()
    split = marks.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    marks = marks.join(split.select("key"), "key", "left_semi")
    x = marks.where("seeks").select("key", *(F.col(c).alias(f"x_{c}") for c in ("doc_id", "root", "n", "size", "at")))
    y = marks.where("offers").drop("offers", "seeks")
    room = apart * (F.col("n") + F.col("x_n"))
    fits = (2 * alike * F.col("at") <= alike * (F.col("size") - F.col("x_size")) + room) & (2 * alike * F.col("x_at") <= alike * (F.col("x_size") - F.col("size")) + room)
    met = x.join(y, "key").where((F.col("root") != F.col("x_root")) & fits)
    met = met.select(F.greatest("doc_id", "x_doc_id").alias("doc_id"), F.least("doc_id", "x_doc_id").alias("hub")).distinct()
    return connected(groups.toDF("a", "b").union(_confirmed(met, texts, words, percent)))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: rows (node, root), without nodes that have no link.

    Alternates two steps over all links until nothing changes: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones.  Each step
    keeps the components, and chains shorten by half; the links end as stars.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    mark = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "near")
        low = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
        large = both.join(low, "node").where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select("a", "b", "low")
        links = small.select("a", F.col("low").alias("b")).union(small.select(F.col("b").alias("a"), F.col("low").alias("b"))).where("a > b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.toDF("node", "root")
        mark = now


def _table_keys(parts: pa.Array) -> np.ndarray:
    """The key of each text in each table, one row for each text."""
    parts = np.frombuffer(b"".join(parts.to_pylist()), np.uint64).reshape(len(parts), 2 * SIDE)
    table = np.arange(SIDE * SIDE, dtype=np.uint64).reshape(1, SIDE, SIDE)
    return rolling.mix(parts[:, :SIDE, None] * np.uint64(5) + parts[:, None, SIDE:] + table).reshape(len(parts), SIDE * SIDE)


def _shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct shingles of each text, in that order."""
    data, offsets = rolling.text_buffer(column)
    starts, ends, row = rolling.word_spans(data, offsets)
    key = rolling.word_hashes(data, starts, ends, fold_case=True)
    windows = rolling.window_hashes(key, words)
    inside = row[words - 1 :] == row[: len(windows)]
    rows, shingles = [row[: len(windows)][inside]], [windows[inside]]
    count = np.bincount(row, minlength=len(column))
    for size in range(1, words):
        first = np.searchsorted(row, np.flatnonzero(count == size))
        rows.append(row[first])
        shingles.append(rolling.window_hashes(key, size)[first] if len(first) else np.zeros(0, np.uint64))
    row, shingle = np.concatenate(rows), np.concatenate(shingles)
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    return row[first], shingle[first]
