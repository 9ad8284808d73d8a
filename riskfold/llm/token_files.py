"""Token-id shards with a minimal perfect hash index, written and read through Spark alone."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.llm import rolling

#: Bytes of text that go into one shard; a task holds one shard in memory.
PER_SHARD = 12_000_000
#: Texts whose words are looked up together, each distinct word once.
TEXTS = 500
#: Words in each of the two generations whose ids a worker remembers.
REMEMBERED = 400_000
#: New words given to the tokenizer as one text; most of the time for a word alone is spent on starting and ending it.
TOGETHER = 64
#: Stands after each of them.  A word whose ids hold that of the mark is encoded alone.
MARK = "\x01"
MAGIC = b"TOKSHRD1"
#: Key under which a document without an id is stored.
NO_ID = -(2**63)


class WordMemory:
    """Ids of the words met lately.

    When the younger generation is full it becomes the older one, whose words are forgotten
    unless they have come up since.  Frequent words thus stay, and memory is bounded.
    """

    def __init__(self) -> None:
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes], encode: Callable[[list[str]], list[bytes]]) -> dict[bytes, bytes]:
        """A table that holds the ids of at least these distinct words; unknown ones are encoded."""
        if len(self.young) > REMEMBERED:
            self.young, self.old = {}, self.young
        missing = [w for w in words if w not in self.young]
        new = [w for w in missing if w not in self.old]
        self.young.update((w, self.old[w]) for w in missing if w in self.old)
        self.young.update(zip(new, encode([w.decode() for w in new]), strict=True))
        return self.young


_tokenizers: dict[str, tuple[object, WordMemory]] = {}


class PerfectHash:
    """Maps n distinct 64-bit keys to 0..n-1 in constant time, in some three bits a key.

    Level by level, every key sets a bit at its hash unless another key wants the same one; those that
    collide go on to the next level.  A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        flat = np.concatenate([np.zeros(0, bool), *levels])
        self.rank = np.cumsum(flat) - 1
        self.first = np.cumsum([0] + [len(x) for x in levels])

    @staticmethod
    def hashes(keys: np.ndarray, level: int) -> np.ndarray:
        return rolling.mix(keys.view(np.uint64) * np.uint64(rolling.BASE) + np.uint64(level * rolling.SECOND_BASE % 2**64))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = (cls.hashes(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not built in gets any number, or -1."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for i, level in enumerate(self.levels):
            at = (self.hashes(keys[open_], i) % np.uint64(len(level))).astype(np.int64)
            hit = level[at]
            out[open_[hit]] = self.rank[self.first[i] + at[hit]]
            open_ = open_[~hit]
        return out


class Shard:
    """One file: magic, widths and counts, index, document keys in order, then the bare ids of all documents.

    The index is a perfect hash over the distinct keys and, at each key's number, a fingerprint of the key, the
    place of its first document and the number of its documents.
    """

    HEAD = struct.Struct("<8sIIII")

    def __init__(self, data: bytes) -> None:
        magic, width, n, own, depth = self.HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = self.HEAD.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, count, at)
            at += out.nbytes
            return out

        sizes = take("<u4", depth)
        self.index = PerfectHash([np.unpackbits(take("u1", -(-int(x) // 8)), count=int(x)).astype(bool) for x in sizes])
        self.prints, self.places, self.copies = take("<u4", own), take("<u4", own), take("<u4", own)
        self.keys, self.starts = take("<i8", n), np.concatenate(([0], np.cumsum(take("<u4", n), dtype=np.int64)))
        self.ids = take(f"<u{width}", int(self.starts[-1]))

    @classmethod
    def build(cls, keys: np.ndarray, lengths: np.ndarray, payload: bytes, width: int) -> bytes:
        """``keys`` are sorted; documents with equal keys stand together."""
        own, place, copies = np.unique(keys, return_index=True, return_counts=True)
        index = PerfectHash.build(own)
        order = np.argsort(index(own))
        parts = [cls.HEAD.pack(MAGIC, width, len(keys), len(own), len(index.levels))]
        parts += [np.array([len(x) for x in index.levels], "<u4").tobytes(), *(np.packbits(x).tobytes() for x in index.levels)]
        parts += [cls.fingerprints(own)[order].tobytes(), place[order].astype("<u4").tobytes(), copies[order].astype("<u4").tobytes()]
        return b"".join([*parts, keys.astype("<i8").tobytes(), lengths.astype("<u4").tobytes(), payload])

    @staticmethod
    def fingerprints(keys: np.ndarray) -> np.ndarray:
        return (PerfectHash.hashes(keys, 99) >> np.uint64(32)).astype("<u4")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of the first document of each key, or -1; a foreign key passes once in four billion times."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        number = self.index(keys)
        known = (number >= 0) & (self.prints[number] == self.fingerprints(keys))
        return np.where(known, self.places[number].astype(np.int64), -1)

    def document(self, place: int) -> np.ndarray:
        """Ids of the document at a place."""
        return self.ids[self.starts[place] : self.starts[place + 1]]


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, width: int = 2, words_apart: bool = True
) -> None:
    """Encode every text and write its ids, closed by ``end_id``, to shards under ``path`` in ascending order of doc_id.

    ``tokenizer`` is a file of the tokenizers library that all executors can read.  ``width`` is the bytes of an id.
    ``words_apart`` says that the tokenizer drops white space and never joins two words, so that each distinct word
    need be encoded once for a worker and not once for each occurrence.

    A null or empty text is a lone end.  Rows without a doc_id come first.  Rows that share a doc_id stand next to
    each other, in order of their text, and the index leads to the first.  Existing shards under ``path`` are replaced.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shards = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PER_SHARD))
    close = int(end_id).to_bytes(width, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lengths, payload = [np.zeros(0, np.int64)], [], []
        for batch in batches:
            keys.append(batch.column("doc_id").to_numpy())
            for text in _encoded(batch.column("text"), tokenizer, width, words_apart):
                payload += (text, close)
                lengths.append(len(text) // width + 1)
        if lengths:
            shard = Shard.build(np.concatenate(keys), np.array(lengths), b"".join(payload), width)
            yield pa.record_batch([pa.array([shard], pa.binary())], names=["value"])

    # The text writer puts out the bytes of a string as they are, and a line break after them.
    ordered = texts.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string")).write.mode("overwrite").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards under ``path``: doc_id, start (ids of all documents before it) and ids (binary, 32-bit little-endian)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
                shard = Shard(data)
                first = shard.find(shard.keys)
                place = first + np.arange(len(first)) - np.searchsorted(shard.keys, shard.keys)
                for begin in range(0, len(place), 500):
                    some = place[begin : begin + 500]
                    yield pa.record_batch(
                        [
                            pa.array([os.path.basename(name)] * len(some)), pa.array(shard.keys[some]), pa.array(shard.starts[some]),
                            pa.array([shard.document(i).astype("<u4").tobytes() for i in some], pa.binary()),
                        ],
                        names=["shard", "doc_id", "at", "ids"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    read = files.mapInArrow(parse, "shard string, doc_id bigint, at bigint, ids binary")
    # One row for each shard is numbered by a single task.
    sizes = files.mapInArrow(_shard_sizes, "shard string, size bigint")
    before = F.sum("size").over(Window.orderBy(shard_number(F.col("shard"))).rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("base"))
    return read.join(F.broadcast(bases), "shard").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("base") + F.col("at")).alias("start"), "ids"
    )


def shard_number(name: Column) -> Column:
    """The number in a part file's name; names do not sort by it once it has more than five digits."""
    return F.regexp_extract(name, r"^part-(\d+)", 1).cast("bigint")


def _shard_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of ids in each shard."""
    for batch in batches:
        for name, data in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
            yield pa.record_batch([pa.array([os.path.basename(name)]), pa.array([len(Shard(data).ids)], pa.int64())], names=["shard", "size"])


def _encoded(texts: pa.Array, path: str, width: int, words_apart: bool) -> Iterator[bytes]:
    """Ids of each text as bytes."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _tokenizers[path] = Tokenizer.from_file(path), WordMemory()
    tokenizer, memory = _tokenizers[path]
    kind = f"<u{width}"

    def encode(pieces: list[str]) -> list[bytes]:
        ids = [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        data = np.fromiter(chain.from_iterable(ids), kind).tobytes()
        return [data[width * a : width * b] for a, b in pairwise(accumulate(map(len, ids), initial=0))]

    def encode_words(words: list[str]) -> list[bytes]:
        mark = tokenizer.encode(MARK, add_special_tokens=False).ids
        groups, out = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)], []
        joined = tokenizer.encode_batch_fast(["".join([f"{w} {MARK} " for w in group]) for group in groups], add_special_tokens=False)
        for group, found in zip(groups, joined, strict=True):
            ids = np.array(found.ids, kind)
            ends = np.flatnonzero(ids == mark[0]).tolist() if len(mark) == 1 else []
            if len(ends) == len(group):
                data = ids.tobytes()
                out += [data[width * (a + 1) : width * b] for a, b in pairwise([-1, *ends])]
            else:
                out += encode(group)
        return out

    if not words_apart:
        yield from encode(texts.to_pylist())
        return
    for begin in range(0, len(texts), TEXTS):
        split = pc.ascii_split_whitespace(texts.slice(begin, TEXTS))
        words = split.flatten().dictionary_encode()
        own = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        known = memory.ids(own, encode_words)
        # The ids of all words, in order, are one buffer.  White space around a text leaves empty words, which have no ids.
        ids = pa.array([known[w] for w in own], pa.binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32) if len(ids) else np.zeros(1, np.int32)
        data = ids.buffers()[2].to_pybytes() if ends[len(ids)] else b""
        for a, b in pairwise(ends[split.offsets.to_numpy()].tolist()):
            yield data[a:b]
