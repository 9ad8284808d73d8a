"""Mixing of sources to target weights with a limit on repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import work_root

#: Number of words: runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
#: Up to this many sources are broadcast to the documents; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORDS)), F.lit(0)).cast("bigint")


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.5, epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how often each document goes into a mix of ``share`` times all words.

    ``weights`` has one row (source, weight) for each source; sources that it lacks, or
    whose weight is not positive, get nothing.  The total is shared by weight, like water
    poured into basins: a source whose share passes ``epochs`` times its size is full, and what runs over goes
    to the others by their weights until none is above.  If all are full, the mix is smaller than asked for.

    A source that is taken 1.4 times goes in once whole, and once more with documents that hold 0.4 of its
    words.  These are the first in the order of a seeded hash of their id, up to the one that comes nearest to the
    target; the order is cut into slices, so that a source of any size is added up in parallel.

    Returns the rows of ``documents`` with all their columns, and mix_size (words), mix_source_size, mix_target
    (both of the source) and mix_copies.  A null source is a source; null and empty texts have size 0 and follow
    their hash.  Rows that share a doc_id are taken alike.  The same input gives the same mix.
    """
    work_root(documents.sparkSession)
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    slices = (
        documents.select("source", word_count(F.col("text")).alias("size"), order.alias("turn"))
        .withColumn("slice", F.shiftright("turn", 52)).checkpoint()
    )
    sizes = slices.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    weights = weights.select(F.col("source").alias("name"), F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), (F.col("source_size") * epochs).alias("most")
    ).checkpoint()
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * level
        held, open_ = sources.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        rise = max(level, (total - held) / open_) if open_ else level
        if not open_ or rise <= level * (1 + 1e-12):
            break
        level = rise
    target = F.when(full, F.col("most")).otherwise(F.col("weight") * level) if open_ else F.when(F.col("weight") > 0, F.col("most")).otherwise(0.0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("target", target).withColumn("whole", whole)
    sources = sources.select("source", "source_size", "target", "whole", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))

    # Where the order of each source is cut, so that the words before the cut come nearest to the rest.
    before = F.sum("size").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(F.col("source").alias("name"), F.col("slice").alias("part"), F.coalesce(before, F.lit(0)).alias("before"))
    starts = starts.join(sources.select("source", "rest"), F.col("name").eqNullSafe(F.col("source")), "inner").drop("source")
    inside = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("turn"))
    middle = F.col("before") + F.col("inside") - F.col("size") / 2
    cuts = (
        slices.withColumn("inside", inside).join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("part")))
        .where(middle < F.col("rest")).groupBy(F.col("source").alias("name")).agg(F.max("turn").alias("last"))
    )
    sources = sources.join(cuts, F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"), "whole", "last"
    ).checkpoint()
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    again = F.coalesce((order <= F.col("mix.last")).cast("int"), F.lit(0))
    added = {
        "mix_source_size": F.col("mix.mix_source_size"), "mix_target": F.col("mix.mix_target"),
        "mix_copies": (F.col("mix.whole") + again).cast("int"), "mix_size": word_count(F.col("text")),
    }
    # Columns of the documents may have the names of those in the table of sources.
    own = [F.col(f"row.`{c}`") for c in documents.columns if c not in added]
    joined = documents.alias("row").join(sources.alias("mix"), F.col("row.source").eqNullSafe(F.col("mix.mix_source")), "left")
    return joined.select(*own, *(v.alias(k) for k, v in added.items()))


def cycled_weights(documents: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for each source: the cycle repeated over the sources in order of their code points, null last.

    One task numbers the sources; it gets one row for each.
    """
    named = documents.select("source").distinct().withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.pmod(F.col("place") - 1, F.lit(len(cycle))) + 1).cast("int"))
    return named.select("source", weight.alias("weight"))
