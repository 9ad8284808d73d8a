"""Text fingerprints that tell how much of two texts agrees in words and their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values in a fingerprint, each written as so many hexadecimal digits.
SLOTS, DIGITS = 64, 4
#: Low bits of a packed value that hold a place in the text; the others hold a hash.
PLACE_BITS = 30
SPACE = " \t\n\x0b\f\r"


def with_fingerprint(rows: DataFrame, text: str, name: str, width: int = 3, picks: int = 2) -> DataFrame:
    """Add a column with the order MinHash fingerprint of a text column.

    The ``width``-word shingles of a text are numbered by occurrence, so the second of two
    equal ones differs from the first, and hashed.  Each slot has its own order of all hash
    values: upwards from a fixed value, and around.  The ``picks`` smallest shingles in this order are chosen,
    put back into the order of the text, and hashed as a tuple.  Two texts agree in a slot if they choose the same shingles
    in the same order, which becomes rarer with each edit, and with moved passages too.

    One sort of the hash values serves all slots: the choice of a slot starts where its value would stand.
    Everything is a projection of the row, so texts are not shuffled and other columns stay as they are.

    Words are parted by ASCII white space and compared as they are.  A text of fewer than
    ``width`` words is one shingle.  Null, empty and blank texts share one fingerprint.
    """
    place = F.lit((1 << PLACE_BITS) - 1).cast("bigint")
    words = F.split(F.btrim(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(SPACE)), "[ \t-\r]+")
    held = rows.select(F.struct("*").alias("row"), words.alias("words"))

    last = F.greatest(F.size("words") - width, F.lit(0))
    shingle = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(width)))
    packed = lambda mark, i: mark.bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("bigint"))
    held = held.select("row", F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: packed(shingle(i), i))).alias("shingles"))

    # Powers of two up to the number of shingles, largest first: the steps of a search in sorted values.
    steps = F.transform(F.sequence(F.floor(F.log2(F.size("shingles"))).cast("int"), F.lit(0), F.lit(-1)), lambda b: F.call_function("shiftleft", F.lit(1), b))
    held = held.select("row", "shingles", steps.alias("steps"))

    def below(values: str, bound: Column) -> Column:
        """How many of the sorted values are smaller."""
        further = lambda at, step: (at + step <= F.size(values)) & (F.get(values, at + step - 1) < bound)
        return F.aggregate("steps", F.lit(0), lambda at, step: F.when(further(at, step), at + step).otherwise(at))

    def numbered(value: Column, i: Column) -> Column:
        mark = value.bitwiseAND(F.bitwise_not(place))
        first = (i == 0) | (F.get("shingles", i - 1) < mark)
        again = packed(F.xxhash64(mark, i - below("shingles", mark)), value.bitwiseAND(place))
        return F.when(first, value).otherwise(again)

    held = held.select("row", "steps", F.sort_array(F.transform("shingles", numbered)).alias("marks"))

    def slot(bound: Column) -> Column:
        size = F.size("marks")
        start = below("marks", bound)
        chosen = F.transform(F.sequence(F.lit(0), F.least(F.lit(picks), size) - 1), lambda k: F.get("marks", (start + k) % size))
        # With the place in the high bits the values sort into text order; then only the hash counts.
        turned = F.transform(chosen, lambda x: F.shiftleft(x, 64 - PLACE_BITS).bitwiseOR(F.shiftrightunsigned(x, PLACE_BITS)))
        tuple_ = F.transform(F.sort_array(turned), lambda x: x.bitwiseAND(F.lit((1 << (64 - PLACE_BITS)) - 1)))
        return F.lpad(F.hex(F.xxhash64(tuple_).bitwiseAND(F.lit(16**DIGITS - 1))), DIGITS, "0")

    bounds = F.array(*(F.lit(i * (2**64 // SLOTS) - 2**63) for i in range(SLOTS)))
    return held.select("row.*", F.lower(F.array_join(F.transform(bounds, slot), "")).alias(name))


def likeness(one: Column, other: Column) -> Column:
    """Share of slots in which two fingerprints agree, from 0 to 1; null if one is null."""
    part = lambda x, i: F.substr(x, i * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: part(one, i) == part(other, i))
    return F.when(one.isNotNull() & other.isNotNull(), F.size(same) / F.lit(float(SLOTS)))
