"""Applications tied together by the phone numbers in their bureau reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.operators.bureau import MASKED_NUMBER, parse_reports
from riskfold.session import work_root

#: Keys of private numbers in an entry of the telephone history.  Colleagues share work numbers, so those say nothing.
PRIVATE_KEYS = ("hometelephonenumber", "mobiletelephonenumber")


def application_numbers(pulls: DataFrame) -> DataFrame:
    """Distinct (application_id, number) over all reports; one row with a null number for an application without any."""
    private = F.transform("telephonehistory", lambda entry: F.array(*(entry[key] for key in PRIVATE_KEYS)))
    listed = F.concat(F.flatten(F.filter(private, lambda x: x.isNotNull())), F.array(F.col("personaldetailssummary")["cellularno"]))
    numbers = F.filter(listed, lambda n: n.isNotNull() & ~n.isin("", MASKED_NUMBER))
    return parse_reports(pulls).select("application_id", F.explode_outer(F.array_distinct(numbers)).alias("number")).distinct()


def linked_applications(pulls: DataFrame) -> DataFrame:
    """For each application with a report: its group, the size of the group, and how many of its numbers others have too.

    Applications that share a private number are linked, and a group holds all that are linked directly or through others.
    An application without links is alone in its group.  Each number ties its applications to the smallest of them,
    so a number that very many give costs one link for each, not one for each pair.
    """
    work_root(pulls.sparkSession)
    pairs = application_numbers(pulls).checkpoint()
    owners = pairs.where("number is not null").groupBy("number").agg(F.min("application_id").alias("first"), F.count("*").alias("n"))
    shared = pairs.join(owners.where("n > 1").checkpoint(), "number").select("application_id", "first").checkpoint()
    groups = connected_groups(shared.where("application_id <> first").select(F.col("application_id").alias("a"), F.col("first").alias("b")))
    counts = shared.groupBy("application_id").agg(F.count("*").alias("shared_numbers"))
    members = groups.select(F.col("node").alias("application_id"), F.col("smallest").alias("group_id"))
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    # The smallest member of a group is no row of ``groups``.
    linked = members.join(sizes, "group_id").unionByName(sizes.withColumn("application_id", F.col("group_id")))
    every = pairs.select("application_id").distinct()
    return every.join(linked, "application_id", "left").join(counts, "application_id", "left").select(
        "application_id", F.coalesce("group_id", "application_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"), F.coalesce("shared_numbers", F.lit(0)).cast("bigint").alias("shared_numbers"),
    )


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach over links (a, b), as (node, smallest), without the smallest nodes themselves.

    Two steps alternate until nothing changes.  The first ties all larger neighbours of a node to its smallest neighbour,
    the second the smaller ones and itself.  Groups stay connected, and long chains fold up in a number of rounds that grows with the logarithm of their length.
    Links are written after each step, and joins meet one row for each node, so a hub can be split over several tasks.
    """
    work_root(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    current, before = _downward(links), None
    while (state := _state(current)) != before:
        before = state
        both = current.union(current.select("b", "a")).toDF("a", "b")
        current = _downward(_tied(both, F.least(a, F.min(b)), b > a))
        own = current.groupBy("a").agg(F.min("b").alias("b"))
        current = _downward(_tied(current, F.min(b), F.lit(True)).union(own))
    return current.toDF("node", "smallest")


def _tied(links: DataFrame, smallest: Column, chosen: Column) -> DataFrame:
    """The chosen neighbours of each node, tied to the smallest one."""
    lowest = links.groupBy("a").agg(smallest.alias("lowest")).checkpoint()
    return links.where(chosen).join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, written to the checkpoint folder."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()


def _state(links: DataFrame) -> tuple:
    """Changes when the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
