"""URL filtering by rules and by labelled path templates, with built-in column functions only."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.session import work_root

#: A branch point becomes a wildcard from this many different segments on, if they have fewer than FEW pages each.
KINDS, FEW = 20, 5
#: Labelled pages at even odds that smooth the purity of a template, and the purity from which it is rejected.
SMOOTHING, REJECT = 4.0, 0.8


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with all its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    fits = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        own = (F.concat(F.lit("."), host).endswith("." + rule.host)) & path.startswith(rule.path)
        fits.append(F.when(own, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*reversed(fits))


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Allow or block each url: by the longest rule that fits, else by the template of its path.

    Urls that a rule decides are the labelled examples.  Paths are cut into segments with numbers
    masked, and each host grows a tree of them.  From the root down, a branch point with many rare segments becomes
    a wildcard, and labelled branches that are blocked about as often as all of their siblings together are merged.  A template
    is rejected if its share of blocked examples, smoothed by ``SMOOTHING`` at even odds, reaches ``REJECT``; so one
    without examples is allowed.  The tree is built from counts for each distinct path shape, never from pages.

    Returns the rows of ``pages`` with all their columns, and url_host, url_path, url_rule, url_template,
    url_purity and url_verdict.  Null urls and texts that are no url have an empty host and path, and share one template.
    """
    work_root(pages.sparkSession)
    host, path = split_url(F.col("url").cast("string"))
    named = pages.withColumns({"url_host": host, "url_path": path})
    named = named.withColumn("url_match", matching_rule(F.col("url_host"), F.col("url_path"), rules))
    masked = F.regexp_replace("url_path", r"[0-9]+", "#")
    named = named.withColumn("url_shape", F.array_remove(F.split(masked, "/"), ""))
    blocked = F.col("url_match.verdict") == "block"
    tree = named.groupBy(F.col("url_host").alias("host"), F.col("url_shape").alias("shape")).agg(
        F.count("*").alias("n"), F.count("url_match").alias("labelled"), F.count_if(blocked).alias("blocked")
    ).withColumn("template", F.array().cast("array<string>")).checkpoint()

    for depth in range(tree.agg(F.max(F.size("shape"))).first()[0] or 0):
        segment = F.coalesce(F.get("shape", F.lit(depth)), F.lit(""))
        node = tree.select("host", "template", segment.alias("segment"), "n", "labelled", "blocked")
        branches = node.groupBy("host", "template", "segment").agg(*(F.sum(x).alias(x) for x in ("n", "labelled", "blocked")))
        points = branches.groupBy("host", "template").agg(
            F.count("*").alias("kinds"), F.sum("n").alias("pages"), F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")
        )
        rare = (F.col("kinds") >= KINDS) & (F.col("pages") < FEW * F.col("kinds"))
        share, pooled = F.try_divide("blocked", "labelled"), F.try_divide("all_blocked", "all_labelled")
        # Within two standard errors of the pooled share.
        alike = (F.col("labelled") > 0) & (F.pow(share - pooled, 2) * F.col("labelled") <= 4 * pooled * (1 - pooled))
        name = F.when(F.col("segment") == "", "").when(rare, "*").when(alike, "*=").otherwise(F.col("segment"))
        names = branches.join(points, ["host", "template"]).select("host", "template", "segment", name.alias("name"))
        tree = (
            tree.withColumn("segment", segment).join(names, ["host", "template", "segment"])
            .withColumn("template", F.when(F.col("name") == "", F.col("template")).otherwise(F.array_append("template", F.col("name"))))
            .drop("segment", "name").checkpoint()
        )
    purity = (F.sum("blocked") + SMOOTHING / 2) / (F.sum("labelled") + SMOOTHING)
    templates = tree.groupBy("host", "template").agg(purity.alias("url_purity"))
    shapes = tree.select("host", "shape", "template").join(templates, ["host", "template"]).select(
        F.col("host").alias("url_host"), F.col("shape").alias("url_shape"), F.concat("host", F.lit("/"), F.array_join("template", "/")).alias("url_template"), "url_purity"
    )
    verdict = F.coalesce("url_match.verdict", F.when(F.col("url_purity") >= REJECT, "block").otherwise("allow"))
    return (
        named.join(shapes, ["url_host", "url_shape"])
        .withColumns({"url_rule": F.col("url_match.rule"), "url_verdict": verdict}).drop("url_match", "url_shape")
    )
