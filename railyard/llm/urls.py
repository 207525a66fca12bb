"""Allowing or blocking pages by their URLs.

Rules for hosts and paths come first. For the rest, every host gets a tree of path
templates: segments with few pages of their own become wildcards. From the leaves up, a branch
whose share of blocked labels does not differ from its parent's is merged with it.
What is left is blocked if its smoothed share of blocked labels is high.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.steps import stored

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """`allow` or `block` for a host with its subdomains and the start of a path, as in `example.org/en/`."""

    verdict: str
    pattern: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without `://` or for null."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _URL, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, _URL, 2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of `pattern` and `verdict` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        domain, slash, start = rule.pattern.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _along_common_segments(paths: DataFrame, at: Column, min_count: int) -> DataFrame:
    """Take every branch of `min_count` pages or more on to where its paths part or the first of them ends.

    What all paths of a branch begin with is what the first and the last in order begin with.
    """
    left = F.slice("segments", at + 1, F.size("segments"))
    parts = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False).cast("int")
    common = (paths.groupBy("host", "template").agg(F.sum("pages").alias("n"), F.min(left).alias("low"), F.max(left).alias("high"))
              .where(F.col("n") >= min_count)
              .select("host", "template", F.when(parts == 0, F.size("low")).otherwise(parts - 1).alias("common")).where("common > 0"))
    further = F.concat("template", F.lit("/"), F.array_join(F.slice("segments", at + 1, F.col("common")), "/"))
    return paths.join(common, ["host", "template"], "left").select(
        *[c for c in paths.columns if c not in ("template", "nodes")],
        F.coalesce(further, "template").alias("template"),
        F.when(F.col("common") > 0, F.array_append("nodes", at + F.col("common"))).otherwise(F.col("nodes")).alias("nodes"))


def path_templates(paths: DataFrame, min_count: int = 5, enough: int = 20) -> DataFrame:
    """paths with the `template` of each, and `nodes`: how many segments each branch on the way to it has.

    A segment with `enough` pages stays, however large its host is. One with fewer, but
    `min_count` at least, stays unless more than four times as many segments beside it
    recur, as numbers of users or products do. Below a branch of fewer than `min_count`
    pages, one wildcard stands for the rest of the path. The work is done in rounds, as many
    as branches fork on the way to a page, however many segments lie between the forks.
    """
    at = F.coalesce(F.try_element_at("nodes", F.lit(-1)), F.lit(0))
    rest = paths.withColumns({"template": F.lit(""), "nodes": F.array().cast("array<int>"), "ends": F.size("segments") == 0})
    ended = []
    while True:
        rest = stored(rest, "url-templates")
        ended.append(rest.where("ends").drop("ends"))
        rest = rest.where("not ends").drop("ends")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, ended)
        # A path that ends where its branch forks has no further segment.
        rest = _along_common_segments(rest, at, min_count).withColumn("segment", F.get("segments", at))
        children = rest.where("segment is not null").groupBy("host", "template", "segment").agg(F.sum("pages").alias("n"))
        branches = (children.groupBy("host", "template").agg(F.sum("n").alias("all"), F.count_if(F.col("n") >= min_count).alias("recurring"))
                    .where(F.col("all") >= min_count))
        constant = (children.where(F.col("n") >= min_count).join(branches, ["host", "template"])
                    .where(F.col("n") >= F.least(F.lit(enough), F.col("recurring") / 4))
                    .select("host", "template", "segment", F.lit(True).alias("constant")))
        goes_on = F.col("segment").isNotNull()
        rest = (rest.join(constant, ["host", "template", "segment"], "left")
                .join(branches.select("host", "template", F.lit(True).alias("large")), ["host", "template"], "left")
                .select(*paths.columns,
                        F.when(goes_on, F.concat("template", F.lit("/"), F.when(F.col("constant"), F.col("segment")).otherwise("*")))
                        .otherwise(F.col("template")).alias("template"),
                        F.when(goes_on, F.array_append("nodes", at + 1)).otherwise(F.col("nodes")).alias("nodes"),
                        (~goes_on | F.col("large").isNull() | (F.size("segments") <= at + 1)).alias("ends")))


def template_purity(paths: DataFrame, weight: float = 5.0) -> DataFrame:
    """The share of blocked labels around each path.

    paths has one row for each `host` and `segments` (the array of all path segments),
    with `pages`, `labelled` and `blocked`, the counts of its pages. Returns `host`,
    `segments`, `template` and `purity`. The share is smoothed with `weight` pages of the
    corpus-wide share.
    """
    rows = path_templates(paths)
    leaves = rows.groupBy("host", "template", "nodes").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    merged = stored(leaves.withColumn("branch", F.col("template")), "url-branches")
    mean = F.coalesce(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(0.0))
    share, depth = merged.agg(mean, F.coalesce(F.max(F.size("nodes")), F.lit(0))).first()

    for level in range(depth, 0, -1):
        deep = F.size("nodes") == level
        above = F.slice("nodes", F.lit(1), F.lit(level - 1))
        start = F.coalesce(F.try_element_at(above, F.lit(-1)), F.lit(0))
        up = F.when(deep, F.array_join(F.slice(F.split("branch", "/"), F.lit(1), start + 1), "/")).otherwise(F.col("branch"))
        merged = merged.withColumn("parent", up)
        own = merged.groupBy("host", "branch", "parent").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
        whole = own.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
        p = F.col("all_k") / F.greatest("all_n", F.lit(1))
        gap = F.abs(F.col("k") / F.greatest("n", F.lit(1)) - p)
        similar = (F.col("n") == 0) | (gap <= 1.96 * F.sqrt(p * (1 - p) / F.greatest("n", F.lit(1))))
        joined = own.join(whole, ["host", "parent"]).select("host", "branch", F.when(similar, F.col("parent")).otherwise(F.col("branch")).alias("to"))
        joined = merged.drop("parent").join(joined, ["host", "branch"])
        merged = stored(joined.withColumn("nodes", F.when(deep & (F.col("to") != F.col("branch")), above).otherwise(F.col("nodes")))
                        .withColumn("branch", F.col("to")).drop("to"), "url-branches")
    purity = (merged.groupBy("host", "branch")
              .agg(((F.sum("blocked") + weight * share) / (F.sum("labelled") + weight)).alias("purity")))
    named = merged.join(purity, ["host", "branch"]).select("host", "template", "purity")
    return rows.join(named, ["host", "template"]).select("host", "segments", "template", "purity")


def judge_urls(pages: DataFrame, rules: list[Rule], threshold: float = 0.7) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each row of pages.

    Pages that a rule fits get its verdict, and are the labels from which the templates of
    their host learn. Other pages are blocked if the purity of their template reaches
    `threshold`, else allowed. A null URL has an empty host and path. Nulls and repeats in
    page_id are kept; other columns are ignored. An empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    blocked = F.col("_rule.verdict") == "block"
    counts = rows.groupBy("host", "segments").agg(F.count("*").alias("pages"), F.count("_rule").alias("labelled"), F.count_if(blocked).alias("blocked"))
    judged = rows.join(template_purity(counts), ["host", "segments"], "left")
    learned = F.when(F.col("purity") >= threshold, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.pattern").alias("rule"),
                         F.coalesce("_rule.verdict", learned).alias("verdict"), "template", "purity")
