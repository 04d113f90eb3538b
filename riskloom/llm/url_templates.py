"""URL filter: explicit rules, and path templates learned from the URLs that rules decide.

Paths of a host form a tree of segments. Level by level, numbers in segments become ``#``, and branches with
labelled URLs become the wildcard ``*`` unless their share of blocked ones differs clearly from that of the others; so
variable segments and branches that behave alike merge, and only telling ones stay. Branches without labelled URLs become
``?``. Each template is then judged by its labelled URLs, smoothed towards the share among all labelled ones; ``?`` is judged
by its labelled sisters, each of which counts once however large it is. All work is grouped counts of distinct paths and
joins, level by level until no two paths share a branch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import cut_lineage

# Standard errors by which a branch must differ from the labelled others to keep its name.
DIFFERENCE = 3.0
# Labelled URLs that the overall share of blocked ones counts as in a template's smoothed share.
PRIOR_WEIGHT = 4.0
BLOCK_FROM = 0.5


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Lower-case host between ``://`` and the next ``/``, ``?``, ``#`` or end; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matched_rules(paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``host, path, rule, verdict`` for distinct ``host, path`` rows that a rule fits; the longest rule wins.

    Each host is looked up with all of its parent domains, so the rules may be many.
    """
    table = paths.sparkSession.createDataFrame(
        [(rule.host, rule.path, rule.verdict) for rule in rules], "rule_host string, rule_path string, verdict string")
    names = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(names)),
                          lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    rule = F.concat("rule_host", "rule_path")
    return (paths.select("host", "path", F.explode(parents).alias("rule_host")).join(table, "rule_host")
            .where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path").agg(F.max(F.struct(F.length(rule), rule.alias("rule"), "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def path_templates(paths: DataFrame) -> DataFrame:
    """``host, path, labelled, blocked, template, sisters, blocked_sisters`` for distinct paths.

    ``labelled`` and ``blocked`` count the URLs of a path. For branches without labelled URLs, ``sisters`` is how many others
    at the fork have some, less one, and ``blocked_sisters`` the part of them that is blocked.
    """
    segments = F.split(F.regexp_replace(F.regexp_replace("path", "^/", ""), "[0-9]+", "#"), "/")
    state = paths.select("host", "path", "labelled", "blocked", segments.alias("segments"), F.lit("").alias("template"),
                         F.lit(0.0).alias("sisters"), F.lit(0.0).alias("blocked_sisters"))
    done, level = [], 0
    while True:
        state = state.withColumn("segment", F.get("segments", F.lit(level)))
        own = F.sum("labelled")
        branches = state.where("segment is not null").groupBy("host", "template", "segment").agg(
            own.alias("own"), F.sum("blocked").alias("own_blocked"), F.count("*").alias("paths"))
        forks = branches.groupBy("host", "template").agg(
            F.sum("own").alias("all"), F.sum("own_blocked").alias("all_blocked"), F.count("*").alias("kinds"),
            F.count_if(F.col("own") > 0).alias("labelled_kinds"), F.sum("paths").alias("all_paths"),
            F.avg(F.when(F.col("own") > 0, F.col("own_blocked") / F.col("own"))).alias("mean_blocked"))
        smoothed = (F.col("all_blocked") + 0.5) / (F.col("all") + 1)
        # The branch is part of the whole, so its share differs less from that of the whole than from the others'.
        error = F.sqrt(smoothed * (1 - smoothed) / F.col("own") * (1 - F.col("own") / F.col("all")))
        differs = F.abs(F.col("own_blocked") / F.col("own") - F.col("all_blocked") / F.col("all")) > DIFFERENCE * error
        name = (F.when(F.col("kinds") == 1, F.col("segment")).when(F.col("own") == 0, "?")
                .when((F.col("labelled_kinds") == 1) | differs, F.col("segment")).otherwise("*"))
        others = F.when((name == "?") & (F.col("labelled_kinds") > 0), F.col("labelled_kinds") - 1)
        names = branches.join(forks, ["host", "template"]).select(
            "host", "template", "segment", name.alias("name"), others.alias("others"), "mean_blocked",
            (F.col("all_paths") == 1).alias("single"))
        rest = F.array_join(F.slice("segments", level + 1, F.greatest(F.size("segments") - level, F.lit(0))), "/")
        state = cut_lineage(state.join(names, ["host", "template", "segment"], "left").select(
            "host", "path", "labelled", "blocked", "segments",
            # A path that is alone on its branch keeps the rest of its segments.
            F.concat("template", F.when(F.col("segment").isNull(), "").when(F.col("single"), F.concat(F.lit("/"), rest))
                     .otherwise(F.concat(F.lit("/"), "name"))).alias("template"),
            F.coalesce("others", "sisters").cast("double").alias("sisters"),
            F.coalesce(F.col("others") * F.col("mean_blocked"), "blocked_sisters").alias("blocked_sisters"),
            (F.coalesce("single", F.lit(True)) | (F.size("segments") <= level + 1)).alias("ended")))
        done.append(state.where("ended").drop("ended", "segments"))
        state = state.where("not ended").drop("ended")
        if state.isEmpty():
            return reduce(DataFrame.unionByName, done)
        level += 1


def judged_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, template, blocked_share``.

    Pages that a rule fits take its verdict; ``rule`` is null for others, which are blocked where the smoothed share of
    blocked URLs of their template reaches one half. Null URLs and those without ``://`` have an empty host and path.
    Repeated rows are judged alike; other columns are ignored, an empty table gives no rows.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    distinct = cut_lineage(urls.groupBy("host", "path").agg(F.count("*").alias("urls")))
    ruled = distinct.join(matched_rules(distinct, rules), ["host", "path"], "left")
    labels = cut_lineage(ruled.withColumns({
        "labelled": F.when(F.col("verdict").isNotNull(), F.col("urls")).otherwise(0),
        "blocked": F.when(F.col("verdict") == "block", F.col("urls")).otherwise(0)}))
    labelled, blocked = labels.agg(F.sum("labelled"), F.sum("blocked")).first()
    prior = (blocked or 0) / labelled if labelled else 0.0
    templates = path_templates(labels)
    shares = templates.groupBy("host", "template").agg(
        ((F.sum("blocked") + F.max("blocked_sisters") + PRIOR_WEIGHT * prior)
         / (F.sum("labelled") + F.max("sisters") + PRIOR_WEIGHT)).alias("blocked_share"))
    judged = (labels.select("host", "path", "rule", "verdict")
              .join(templates.select("host", "path", "template"), ["host", "path"])
              .join(shares, ["host", "template"]))
    learned = F.when(F.col("blocked_share") >= BLOCK_FROM, "block").otherwise("allow")
    return urls.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template", "blocked_share")
