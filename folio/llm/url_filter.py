"""URL filtering by explicit rules and learned path templates.

A path's variable segments (numbers, long codes, file names with digits) become
wildcards, so that a host's urls fall into a small tree of templates. Sibling
branches whose labelled purity cannot be told apart are merged, and templates are
rejected when the smoothed share of blocked urls among their labelled ones is
high. Labels come from the rules themselves: a url that a rule decides teaches
the method about its template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (verdict, host and path beginning) of the rules that the url job applies.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_host(url: Column) -> Column:
    """Host of a url in lower case (A to Z only); empty for a null or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a url up to its query or fragment; empty for a null or one without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits a url, or null.

    A rule fits its host and every subdomain, if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_template(path: Column) -> Column:
    """Segments of a path with variable ones turned into ``*``."""
    segments = F.filter(F.split(path, "/"), lambda segment: segment != "")
    return F.transform(
        segments,
        lambda segment: F.when(segment.rlike(r"\d") | (F.length(segment) > 24), F.lit("*")).otherwise(segment),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    prior_strength: float = 4.0,
    reject_purity: float = 0.9,
    same_branch_z: float = 1.0,
) -> DataFrame:
    """Judge every url by the longest rule that fits, else by its path template.

    Returns the id, ``host``, ``path``, ``rule``, ``template``, ``purity`` (the
    smoothed blocked share of the template's labelled urls) and ``verdict``.

    A template's purity leans on the blocked share of all labelled urls with the
    weight of ``prior_strength`` urls, so a template without labels is never
    rejected unless nearly everything is. Sibling branches (same host, same
    shape, differing in one fixed first segment) merge when both are labelled
    and their shares differ by less than ``same_branch_z`` standard errors.

    Null urls and those without ``://`` have an empty host and path and are
    judged by that common template. Repeated rows count as often as they occur.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .select("id", host.alias("host"), path.alias("path"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("segments", path_template(F.col("path")))
        .withColumn("template", F.concat(F.lit("/"), F.array_join("segments", "/")))
        .withColumn("branch", F.coalesce(F.get("segments", F.lit(0)), F.lit("")))
        .withColumn("shape", F.array_join(F.slice("segments", 2, 64), "/"))
    )
    blocked_rules = [rule for verdict, rule in rules if verdict == "block"]
    ruled = F.when(F.col("rule").isin(blocked_rules), "block").when(F.col("rule").isNotNull(), "allow")
    labelled = judged.where(F.col("rule").isNotNull()).groupBy("host", "shape", "branch").agg(
        F.count("*").alias("n"), F.sum((ruled == "block").cast("int")).alias("blocked")
    )
    siblings = labelled.groupBy("host", "shape").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"))
    base = labelled.agg(F.sum("blocked") / F.sum("n")).first()[0] or 0.0

    # A branch joins its siblings if its share lies within their common one's error.
    common = F.col("all_blocked") / F.col("all_n")
    error = F.sqrt(common * (1 - common) / F.col("n"))
    merges = F.abs(F.col("blocked") / F.col("n") - common) <= same_branch_z * error
    n = F.when(merges, F.col("all_n")).otherwise(F.col("n"))
    blocked = F.when(merges, F.col("all_blocked")).otherwise(F.col("blocked"))
    purities = (
        labelled.join(siblings, ["host", "shape"])
        .select(
            F.col("host").alias("t_host"),
            F.col("shape").alias("t_shape"),
            F.col("branch").alias("t_branch"),
            ((blocked + prior_strength * base) / (n + prior_strength)).alias("purity"),
        )
    )
    open_urls = judged.join(
        purities,
        (F.col("host") == F.col("t_host")) & (F.col("shape") == F.col("t_shape")) & (F.col("branch") == F.col("t_branch")),
        "left",
    )
    method = F.when(F.col("purity") >= reject_purity, "block").otherwise("allow")
    return open_urls.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(ruled, method).alias("verdict"), "template", "purity"
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's url."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES)
