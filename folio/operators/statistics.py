"""Sampling, resampling and pairwise-comparison statistics over tool scores."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.columns import TOOLS, clean, overall_column, tools_present
from folio.operators.tools import pairwise_tool_wins

# -- review sample -------------------------------------------------------------


def review_sample(
    pages: DataFrame, score: str = "overall_score_pymupdf", below: float = 0.5, per_group: int = 20, seed: int = 17
) -> DataFrame:
    """Up to ``per_group`` weak pages per discipline, drawn uniformly without replacement.

    Eligible rows have a score below ``below`` and a discipline. Each row
    gets a uniform random key and the ``per_group`` smallest keys of each
    discipline are kept, which is a uniform sample without replacement.
    ``row_number() <= per_group`` lets Spark keep only that many rows per
    discipline in each partition before the shuffle, so a discipline holding
    most of the pages costs no more than any other.
    """
    s = clean(pages, score)
    eligible = pages.where(F.col("discipline").isNotNull() & (s < F.lit(below))).select(
        "discipline", "filename", "page_num", s.alias(score), F.rand(seed).alias("__u")
    )
    pick = F.row_number().over(Window.partitionBy("discipline").orderBy("__u"))
    return eligible.withColumn("__pick", pick).where(F.col("__pick") <= per_group).drop("__u", "__pick")


# -- bootstrap confidence intervals ----------------------------------------------

POISSON_TERMS = 16


def _poisson_one_cdf(terms: int = POISSON_TERMS) -> list[float]:
    """P(X <= k) for X ~ Poisson(1), k = 0 .. terms - 1."""
    out, total = [], 0.0
    for k in range(terms):
        total += math.exp(-1.0) / math.factorial(k)
        out.append(total)
    return out


def poisson_one_weight(u: Column) -> Column:
    """A Poisson(1) draw from a uniform ``u`` in [0, 1) by inverting the CDF."""
    weight = F.lit(0)
    for c in _poisson_one_cdf():
        weight = weight + F.when(u >= F.lit(c), 1).otherwise(0)
    return weight


def uniform_hash(*cols: Column) -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of ``cols``: the same inputs, the same value."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


FULL_SAMPLE = -1


def bootstrap_tool_mean_ci(
    pages: DataFrame, replicates: int = 200, level: float = 0.95, seed: int = 7, tools=TOOLS
) -> DataFrame:
    """Percentile bootstrap intervals of each tool's mean overall page score, resampling documents.

    Uses the Poisson bootstrap: in every replicate each document (filename,
    discipline) gets a Poisson(1) weight, the same for all tools, drawn from
    a hash of (seed, replicate, document), so any recomputation gives the
    same weights. Pages are first reduced to one (sum, count) row per
    document and tool; replicate means are weighted sums of those rows, and
    the full sample rides along as replicate -1 with weight 1, so one pass
    gives the point estimate and every replicate. The interval is the
    ``(1 - level) / 2`` and ``(1 + level) / 2`` percentiles of the
    replicate means.
    """
    tools = tools_present(pages, tools)
    scores = {t: clean(pages, overall_column(t)) for t in tools}
    docs = pages.groupBy("filename", "discipline").agg(
        *[F.sum(s).alias(f"s_{t}") for t, s in scores.items()], *[F.count(s).alias(f"n_{t}") for t, s in scores.items()]
    )
    draws = docs.withColumn("b", F.explode(F.sequence(F.lit(FULL_SAMPLE), F.lit(replicates - 1))))
    u = uniform_hash(F.lit(seed), F.col("b"), F.col("filename"), F.coalesce(F.col("discipline"), F.lit("")))
    weight = F.when(F.col("b") == FULL_SAMPLE, F.lit(1)).otherwise(poisson_one_weight(u))
    sums = [
        F.struct(
            F.lit(t).alias("tool"),
            F.sum(F.col("w") * F.col(f"s_{t}")).alias("ws"),
            F.sum(F.col("w") * F.col(f"n_{t}")).alias("wn"),
            F.count_if(F.col(f"n_{t}") > 0).alias("documents"),
        )
        for t in tools
    ]
    per_replicate = (
        draws.withColumn("w", weight)
        .groupBy("b")
        .agg(F.array(*sums).alias("tools"))
        .select("b", F.inline("tools"))
        .where(F.col("wn") > 0)
    )
    lo, hi = (1.0 - level) / 2.0, (1.0 + level) / 2.0
    is_full = F.col("b") == FULL_SAMPLE
    mean = F.col("ws") / F.col("wn")
    summary = per_replicate.groupBy("tool").agg(
        F.max(F.when(is_full, mean)).alias("mean_overall"),
        F.max(F.when(is_full, F.col("wn"))).alias("pages"),
        F.max(F.when(is_full, F.col("documents"))).alias("documents"),
        F.percentile(F.when(~is_full, mean), F.array(F.lit(lo), F.lit(hi))).alias("q"),
        F.count(F.when(~is_full, F.lit(1))).alias("replicates"),
    )
    return summary.select(
        "tool",
        F.col("documents").cast("long").alias("documents"),
        F.col("pages").cast("long").alias("pages"),
        "mean_overall",
        F.col("q").getItem(0).alias("ci_low"),
        F.col("q").getItem(1).alias("ci_high"),
        F.lit(level).alias("level"),
        F.col("replicates").cast("long").alias("replicates"),
    )


# -- Bradley-Terry strengths -----------------------------------------------------


def bradley_terry(wins: dict[tuple[str, str], float], tools: list[str], iterations: int = 500, tol: float = 1e-12) -> dict[str, float]:
    """Strengths with product 1 that maximise the Bradley-Terry likelihood.

    ``wins[(a, b)]`` is how often ``a`` beat ``b``. Uses the
    minorisation-maximisation update of Hunter (2004):
    ``p_i = W_i / sum_j n_ij / (p_i + p_j)``. A tool that never won tends to
    strength 0; a tiny floor keeps the scale defined.
    """
    p = dict.fromkeys(tools, 1.0)
    for _ in range(iterations):
        new = {}
        for i in tools:
            w_i = sum(wins.get((i, j), 0.0) for j in tools if j != i)
            denom = sum((wins.get((i, j), 0.0) + wins.get((j, i), 0.0)) / (p[i] + p[j]) for j in tools if j != i)
            new[i] = max(w_i / denom, 1e-12) if denom > 0 else p[i]
        scale = math.exp(sum(map(math.log, new.values())) / len(new))
        new = {t: v / scale for t, v in new.items()}
        settled = max(abs(new[t] - p[t]) for t in tools) < tol
        p = new
        if settled:
            break
    return p


def tool_strength_ranking(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """Bradley-Terry strengths of the tools from page-level wins, ranked on one scale.

    Ties are ignored, the strengths' product is 1, and a tool that was never
    ahead of or behind another is left out. The comparison counts are a Spark
    aggregate (one row per ordered tool pair); only that tools-by-tools table
    reaches the driver, where the strengths are fitted.
    """
    tools = tools_present(pages, tools)
    wins = {(r["tool_a"], r["tool_b"]): float(r["wins"]) for r in pairwise_tool_wins(pages, tools).collect()}
    compared = [t for t in tools if any(n and t in pair for pair, n in wins.items())]
    strength = bradley_terry(wins, compared) if compared else {}
    rows = [(t, s, 1 + sum(other > s for other in strength.values())) for t, s in strength.items()]
    return pages.sparkSession.createDataFrame(rows, "tool string, strength double, rank int")
