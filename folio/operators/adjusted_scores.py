"""Tool means freed of the difficulty of the documents that each tool was judged on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import TOOLS, clean, overall_column
from folio.operators.keys import metadata_key


def file_score_sums(pages: DataFrame, meta: DataFrame, tools=TOOLS) -> DataFrame:
    """Per file, each tool's number ``n_<tool>`` and sum ``sum_<tool>`` of overall page scores.

    A page counts as often as metadata matches it, as it does in the joined page
    table, but only sums per document meet metadata.
    """
    sums = pages.where(F.col("filename").isNotNull()).groupBy("filename", "discipline").agg(
        *[F.count(clean(pages, overall_column(t))).alias(f"n_{t}") for t in tools],
        *[F.coalesce(F.sum(clean(pages, overall_column(t))), F.lit(0.0)).alias(f"sum_{t}") for t in tools],
    )
    matches = metadata_key(meta).groupBy(F.col("filename").alias("name"), F.col("discipline").alias("field")).count()
    same = (F.col("filename") == F.col("name")) & F.col("discipline").eqNullSafe(F.col("field"))
    times = F.coalesce(F.col("count"), F.lit(1))
    values = [f"{kind}_{t}" for kind in ("n", "sum") for t in tools]
    return sums.join(matches, same, "left").groupBy("filename").agg(*[F.sum(F.col(v) * times).alias(v) for v in values])


def _connected(shared: np.ndarray) -> bool:
    """Whether every tool is linked to every other by files in common, through further tools if need be."""
    reached = np.linalg.matrix_power((shared > 0) | np.eye(len(shared), dtype=bool), len(shared))
    return bool(reached.all())


def adjusted_tool_scores(pages: DataFrame, meta: DataFrame, tools=TOOLS) -> DataFrame:
    """Each tool's number of scores, plain mean, and mean as if it had been judged on every file.

    A score is described as the sum of a tool's and a file's effect, fitted by
    least squares. For given tool effects a file's best effect is the mean of what
    is left of its scores, which turns the fit into as many equations as there are
    tools; their coefficients are sums over files. ``adjusted_mean`` is null if some
    tools share no file with others, since then nothing tells them apart.
    """
    total = sum(F.col(f"n_{t}") for t in tools)
    files = file_score_sums(pages, meta, tools).withColumn("total", total).where("total > 0")
    n = {t: F.col(f"n_{t}") for t in tools}
    mean = sum(F.col(f"sum_{t}") for t in tools) / F.col("total")
    sums = files.agg(
        *[F.sum(n[t]).alias(f"scores_{t}") for t in tools],
        *[F.sum(f"sum_{t}").alias(f"sum_{t}") for t in tools],
        *[F.sum(n[t] * n[u] / F.col("total")).alias(f"both_{t}_{u}") for t in tools for u in tools],
        *[F.sum(n[t] * mean).alias(f"expected_{t}") for t in tools],
        *[F.avg(n[t] / F.col("total")).alias(f"share_{t}") for t in tools],
        F.avg(mean).alias("file_mean"),
    ).first()
    judged = [t for t in tools if sums[f"scores_{t}"]]
    rows = []
    if judged:
        shared = np.array([[sums[f"both_{t}_{u}"] for u in judged] for t in judged])
        counts = np.array([sums[f"scores_{t}"] for t in judged], float)
        left = np.array([sums[f"sum_{t}"] - sums[f"expected_{t}"] for t in judged])
        effects = np.linalg.lstsq(np.diag(counts) - shared, left, rcond=1e-12)[0]
        file_effect = sums["file_mean"] - sum(e * sums[f"share_{t}"] for e, t in zip(effects, judged))
        known = _connected(shared)
        rows = [
            (t, sums[f"scores_{t}"], sums[f"sum_{t}"] / sums[f"scores_{t}"], float(effect + file_effect) if known else None)
            for t, effect in zip(judged, effects)
        ]
    return pages.sparkSession.createDataFrame(rows, "tool string, scores bigint, raw_mean double, adjusted_mean double")
