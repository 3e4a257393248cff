"""Merging validated score rows into the curated latest-score table.

The merge is "latest valid score per page wins" with a total order on
candidates: score time, then batch rows over table rows, then the later file
(modification time, then path), then the later line. Because the order is
total, merging is associative, commutative and idempotent: applying the same
file twice, or files in any grouping, gives the same table. That is what lets
a restarted stream re-apply a micro-batch safely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import nan_to_null
from folio.operators.keys import page_key
from folio.sources.score_files import SCORE_FIELDS, metric_types, validated_records

CURATED_KEY = ("filename", "discipline", "page_num")
METRICS = [name for name, _ in metric_types()]
CURATED_COLUMNS = [*CURATED_KEY, "pdf_id", *METRICS, "scored_at", "source"]
# Ordering columns kept with every curated row so later merges can break ties.
ORDER_COLUMNS = ("__from_batch", "__file_time", "__path", "__line")
TABLE_SOURCE = "page_scores"


def _scores_valid(df: DataFrame) -> Column:
    checks = [F.col(c).isNull() | F.col(c).between(0.0, 1.0) for c in SCORE_FIELDS if c in df.columns]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def table_candidates(pages: DataFrame) -> DataFrame:
    """Valid rows of the page-score table, NaN as null, as merge candidates.

    A row is valid with a key, a discipline, a page number >= 1, a score time
    and every present score in [0, 1].
    """
    pages = nan_to_null(page_key(pages))
    valid = (
        F.col("filename").isNotNull()
        & F.col("discipline").isNotNull()
        & (F.col("page_num") >= 1)
        & F.col("scored_at").isNotNull()
        & _scores_valid(pages)
    )
    types = dict(metric_types())
    metrics = [F.col(m) if m in pages.columns else F.lit(None).cast(types[m]).alias(m) for m in METRICS]
    return pages.where(valid).select(
        *CURATED_KEY,
        "pdf_id",
        *metrics,
        "scored_at",
        F.lit(TABLE_SOURCE).alias("source"),
        F.lit(False).alias("__from_batch"),
        F.lit(None).cast("timestamp").alias("__file_time"),
        F.lit(None).cast("string").alias("__path"),
        F.lit(None).cast("int").alias("__line"),
    )


def batch_candidates(validated: DataFrame) -> DataFrame:
    """Valid records of score files (from :func:`validated_records`) as merge candidates."""
    return validated.where(F.col("reason").isNull()).select(
        F.col("key_filename").alias("filename"),
        "discipline",
        "page_num",
        "pdf_id",
        *METRICS,
        "scored_at",
        F.col("path").alias("source"),
        F.lit(True).alias("__from_batch"),
        F.col("modification_time").alias("__file_time"),
        F.col("path").alias("__path"),
        F.col("line_no").alias("__line"),
    )


def latest_valid(candidates: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per page key: the candidate greatest in the merge order.

    ``max_by`` is combined map-side, so a page scored in many files costs
    one row per partition in the shuffle. With ``keep_order`` the ordering
    columns are kept for later merges.
    """
    values = [c for c in candidates.columns if c not in CURATED_KEY]
    order = F.struct("scored_at", *ORDER_COLUMNS)
    merged = candidates.groupBy(*CURATED_KEY).agg(F.max_by(F.struct(*values), order).alias("__row"))
    out = [*CURATED_KEY, *[F.col("__row").getField(c).alias(c) for c in values]]
    merged = merged.select(*out)
    return merged if keep_order else merged.select(*CURATED_COLUMNS)


def ingest_score_batches(pages: DataFrame, files: DataFrame) -> DataFrame:
    """The curated table: latest valid score per (filename, discipline, page_num)
    over the page-score table and every score file."""
    candidates = table_candidates(pages).unionByName(batch_candidates(validated_records(files)))
    return latest_valid(candidates)


def public_columns(curated: DataFrame) -> DataFrame:
    return curated.select(*CURATED_COLUMNS)
