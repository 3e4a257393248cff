"""Releases of page scores: what the judge's files hold, cleaned, with an account of every record.

A release is a folder of four tables: ``page_scores``, ``documents``, ``invalid_records``
and ``account``. The account is written last, so a folder without one is unfinished.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import CRITERIA, TOOLS, criterion_column, overall_column
from folio.plans.results import document_results
from folio.sources.csv_tables import page_scores_from_csv
from folio.sources.tables import PAGE_SCORES_SCHEMA

PAGE = ["pdf_id", "discipline", "page_num"]
PATH = "path"


def is_valid() -> Column:
    """Whether a record names its page and time and all its scores lie between 0 and 1."""
    present = [F.col(c).isNotNull() for c in (*PAGE, "scored_at")]
    scores = [column for t in TOOLS for column in (*[criterion_column(c, t) for c in CRITERIA], overall_column(t))]
    inside = [F.coalesce(F.col(c).between(0, 1), F.lit(True)) for c in scores]
    return reduce(Column.__and__, [*present, F.col("page_num") >= 1, *inside])


def published_records(valid: DataFrame) -> DataFrame:
    """The latest record of each page; ties go to the greatest path, then to a hash of the record."""
    values = [c for c in valid.columns if c not in PAGE]
    order = F.struct("scored_at", PATH, F.xxhash64(*values))
    return valid.groupBy(*PAGE).agg(F.max_by(F.struct(*values), order).alias("record")).select(*PAGE, "record.*")


def account_of(files: DataFrame, records: DataFrame, published: DataFrame) -> DataFrame:
    """Per file: records read, invalid, superseded and published. Files without records count too."""

    def counted(rows: DataFrame, read, invalid, kept) -> DataFrame:
        counts = {"records": read, "invalid": invalid, "published": kept}
        return rows.select(PATH, *[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()])

    wrong = (~F.col("valid")).cast("bigint")
    every = counted(files, 0, 0, 0).unionAll(counted(records, 1, wrong, 0)).unionAll(counted(published, 0, 0, 1))
    totals = every.groupBy(PATH).agg(*[F.sum(c).alias(c) for c in ("records", "invalid", "published")])
    superseded = F.col("records") - F.col("invalid") - F.col("published")
    return totals.select(PATH, "records", "invalid", superseded.alias("superseded"), "published")


def write_release(files: DataFrame, meta: DataFrame, root: str) -> DataFrame:
    """Write a release of headed CSV score files below ``root``, a new folder, and return its account."""
    spark = files.sparkSession
    read = page_scores_from_csv(files, extra=False, path_column=PATH)
    records = read.withColumn("valid", is_valid()).checkpoint()
    records.where("NOT valid").drop("valid").write.parquet(f"{root}/invalid_records")
    published_records(records.where("valid").drop("valid")).write.parquet(f"{root}/page_scores")
    published = spark.read.parquet(f"{root}/page_scores")
    document_results(published.select(*PAGE_SCORES_SCHEMA.names), meta).write.parquet(f"{root}/documents")
    account_of(files, records, published).write.parquet(f"{root}/account")
    return spark.read.parquet(f"{root}/account")
