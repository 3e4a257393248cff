"""Jobs that ingest raw judge-score files and maintain the curated latest-score table.

``score_batches.parquet`` holds the captured score files, one row per file
(path, modification_time, content). The batch jobs read them all at once;
:func:`incremental_score_ingest` streams them and keeps the curated table
current between restarts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from folio.operators import ingest
from folio.plans.score_release import write_release
from folio.plans.tables import Tables, stream_path
from folio.session import shared_dir
from folio.sources import csv_tables, score_files
from folio.sources.tables import PAGE_SCORES_SCHEMA
from folio.streaming.document_refresh import read_documents, start_document_refresh
from folio.streaming.ingest_stream import read_curated, score_file_stream, start_incremental_ingest


def scan_page_score_files(spark: SparkSession, tables: str) -> DataFrame:
    """Typed page-score rows of every raw score file, with path and starting line."""
    return score_files.scan_page_score_files(Tables(spark, tables).score_batches())


def scan_page_scores_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Typed page scores of the judge's headed CSV files, each read by its own header."""
    schema = StructType([*PAGE_SCORES_SCHEMA.fields, StructField("judge_comment", StringType())])
    return csv_tables.page_scores_from_csv(Tables(spark, tables).page_scores_csv(), schema, extra=False)


def quarantine_score_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every invalid score-file record with its file, line, text and first failed rule."""
    return score_files.quarantine_rows(Tables(spark, tables).score_batches())


def ingest_score_batches(spark: SparkSession, tables: str) -> DataFrame:
    """The curated table: latest valid score per page over the page scores and every score file."""
    t = Tables(spark, tables)
    return ingest.ingest_score_batches(t.page_scores(), t.score_batches())


def write_quarantine(spark: SparkSession, tables: str, out_path: str) -> None:
    """Keep the quarantined rows as their own Parquet table."""
    quarantine_score_rows(spark, tables).write.mode("overwrite").parquet(out_path)


def incremental_score_ingest(spark: SparkSession, tables: str, state_root: str | None = None) -> DataFrame:
    """Stream the score files into the curated table and return the table once caught up.

    State (checkpoint, curated versions, quarantine) lives under
    ``state_root``, by default a new folder under ``spark.checkpoint.dir``.
    Calling again with the same ``state_root`` resumes where the last run
    stopped.
    """
    root = state_root or os.path.join(shared_dir(spark), "incremental_score_ingest", uuid.uuid4().hex)
    files = score_file_stream(spark, stream_path(spark, tables, "score_batches"))
    start_incremental_ingest(
        files,
        Tables(spark, tables).page_scores(),
        curated_root=os.path.join(root, "curated"),
        quarantine_path=os.path.join(root, "quarantine"),
        checkpoint=os.path.join(root, "checkpoint"),
    )
    return read_curated(spark, os.path.join(root, "curated"))


def refresh_document_results(spark: SparkSession, tables: str, state_root: str | None = None) -> DataFrame:
    """The published document table after all score files, recomputing only changed documents.

    The table, the page rows behind it, the quarantine and the checkpoint live
    under ``state_root``, by default a new folder under ``spark.checkpoint.dir``.
    Calling again with the same ``state_root`` applies only new files.
    """
    root = state_root or os.path.join(shared_dir(spark), "refresh_document_results", uuid.uuid4().hex)
    files = score_file_stream(spark, stream_path(spark, tables, "score_batches"))
    start_document_refresh(files, Tables(spark, tables).page_scores(), root)
    return read_documents(spark, root)


def publish_score_release(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Release the scores of the judge's headed CSV files and account for every record, per file.

    The release goes to ``out_dir``, which must not hold one yet; by default to a new
    folder under ``spark.checkpoint.dir``.
    """
    root = out_dir or os.path.join(shared_dir(spark), "publish_score_release", uuid.uuid4().hex)
    t = Tables(spark, tables)
    return write_release(t.page_scores_csv(), t.metadata(), root)
