"""Incremental ingestion of judge-score files into the curated latest-score table.

Files stream in (one row per file: path, modification_time, content). Each
micro-batch validates its records, writes the invalid ones to the quarantine
table under its batch id, and keeps its latest valid row per page key as its
part of the curated table. The first micro-batch also takes the rows of the
page-score table. The curated table is the latest valid row per key over all
parts. The merge order is total, so it equals the batch ingestion of all files
however they were grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.operators.ingest import batch_candidates, latest_valid, table_candidates
from folio.sources.score_files import validated_records
from folio.sources.tables import SCORE_BATCHES_SCHEMA
from folio.streaming.batch_parts import read_batches, write_batch
from folio.streaming.page_streams import run_until_caught_up


def score_file_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured score files (Parquet rows of path, modification_time, content) as a stream."""
    reader = spark.readStream.schema(SCORE_BATCHES_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landing_folder_stream(spark: SparkSession, folder: str, glob: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw CSV files landing in ``folder``, one row per file, oldest first."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("pathGlobFilter", glob)
    reader = reader.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("value").alias("content"),
    )


def quarantine_and_merge(batch: DataFrame, batch_id: int, pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Write a micro-batch's invalid records to the quarantine; return its latest valid row per page.

    Micro-batch 0 includes the rows of the page-score table.
    """
    validated = validated_records(batch)
    invalid = validated.where(F.col("reason").isNotNull()).select("path", "line_no", "raw", "reason")
    write_batch(invalid, quarantine_path, batch_id)
    candidates = batch_candidates(validated)
    if batch_id == 0:
        candidates = candidates.unionByName(table_candidates(pages))
    return latest_valid(candidates, keep_order=True)


def start_incremental_ingest(
    files: DataFrame,
    pages: DataFrame,
    curated_root: str,
    quarantine_path: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run the ingest stream: until caught up, or on a processing-time trigger.

    Each micro-batch writes only its winning rows per page key, so its cost
    grows with the files it holds, not with the curated table.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the files' text; keep it for this micro-batch only.
        batch = batch.persist()
        try:
            write_batch(quarantine_and_merge(batch, batch_id, pages, quarantine_path), curated_root, batch_id)
        finally:
            batch.unpersist()

    return run_until_caught_up(files.writeStream.foreachBatch(ingest), checkpoint, processing_time)


def read_curated(spark: SparkSession, curated_root: str) -> DataFrame:
    return latest_valid(read_batches(spark, curated_root))


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select("path", "line_no", "raw", "reason")
