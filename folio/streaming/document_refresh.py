"""A published document table that follows arriving score files.

Score files stream in. A micro-batch quarantines invalid records, stores its latest
valid row per page, and then recomputes only the documents in which one of these
rows is now the latest of its page. A file that is applied again changes no page,
so it recomputes nothing.

Stored page rows are laid out by a hash bucket of their document. A micro-batch
reads earlier rows only from the buckets of its own documents, where Parquet's
statistics skip the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.functions.columns import TOOLS, overall_column, word_count_column
from folio.operators.ingest import CURATED_KEY, ORDER_COLUMNS
from folio.streaming.batch_parts import BATCH, read_batches, write_batch
from folio.streaming.ingest_stream import quarantine_and_merge
from folio.streaming.page_streams import run_until_caught_up

DOCUMENT = ["filename", "discipline"]
BUCKETS = 4096


def pages_now(rows: DataFrame) -> DataFrame:
    """The latest row of each page, with the micro-batch that brought it; of equal rows the earliest one."""
    measures = [column(t) for t in TOOLS for column in (overall_column, word_count_column)]
    order = F.struct("scored_at", *ORDER_COLUMNS, (-F.col(BATCH)).alias("earlier"))
    latest = rows.groupBy(*CURATED_KEY).agg(F.max_by(F.struct("scored_at", BATCH, *measures), order).alias("row"))
    return latest.select(*CURATED_KEY, "row.*")


def document_means(pages: DataFrame) -> DataFrame:
    """Pages, mean scores, mean word counts and last score time per document."""
    means = [F.avg(column(t)).alias(column(t)) for column in (overall_column, word_count_column) for t in TOOLS]
    return pages.groupBy(*DOCUMENT).agg(
        F.count(F.lit(1)).alias("pages"), *means, F.max("scored_at").alias("last_scored_at"), F.max(BATCH).alias("changed_in")
    )


def refresh_batch(merged: DataFrame, batch_id: int, root: str, buckets: int = BUCKETS) -> None:
    """Store a micro-batch's page rows and the documents that they change."""
    spark = merged.sparkSession
    bucketed = merged.withColumn("bucket", F.pmod(F.xxhash64(*DOCUMENT), F.lit(buckets)).cast("int"))
    write_batch(bucketed.repartitionByRange("bucket", *CURATED_KEY).sortWithinPartitions("bucket"), f"{root}/pages", batch_id)
    rows = read_batches(spark, f"{root}/pages").where(F.col(BATCH) <= batch_id)
    if batch_id:
        new = rows.where(F.col(BATCH) == batch_id)
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
        rows = rows.where(F.col("bucket").isin(touched)).join(new.select(*DOCUMENT).distinct(), DOCUMENT, "left_semi")
    changed = document_means(pages_now(rows)).where(F.col("changed_in") == batch_id).drop("changed_in")
    write_batch(changed, f"{root}/documents", batch_id)


def start_document_refresh(
    files: DataFrame, pages: DataFrame, root: str, buckets: int = BUCKETS, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the document table below ``root`` current, from ``pages`` and a stream of score files.

    ``files`` comes from :func:`folio.streaming.ingest_stream.score_file_stream` or
    ``landing_folder_stream``. A stopped job resumes where it was.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            refresh_batch(quarantine_and_merge(batch, batch_id, pages, f"{root}/quarantine"), batch_id, root, buckets)
        finally:
            batch.unpersist()

    return run_until_caught_up(files.writeStream.foreachBatch(refresh), f"{root}/checkpoint", processing_time)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The published table: each document as last recomputed."""
    rows = read_batches(spark, f"{root}/documents")
    values = [c for c in rows.columns if c not in (*DOCUMENT, BATCH)]
    latest = rows.groupBy(*DOCUMENT).agg(F.max_by(F.struct(*values), BATCH).alias("row"))
    return latest.select(*DOCUMENT, "row.*")
