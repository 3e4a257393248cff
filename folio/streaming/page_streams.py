"""Structured Streaming jobs over page scores arriving as files.

Every job reads a folder of Parquet page-score files as a stream, keeps its
progress and state in a checkpoint folder, and can be stopped and restarted
at any point: Spark replays an unfinished micro-batch with the same id, and
every sink here overwrites the partition of its batch id (see
:mod:`folio.streaming.batch_parts`), so that a replayed batch has no second
effect.

``run_until_caught_up`` drives a job with the available-now trigger, which
processes everything present in bounded micro-batches and stops; the same
queries run unchanged with a processing-time trigger as long-lived jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.functions.columns import TOOLS, clean, nan_to_null, overall_column
from folio.operators.quality import PAGE_KEY
from folio.operators.tools import tool_rows
from folio.sources.tables import PAGE_SCORES_SCHEMA
from folio.streaming.batch_parts import BATCH, read_batches, write_batch

ALLOWED_LATENESS = "72 hours"
REPEAT_WINDOW = "1 hour"


def page_score_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Page-score files in ``folder`` as a stream, with the declared schema.

    ``landed_at`` is the modification time of a row's file.
    """
    reader = spark.readStream.schema(PAGE_SCORES_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    return stream.select("*", F.col("_metadata.file_modification_time").alias("landed_at"))


def run_until_caught_up(query_builder, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream writer from its checkpoint.

    Without ``processing_time`` the available-now trigger processes every
    file present and the call waits for it to finish; with it (for example
    ``"1 minute"``) the query keeps running and is returned at once.
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# -- running means per discipline and tool -------------------------------------


def discipline_sums(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """Non-null overall scores and their sum per discipline and tool."""
    long = tool_rows(pages.where(F.col("discipline").isNotNull()), ["discipline"], tools)
    return long.groupBy("discipline", "tool").agg(F.count("overall").alias("pages"), F.sum("overall").alias("total"))


def start_discipline_means(stream: DataFrame, out_root: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep the sums and counts of each micro-batch; readers add them up."""
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(discipline_sums(batch), out_root, batch_id)
    )
    return run_until_caught_up(writer, checkpoint, processing_time)


def read_discipline_means(spark: SparkSession, out_root: str) -> DataFrame:
    summed = read_batches(spark, out_root).groupBy("discipline", "tool").agg(
        F.sum("pages").alias("pages"), F.sum("total").alias("total")
    )
    return summed.where(F.col("pages") > 0).select(
        "discipline", "tool", F.col("pages").cast("long").alias("pages"), (F.col("total") / F.col("pages")).alias("mean_overall")
    )


# -- pages per event-time hour ---------------------------------------------------


def hourly_counts(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """Rows, and rows with a score of each tool, per whole UTC hour of ``scored_at``."""
    counts = [F.count(clean(pages, overall_column(t))).alias(f"scored_{t}") for t in tools]
    return (
        pages.groupBy(F.window("scored_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("pages"), *counts)
        .select(F.col("window.start").alias("window_start"), "pages", *[f"scored_{t}" for t in tools])
    )


def start_hourly_volume(stream: DataFrame, out_root: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep each micro-batch's counts per hour.

    Counts of an hour may come in any number of micro-batches and are only added
    up by readers. No watermark is needed, so no row is too late.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(hourly_counts(batch), out_root, batch_id))
    return run_until_caught_up(writer, checkpoint, processing_time)


def read_hourly_volume(spark: SparkSession, out_root: str) -> DataFrame:
    counts = read_batches(spark, out_root).drop(BATCH)
    return counts.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in counts.columns if c != "window_start"])


# -- exact repeats ---------------------------------------------------------------


def new_rows(batch: DataFrame, earlier: DataFrame | None, repeat_window: str = REPEAT_WINDOW) -> DataFrame:
    """The distinct page-score rows of a batch that did not land before, with the time they first landed.

    Rows are equal if they agree in every page-score column, null with null and
    NaN with NaN. ``earlier`` rows count if they landed up to ``repeat_window``
    before the batch's first row. Landing times come from the files, so a backlog
    read after a long stop is judged as if it had been read at once.
    """
    columns = [f.name for f in PAGE_SCORES_SCHEMA.fields]
    distinct = batch.groupBy(*columns).agg(F.min("landed_at").alias("landed_at"))
    first = batch.agg(F.min("landed_at").alias("first")).first()["first"] if earlier is not None else None
    if first is None:
        return distinct
    recent = earlier.where(F.col("landed_at") >= F.lit(first) - F.expr(f"INTERVAL {repeat_window}"))
    known = recent.select(F.struct(*columns).alias("known"))
    return distinct.join(known, F.struct(*[distinct[c] for c in columns]) == known["known"], "left_anti")


def start_dedup(
    stream: DataFrame, out_path: str, checkpoint: str, repeat_window: str = REPEAT_WINDOW, processing_time: str | None = None
) -> StreamingQuery:
    """Write the first copy of every row to a Parquet table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(batch.sparkSession, out_path).where(F.col(BATCH) < batch_id) if batch_id else None
        write_batch(new_rows(batch, earlier, repeat_window), out_path, batch_id)

    return run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint, processing_time)


# -- latest score per page -------------------------------------------------------


def _batch_latest(batch: DataFrame) -> DataFrame:
    rows = nan_to_null(batch.drop("landed_at")).where(
        F.col("pdf_id").isNotNull() & F.col("discipline").isNotNull() & F.col("page_num").isNotNull()
    )
    values = [c for c in rows.columns if c not in PAGE_KEY]
    latest = rows.groupBy(*PAGE_KEY).agg(F.max_by(F.struct(*values), F.col("scored_at")).alias("r"))
    return latest.select(*PAGE_KEY, *[F.col("r").getField(c).alias(c) for c in values])


def merge_latest(rows: DataFrame) -> DataFrame:
    """Per page key, the row with the latest score time; on a tie the earlier batch's row stays."""
    values = [c for c in rows.columns if c not in PAGE_KEY and c != BATCH]
    order = F.struct(F.col("scored_at"), (-F.col(BATCH)).alias("earlier"))
    merged = rows.groupBy(*PAGE_KEY).agg(F.max_by(F.struct(*values), order).alias("r"))
    return merged.select(*PAGE_KEY, *[F.col("r").getField(c).alias(c) for c in values])


def start_latest_scores(stream: DataFrame, out_root: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep each micro-batch's latest row per page key; readers merge by score time."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(_batch_latest(batch), out_root, batch_id))
    return run_until_caught_up(writer, checkpoint, processing_time)


def read_latest_scores(spark: SparkSession, out_root: str) -> DataFrame:
    columns = [f.name for f in PAGE_SCORES_SCHEMA.fields]
    return merge_latest(read_batches(spark, out_root)).select(*columns)


# -- late rows ---------------------------------------------------------------------


ARRIVAL_BLOCK_ROWS = 1 << 20


def late_page_scores(pages: DataFrame, allowed_lateness: str = ALLOWED_LATENESS, block_rows: int = ARRIVAL_BLOCK_ROWS) -> DataFrame:
    """Flag rows whose score time is behind the event-time watermark at their arrival.

    Arrival order is the order rows were written: file modification time,
    file path, then row position in the file. The watermark a row meets is
    the greatest score time among all rows that arrived before it, minus
    ``allowed_lateness``.

    That running maximum is a distributed prefix scan over fixed blocks of
    ``block_rows`` consecutive rows of a file: each block computes its own
    running maximum with a window partitioned by block, and the maxima of
    all earlier blocks come from a window over one row per block. Blocks are
    derived from the data, so every recomputation agrees.

    ``pages`` must come straight from a file scan (it uses the ``_metadata``
    columns). Columns: arrival keys, page key, score time, watermark,
    ``lateness_seconds`` and ``is_late``.
    """
    from pyspark.sql import Window

    order = ["file_time", "file_path", "row_index"]
    rows = pages.select(
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
        *PAGE_KEY,
        "scored_at",
    ).withColumn("block", F.floor(F.col("row_index") / F.lit(block_rows)))
    block_key = ["file_time", "file_path", "block"]
    within = Window.partitionBy(*block_key).orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("__local_max", F.max("scored_at").over(within))
    block_max = rows.groupBy(*block_key).agg(F.max("scored_at").alias("__block_max"))
    # One row per block of a million rows: a small table ordered once.
    before = Window.orderBy(*block_key).rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select(*block_key, F.max("__block_max").over(before).alias("__prior"))
    joined = local.join(prior, block_key, "left")
    seen = F.greatest(F.col("__local_max"), F.col("__prior"))
    watermark = seen - F.expr(f"INTERVAL {allowed_lateness}")
    lateness = F.col("watermark").cast("long") - F.col("scored_at").cast("long")
    return (
        joined.withColumn("watermark", watermark)
        .select(
            *order,
            *PAGE_KEY,
            "scored_at",
            "watermark",
            F.when(lateness > 0, lateness).otherwise(F.lit(0)).cast("long").alias("lateness_seconds"),
            F.coalesce(F.col("scored_at") < F.col("watermark"), F.lit(False)).alias("is_late"),
        )
    )
