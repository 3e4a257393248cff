"""Streaming jobs over the page-score table, run until caught up.

Each job streams ``page_scores.parquet`` from the tables folder, keeps its
checkpoint and output under ``state_root`` (by default a new folder under
``spark.checkpoint.dir``) and returns the output table once the stream has
processed every file present. Calling a job again with the same
``state_root`` resumes from its checkpoint.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from folio.functions.columns import TOOLS, overall_column
from folio.plans.analysis_jobs import LATEST_PAGE_SCORES_SQL, tool_long_sql
from folio.plans.expected_sql import PAGE_COLUMNS, PAGES_SQL, keyed_pages_sql
from folio.plans.tables import stream_path, table_path
from folio.session import shared_dir
from folio.streaming import page_streams as ps


def _root(spark: SparkSession, job: str, state_root: str | None) -> str:
    return state_root or os.path.join(shared_dir(spark), job, uuid.uuid4().hex)


def _stream(spark: SparkSession, tables: str) -> DataFrame:
    return ps.page_score_stream(spark, stream_path(spark, tables, "page_scores"))


STREAMING_DISCIPLINE_MEANS_SQL = f"""
SELECT discipline, tool, count(overall)::BIGINT AS pages, avg(overall) AS mean_overall
FROM ({tool_long_sql(keyed_pages_sql(), ['discipline'])}) l
WHERE discipline IS NOT NULL GROUP BY discipline, tool HAVING count(overall) > 0
"""


def streaming_discipline_means(spark: SparkSession, tables: str, state_root: str | None = None) -> DataFrame:
    """Running mean overall score per discipline and tool, maintained as scores stream in."""
    root = _root(spark, "streaming_discipline_means", state_root)
    ps.start_discipline_means(_stream(spark, tables), os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    return ps.read_discipline_means(spark, os.path.join(root, "out"))


STREAMING_HOURLY_VOLUME_SQL = f"""
SELECT date_trunc('hour', scored_at AT TIME ZONE 'UTC') AS window_start, count(*)::BIGINT AS pages,
       {', '.join(f'count(CASE WHEN isnan({overall_column(t)}) THEN NULL ELSE {overall_column(t)} END)::BIGINT AS scored_{t}' for t in TOOLS)}
FROM page_scores GROUP BY 1
"""


def streaming_hourly_volume(spark: SparkSession, tables: str, state_root: str | None = None) -> DataFrame:
    """Pages judged per hour of score time, however late they arrive."""
    root = _root(spark, "streaming_hourly_volume", state_root)
    ps.start_hourly_volume(_stream(spark, tables), os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    return ps.read_hourly_volume(spark, os.path.join(root, "out"))


STREAMING_DEDUP_PAGE_SCORES_SQL = f"SELECT DISTINCT * FROM ({PAGES_SQL}) p"


def streaming_dedup_page_scores(spark: SparkSession, tables: str, state_root: str | None = None) -> DataFrame:
    """Every distinct page-score row once, repeats dropped as they stream in."""
    root = _root(spark, "streaming_dedup_page_scores", state_root)
    out = os.path.join(root, "out")
    ps.start_dedup(_stream(spark, tables), out, os.path.join(root, "checkpoint"))
    return spark.read.parquet(out).select(*PAGE_COLUMNS)


STREAMING_LATEST_SCORES_SQL = LATEST_PAGE_SCORES_SQL


def streaming_latest_scores(spark: SparkSession, tables: str, state_root: str | None = None) -> DataFrame:
    """The latest score per page, upserted micro-batch by micro-batch."""
    root = _root(spark, "streaming_latest_scores", state_root)
    ps.start_latest_scores(_stream(spark, tables), os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    return ps.read_latest_scores(spark, os.path.join(root, "out"))


def late_page_scores(spark: SparkSession, tables: str, allowed_lateness: str = ps.ALLOWED_LATENESS) -> DataFrame:
    """Page scores that arrived behind the event-time watermark, flagged in arrival order."""
    pages = spark.read.schema(ps.PAGE_SCORES_SCHEMA).parquet(table_path(tables, "page_scores"))
    return ps.late_page_scores(pages, allowed_lateness)
