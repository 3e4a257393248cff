"""How many distinct documents have been judged, day by day, from one stored summary per day.

A summary is a HyperLogLog sketch of a day's files in one discipline. Sketches merge
without counting a file twice, so a new day needs only its own page rows, and adding
rows again, late or in other portions changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Sketches of 2^14 registers have a standard error of 0.8%; small ones are exact.
REGISTER_BITS = 14


def utc_day(time: Column) -> Column:
    """The date of a time in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def add_judged_days(pages: DataFrame, root: str) -> None:
    """Store the summaries of keyed page rows below ``root``, beside those already there.

    Rows without a discipline or score time belong to no summary.
    """
    rows = pages.where(F.col("discipline").isNotNull() & F.col("scored_at").isNotNull())
    days = rows.groupBy("discipline", utc_day(F.col("scored_at")).alias("day"))
    days.agg(F.hll_sketch_agg("filename", REGISTER_BITS).alias("files")).write.mode("append").parquet(root)


def read_judged_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct files per discipline and day, and up to and including that day. Reads summaries only."""
    days = spark.read.parquet(root).groupBy("discipline", "day").agg(F.hll_union_agg("files").alias("files"))
    # One row per day and discipline, however many pages there are.
    so_far = Window.partitionBy("discipline").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = days.withColumn("earlier", F.hll_union_agg("files").over(so_far))
    return merged.select(
        "discipline",
        "day",
        F.hll_sketch_estimate("files").cast("double").alias("files_on_day"),
        F.hll_sketch_estimate("earlier").cast("double").alias("files_to_date"),
    )
