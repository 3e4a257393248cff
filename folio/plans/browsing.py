"""A table stored in browsing order, of which any result page can be read by itself.

Rows are range-partitioned and sorted by Spark and written once, each with the
number of its range and its place within it. A small second table tells how many
rows come before each range. Together they give every row's position, and a result
page reads only the ranges it lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACE_BITS = 33  # a row's number within its partition, as monotonically_increasing_id packs it


def write_in_order(rows: DataFrame, order: list[str], root: str) -> None:
    """Store ``rows`` below ``root`` in ascending order of ``order``, nulls last."""
    keys = [F.asc_nulls_last(c) for c in order]
    number = F.monotonically_increasing_id()
    placed = (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("range", F.shiftright(number, PLACE_BITS))
        .withColumn("place", number.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))
    )
    placed.write.parquet(f"{root}/rows")
    stored = rows.sparkSession.read.parquet(f"{root}/rows")
    # One row per written partition.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    sizes.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).coalesce(1).write.parquet(f"{root}/ranges")


def read_in_order(spark: SparkSession, root: str, rows_per_page: int = 25) -> DataFrame:
    """All stored rows with ``position`` (from 0) and ``result_page`` (from 1)."""
    rows, ranges = spark.read.parquet(f"{root}/rows"), spark.read.parquet(f"{root}/ranges")
    placed = rows.join(ranges, "range").withColumn("position", F.col("before") + F.col("place"))
    page = F.floor(F.col("position") / rows_per_page) + 1
    return placed.select("position", page.alias("result_page"), *[c for c in rows.columns if c not in ("range", "place")])


def read_result_page(spark: SparkSession, root: str, result_page: int, rows_per_page: int = 25) -> DataFrame:
    """One result page in order. Only the files and row groups that hold it are read."""
    first = (result_page - 1) * rows_per_page
    last = first + rows_per_page - 1
    ranges = spark.read.parquet(f"{root}/ranges")
    held = ranges.where((F.col("before") <= last) & (F.col("before") + F.col("size") > first)).collect()
    wanted = F.lit(False)
    for row in held:  # at most one range per row of the page
        places = F.col("place").between(first - row["before"], last - row["before"])
        wanted = wanted | ((F.col("range") == row["range"]) & places)
    rows = spark.read.parquet(f"{root}/rows").where(wanted).orderBy("range", "place")
    return rows.drop("range", "place")
