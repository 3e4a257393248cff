"""Output of ``foreachBatch``: one plain Parquet partition per micro-batch.

A micro-batch overwrites the partition ``batch=<id>``. Spark replays an
unfinished micro-batch with the same id, so a replay has no second effect.
Readers combine the partitions with an ordinary aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH = "batch"


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all micro-batches so far, with the ``batch`` they came from."""
    return spark.read.parquet(root)
