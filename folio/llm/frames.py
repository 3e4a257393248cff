"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import ensure_shared_dir

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
SPACE_RUN = r"[ \t-\r]+"

ROWS_PER_SLICE = 256

# Bounds the words that a worker remembers; it starts afresh beyond them.
MAX_REMEMBERED_WORDS = 250_000


def few_rows_at_once(spark: SparkSession, rows: int = 1000) -> None:
    """Lower a session's number of rows per Arrow batch to ``rows``, as whole texts are large."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Let a session delete a query's shuffle files as soon as the query has ended.

    Otherwise they stay until the driver happens to collect its garbage, and an
    operator of many steps fills the disks with files that no step reads again.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars.

    Also sees to it that the session has a shared folder, where the operators
    cut long lineages, and sends few texts to Python at once.
    """
    ensure_shared_dir(spark)
    few_rows_at_once(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """Number of words in a text (bigint); a null text has none."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " "))
    gaps = F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(spaced == "", F.lit(0)).otherwise(gaps + 1).cast("bigint")


def slices(frames: Iterable[pd.DataFrame], rows: int = ROWS_PER_SLICE) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches into short frames, so that a task's output stays small in memory.

    What Arrow keeps of earlier batches goes back to the system after each batch.
    """
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start : start + rows]
        pa.default_memory_pool().release_unused()


def bucket_of_id(doc_id: Column, buckets: int = 4) -> Column:
    """Fold of a document: the CRC-32 of its id's decimal text modulo ``buckets``.

    A null id falls into the fold of the empty text.
    """
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(buckets))


class Remembered(dict):
    """Results by key, computed when first asked for, with a bound on their number."""

    def __init__(self, compute, limit: int = MAX_REMEMBERED_WORDS):
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        self[key] = value = self.compute(key)
        return value
