"""Readers for the score, metadata and file tables, with declared schemas.

Declared schemas keep types stable across files (no guessing from a sample)
and let the Parquet reader prune every column a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from folio.functions.columns import CRITERIA, TOOLS, criterion_column, overall_column, perplexity_column, word_count_column


def _tool_fields(tool: str) -> list[StructField]:
    return (
        [StructField(criterion_column(c, tool), DoubleType()) for c in CRITERIA]
        + [
            StructField(overall_column(tool), DoubleType()),
            StructField(word_count_column(tool), LongType()),
            StructField(perplexity_column(tool), DoubleType()),
        ]
    )


def page_scores_schema(tools=TOOLS) -> StructType:
    """One row per judged page: id, discipline, page, eight metrics per tool, score time."""
    fields = [
        StructField("pdf_id", StringType()),
        StructField("discipline", StringType()),
        StructField("page_num", IntegerType()),
    ]
    for tool in tools:
        fields += _tool_fields(tool)
    fields.append(StructField("scored_at", TimestampType()))
    return StructType(fields)


PAGE_SCORES_SCHEMA = page_scores_schema()

METADATA_SCHEMA = StructType(
    [
        StructField("id_gotriple", StringType()),
        StructField("discipline", StringType()),
        StructField("title", StringType()),
        StructField("abstract", StringType()),
        StructField("authors", ArrayType(StringType())),
        StructField("id_openalex", StringType()),
        StructField("year", IntegerType()),
        StructField("language", StringType()),
    ]
)

# The shape of Spark's binaryFile source, also used for file trees stored as tables.
FILE_TABLE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

SCORE_BATCHES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("content", StringType()),
    ]
)


def _read(spark: SparkSession, path: str, schema: StructType | None, fmt: str) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_page_scores(spark: SparkSession, path: str, schema: StructType | None = PAGE_SCORES_SCHEMA, format: str = "parquet") -> DataFrame:
    """The page-score table. ``schema=None`` keeps every column as stored."""
    return _read(spark, path, schema, format)


def scan_metadata(spark: SparkSession, path: str, schema: StructType | None = METADATA_SCHEMA, format: str = "parquet") -> DataFrame:
    """The document metadata table with every column and its declared type.

    Rows are returned as catalogued: no deduplication, trimming or case change.
    """
    return _read(spark, path, schema, format)


def scan_file_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """A file tree captured as a table of (path, modification_time, length, content)."""
    return _read(spark, path, FILE_TABLE_SCHEMA, format)


def scan_score_batches(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Raw score CSV files captured as a table of (path, modification_time, content)."""
    return _read(spark, path, SCORE_BATCHES_SCHEMA, format)


def read_file_tree(spark: SparkSession, root: str, glob: str = "*", recursive: bool = True) -> DataFrame:
    """Files under ``root`` through Spark's binaryFile source.

    Gives the same columns as :data:`FILE_TABLE_SCHEMA`. Narrow ``glob`` so that
    listing skips unrelated files; ``content`` is only read if selected.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(root)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )
