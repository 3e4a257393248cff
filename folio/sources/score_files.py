"""Raw judge-score CSV files as typed page-score rows.

Files arrive as rows of (path, modification_time, content), one per file,
whether captured as a table or read live from a landing folder with the text
source in whole-file mode. Splitting a file into CSV records is the only step
done in Python, inside ``mapInPandas`` (one call per batch of files); finding
columns by header name, null tokens, typing and validation are Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType, TimestampType

from folio.functions.columns import CRITERIA, TOOLS, criterion_column, overall_column, perplexity_column, word_count_column
from folio.functions.csv_records import split_files
from folio.functions.keys import file_key

# Field values that mean "missing", besides the empty field.
NULL_TOKENS = ("NA", "N/A", "nan", "NaN", "null", "None", "n/a", "#N/A", "<NA>", "-nan")

# Reasons a batch row is quarantined, in the order they are checked.
REASONS = ("malformed", "missing_key", "missing_discipline", "bad_page", "bad_time", "bad_score")

SCORE_FIELDS = [criterion_column(c, t) for t in TOOLS for c in CRITERIA] + [overall_column(t) for t in TOOLS]


def metric_types() -> list[tuple[str, str]]:
    """Metric columns in table order with their types."""
    out = []
    for t in TOOLS:
        out += [(criterion_column(c, t), "double") for c in CRITERIA]
        out += [(overall_column(t), "double"), (word_count_column(t), "bigint"), (perplexity_column(t), "double")]
    return out


# Text fields taken from each record by header name: output name -> header
# names in order of preference.
LOOKUPS = {
    "pdf_id": ["pdf_id"],
    "filename": ["filename"],
    "discipline": ["discipline"],
    "page": ["page_num", "page_number"],
    "scored_at": ["scored_at"],
    "judge_comment": ["judge_comment"],
    **{name: [name] for name, _ in metric_types()},
}

RECORD_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("line_no", IntegerType()),
        StructField("raw", StringType()),
        StructField("field_count", IntegerType()),
        StructField("header_count", IntegerType()),
        StructField("has_filename", BooleanType()),
        *[StructField(f"text_{name}", StringType()) for name in LOOKUPS],
    ]
)


def split_records(files: DataFrame) -> DataFrame:
    """One row per CSV record after the header, with the text of every known column."""
    lookups = {f"text_{name}": names for name, names in LOOKUPS.items()}
    return files.select("path", "modification_time", "content").mapInPandas(
        lambda batches: split_files(batches, lookups), RECORD_SCHEMA
    )


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Score files in a folder as (path, modification_time, content), one row per file."""
    return (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modification_time"),
            F.col("value").alias("content"),
        )
    )


# -- typed columns ------------------------------------------------------------


def field_text(name: str) -> Column:
    """A record's text for one column, with null tokens and empty fields as null."""
    value = F.col(f"text_{name}")
    return F.when(~value.isin(*NULL_TOKENS, ""), value)


def parse_timestamp(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` or ``YYYY-MM-DD HH:MM:SS``, both read as UTC."""
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    plain = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"), iso).when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), plain
    )


def typed_records(records: DataFrame) -> DataFrame:
    """Records from :func:`split_records` with every page-score column typed.

    pdf_id and filename come only from the file's own column; the page comes
    from ``page_num`` or ``page_number``; a value that is not a number of the
    column's type is null; missing trailing fields are null and extra fields
    are ignored. Strings keep their spaces. ``__raw_<column>`` keeps the text
    (null tokens removed) for validation.
    """
    metrics = metric_types()
    staged = records.select(
        "path",
        "modification_time",
        "line_no",
        "raw",
        F.col("header_count").alias("__header_size"),
        F.col("field_count").alias("__field_count"),
        F.col("has_filename").alias("__has_filename"),
        *[field_text(name).alias(f"__raw_{name}") for name in LOOKUPS],
    )
    return staged.select(
        "*",
        F.col("__raw_pdf_id").alias("pdf_id"),
        F.col("__raw_filename").alias("filename"),
        F.col("__raw_discipline").alias("discipline"),
        F.col("__raw_page").try_cast("int").alias("page_num"),
        *[F.col(f"__raw_{name}").try_cast(dtype).alias(name) for name, dtype in metrics],
        parse_timestamp(F.col("__raw_scored_at")).alias("scored_at"),
        F.col("__raw_judge_comment").alias("judge_comment"),
    )


SCAN_COLUMNS = ["path", "line_no", "pdf_id", "filename", "discipline", "page_num"] + [n for n, _ in metric_types()] + [
    "scored_at",
    "judge_comment",
]


def scan_page_score_files(files: DataFrame) -> DataFrame:
    """Typed page-score rows of raw score files, one per record, with path and line number."""
    return typed_records(split_records(files)).select(*SCAN_COLUMNS)


def _bad_score(text: Column) -> Column:
    """A present score field that is not a number in [0, 1] (a decimal comma included)."""
    value = text.try_cast("double")
    return text.isNotNull() & ~F.coalesce(~F.isnan(value) & value.between(0.0, 1.0), F.lit(False))


def failed_rule(typed: DataFrame) -> Column:
    """The first validation rule a typed record breaks, or null for a valid record.

    The score check is one ``exists`` over the raw score fields, so the
    expression stays small wherever the optimizer inlines it.
    """
    key = F.when(F.col("__has_filename"), F.col("filename")).otherwise(F.col("pdf_id"))
    page_ok = F.col("__raw_page").rlike(r"^\s*\+?\d+\s*$") & (F.col("page_num") >= 1)
    scores = F.array(*[F.col(f"__raw_{name}") for name in SCORE_FIELDS])
    return (
        F.when(F.col("__field_count") != F.col("__header_size"), F.lit("malformed"))
        .when(key.isNull(), F.lit("missing_key"))
        .when(F.col("discipline").isNull(), F.lit("missing_discipline"))
        .when(~F.coalesce(page_ok, F.lit(False)), F.lit("bad_page"))
        .when(F.col("scored_at").isNull(), F.lit("bad_time"))
        .when(F.exists(scores, _bad_score), F.lit("bad_score"))
    )


def validated_records(files: DataFrame) -> DataFrame:
    """Typed records with ``reason`` (null when valid) and the page key ``filename``."""
    typed = typed_records(split_records(files))
    return typed.withColumn("reason", failed_rule(typed)).withColumn(
        "key_filename", F.coalesce(F.col("filename"), file_key(F.col("pdf_id")))
    )


def quarantine_rows(files: DataFrame) -> DataFrame:
    """Every invalid record with its file, starting line, text and first failed rule."""
    return validated_records(files).where(F.col("reason").isNotNull()).select("path", "line_no", "raw", "reason")
