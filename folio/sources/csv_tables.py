"""Page-score tables stored as headed CSV files.

The reader takes every column as text by header name, turns missing-value
tokens into nulls and NaN into null, and casts to the declared schema, so
one stray token never turns a numeric column into text. Columns the files
lack come back as typed nulls; extra columns are kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from folio.functions.csv_records import header_names, split_files
from folio.sources.score_files import read_landing_folder
from folio.sources.tables import PAGE_SCORES_SCHEMA

# Missing-value tokens of pandas' CSV reader, besides the empty field.
PANDAS_NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


# Key and label columns that stay text even when every value looks like a number.
TEXT_COLUMNS = ("pdf_id", "filename", "discipline", "id_gotriple", "id_openalex")


def infer_schema(raw: DataFrame, null_tokens=PANDAS_NULL_TOKENS, text_columns=TEXT_COLUMNS) -> StructType:
    """Column types for text columns of ``raw``, from one aggregate over all rows.

    A column becomes ``bigint`` when every present value (null tokens
    removed) parses as a whole number, ``double`` when every present value
    parses as a number, ``timestamp`` when every present value parses as a
    timestamp, and stays ``string`` otherwise or when it has no values. Only
    per-column counts reach the driver.
    """
    checks = []
    for i, name in enumerate(raw.columns):
        text = F.col(f"`{name}`")
        value = F.when(~text.isin(*null_tokens, ""), text)
        checks += [
            F.count(value).alias(f"c{i}_present"),
            F.count(value.try_cast("bigint")).alias(f"c{i}_long"),
            F.count(value.try_cast("double")).alias(f"c{i}_double"),
            F.count(value.try_cast("timestamp")).alias(f"c{i}_timestamp"),
        ]
    counts = raw.agg(*checks).first().asDict() if checks else {}
    fields = []
    for i, name in enumerate(raw.columns):
        present = counts[f"c{i}_present"]
        dtype = StringType()
        if name not in text_columns and present:
            if counts[f"c{i}_long"] == present:
                dtype = LongType()
            elif counts[f"c{i}_double"] == present:
                dtype = DoubleType()
            elif counts[f"c{i}_timestamp"] == present:
                dtype = TimestampType()
        fields.append(StructField(name, dtype))
    return StructType(fields)


def _text_columns(files: DataFrame, declared=(), path_column: str | None = None) -> DataFrame:
    """Every record's fields as text, found by name in each file's own header.

    Has a column for each name in some header; a nameless one is ``_c0``. Names that
    differ only in case are one column, named as in ``declared`` or else as first
    found. Where one header has several of them, the declared spelling counts.
    ``path_column`` holds the file's path, in place of any field of that name.
    """
    files = files.select("path", "modification_time", "content")
    found = files.select("content").mapInPandas(header_names, "position int, name string")
    names = [r["name"] for r in found.groupBy("name").agg(F.min("position").alias("at")).orderBy("at", "name").collect()]
    spellings = {}
    for name in [*[d for d in declared if d in names], *names]:
        same = spellings.setdefault((name or "_c0").lower(), [])
        if name not in same:
            same.append(name)
    if path_column:
        spellings.pop(path_column.lower(), None)
    titles = {d.lower(): d for d in declared}
    lookups = {f"field_{i}": same for i, same in enumerate(spellings.values())}
    fixed = "path string, modification_time timestamp, line_no int, raw string, field_count int, header_count int, has_filename boolean"
    records = files.mapInPandas(
        lambda batches: split_files(batches, lookups), ", ".join([fixed, *[f"{field} string" for field in lookups]])
    )
    return records.select(
        *([F.col("path").alias(path_column)] if path_column else []),
        *[F.col(f"field_{i}").alias(titles.get(key, same[0] or "_c0")) for i, (key, same) in enumerate(spellings.items())]
    )


def _typed(text: Column, dtype: DataType) -> Column:
    """A field's value in a column's type, or null if it doesn't fit."""
    if isinstance(dtype, IntegralType):  # may be written 312.0
        whole = F.when(text.rlike(r"^\s*[+-]?\d+(\.0*)?\s*$"), F.regexp_extract(text, r"[+-]?\d+", 0))
        return whole.try_cast(dtype)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.nanvl(text.try_cast(dtype), F.lit(None).cast(dtype))
    return text.try_cast(dtype)


def page_scores_from_csv(
    files: DataFrame,
    schema: StructType | None = PAGE_SCORES_SCHEMA,
    null_tokens=PANDAS_NULL_TOKENS,
    extra: bool = True,
    path_column: str | None = None,
) -> DataFrame:
    """Headed CSV page-score files (path, modification_time, content) as typed rows, one per record.

    Files may order their columns differently or lack some, which are then
    null; the case of a name doesn't matter. Null tokens and empty fields are
    null in every column. Columns that ``schema`` doesn't declare follow as text,
    or are dropped without ``extra``.
    With ``schema=None`` the types are inferred from all rows by
    :func:`infer_schema`. ``path_column`` names a column for each record's file.
    """
    raw = _text_columns(files, schema.names if schema is not None else (), path_column)
    paths = [F.col(f"`{path_column}`")] if path_column else []
    if schema is None:
        schema = infer_schema(raw.drop(*paths), null_tokens)
    declared = {f.name: f.dataType for f in schema.fields}
    types = declared | ({c: StringType() for c in raw.columns if c not in declared and c != path_column} if extra else {})

    def column(name: str, dtype: DataType) -> Column:
        if name not in raw.columns:
            return F.lit(None).cast(dtype).alias(name)
        text = F.col(f"`{name}`")
        return _typed(F.when(~text.isin(*null_tokens, ""), text), dtype).alias(name)

    return raw.select(*paths, *[column(name, dtype) for name, dtype in types.items()])


def scan_page_scores_csv(
    spark: SparkSession, path: str, schema: StructType | None = PAGE_SCORES_SCHEMA, null_tokens=PANDAS_NULL_TOKENS
) -> DataFrame:
    """The CSV page-score files at ``path`` as a typed DataFrame; see :func:`page_scores_from_csv`.

    Fields may be quoted, with doubled quotes and line breaks inside quotes, so
    each file is read whole by one task: keep files well below executor memory.
    """
    return page_scores_from_csv(read_landing_folder(spark, path, "*"), schema, null_tokens)
