"""CSV exports of the result tables with display headers.

An export holds every filtered row and every column, whatever page of
results or column choice is shown. Headers use display names
(``overall_score_marker`` becomes ``Overall Score Marker``), fields are
quoted with doubled quotes, nulls are empty fields, spaces are kept, and
nested columns are written as JSON text. The output is a folder of part
files named ``<prefix>_<YYYYmmdd_HHMMSS>.csv`` under ``out_dir``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from folio.operators.projections import display_names

DOCUMENTS_PREFIX = "filtered_results"
PAGES_PREFIX = "filtered_page_results"

# Fields may hold line breaks, so a reader can't split a part file: one task reads it whole.
ROWS_PER_FILE = 20_000


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, then display names."""
    cols = [
        F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, (ArrayType, MapType, StructType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return display_names(df.select(*cols))


def export_name(prefix: str, now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now()
    return f"{prefix}_{now.strftime('%Y%m%d_%H%M%S')}.csv"


def export_csv(df: DataFrame, out_dir: str, prefix: str, now: dt.datetime | None = None, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write ``df`` as headed CSV under ``out_dir``; returns the folder written.

    A part file holds at most ``rows_per_file`` rows.
    """
    path = os.path.join(out_dir, export_name(prefix, now))
    (
        csv_ready(df)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("maxRecordsPerFile", rows_per_file)
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def export_documents_csv(docs: DataFrame, out_dir: str, now: dt.datetime | None = None) -> str:
    return export_csv(docs, out_dir, DOCUMENTS_PREFIX, now)


def export_pages_csv(pages: DataFrame, out_dir: str, now: dt.datetime | None = None) -> str:
    return export_csv(pages, out_dir, PAGES_PREFIX, now)
