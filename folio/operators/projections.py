"""Column choices, display names and derived per-tool scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import CRITERIA, TOOLS, criterion_column, nan_to_null, overall_column, q, word_count_column
from folio.functions.text import round_to, truncate

DOCUMENT_PRIORITY = ("filename", "discipline", "overall_score", "word_count", "title", "abstract", "authors", "id_openalex")
PAGE_PRIORITY = ("filename", "page_number", "page_num", "discipline", "overall_score", "word_count", "title", "abstract")


def _default_columns(df: DataFrame, priority, target: int) -> list[str]:
    cols = [c for c in priority if c in df.columns]
    cols += [c for c in df.columns if c not in cols and "overall" in c.lower() and "score" in c.lower()]
    for c in df.columns:
        if len(cols) >= target:
            break
        if c not in cols:
            cols.append(c)
    return cols


def document_columns(docs: DataFrame, columns=None, target: int = 8) -> DataFrame:
    """The chosen columns, or the default choice of the document table.

    Default: those present of filename, discipline, overall_score, word_count,
    title, abstract, authors, id_openalex; then every overall score; then other
    columns in table order until there are ``target`` (a fill target, not a cap).
    """
    cols = list(columns) if columns is not None else _default_columns(docs, DOCUMENT_PRIORITY, target)
    return docs.select(*[q(c) for c in cols])


def page_columns(pages: DataFrame, columns=None, target: int = 8) -> DataFrame:
    """As :func:`document_columns`, with the page table's priority list."""
    cols = list(columns) if columns is not None else _default_columns(pages, PAGE_PRIORITY, target)
    return pages.select(*[q(c) for c in cols])


def python_title(name: str) -> str:
    """Python's ``str.title`` after turning ``_`` into spaces: 'gpt4o' becomes 'Gpt4O'."""
    return name.replace("_", " ").title()


def display_names(df: DataFrame) -> DataFrame:
    """Rename every column to its display form (``overall_score_marker`` -> ``Overall Score Marker``)."""
    return df.toDF(*[python_title(c) for c in df.columns])


def score_card(docs: DataFrame, tools=TOOLS, word_tools=("pymupdf", "marker")) -> DataFrame:
    """Per document: discipline, overall scores to 3 decimals, truncated word counts.

    Absent columns are left out.
    """
    cols = [q(c) for c in ("filename", "discipline") if c in docs.columns]
    cols += [round_to(q(overall_column(t)), 3).alias(overall_column(t)) for t in tools if overall_column(t) in docs.columns]
    cols += [truncate(q(word_count_column(t))).alias(word_count_column(t)) for t in word_tools if word_count_column(t) in docs.columns]
    return docs.select(*cols)


def overall_score(pages: DataFrame, tools=TOOLS, criteria=CRITERIA) -> DataFrame:
    """Fill each tool's overall score as the mean of its criteria where none is given.

    NaN is null. A supplied non-null overall is kept; otherwise the sum of the
    criteria divided by their number, null unless all are present.
    """
    pages = nan_to_null(pages)
    filled = {}
    for t in tools:
        parts = [criterion_column(c, t) for c in criteria]
        if not all(p in pages.columns for p in parts):
            continue
        total = q(parts[0])
        for p in parts[1:]:
            total = total + q(p)
        mean = total / F.lit(float(len(parts)))
        name = overall_column(t)
        filled[name] = F.coalesce(q(name), mean) if name in pages.columns else mean
    return pages.withColumns(filled) if filled else pages
