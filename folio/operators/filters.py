"""Filters on page and document tables.

Each filter is a narrow ``where`` that Catalyst can push into the Parquet scan
when it touches only scan columns. A filter whose column is absent, or whose
parameter switches it off, returns its input unchanged, so that no predicate
is added to the plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import (
    clean,
    default_document_score,
    null_if_nan,
    overall_columns,
    page_column,
    q,
    score_columns,
    word_count_columns,
)

ALL = "All"


def filter_discipline(df: DataFrame, discipline: str | None = None) -> DataFrame:
    """Rows whose discipline equals ``discipline`` exactly (case and spaces matter).

    ``None`` or ``'All'`` switches the filter off; null disciplines never match.
    """
    if discipline is None or discipline == ALL or "discipline" not in df.columns:
        return df
    return df.where(F.col("discipline") == F.lit(discipline))


def _closed_range(column, lo, hi):
    cond = column.isNotNull()
    if lo is not None:
        cond = cond & (column >= F.lit(lo))
    if hi is not None:
        cond = cond & (column <= F.lit(hi))
    return cond


def filter_score_range(docs: DataFrame, score: str | None = None, lo=None, hi=None) -> DataFrame:
    """Documents whose score lies in ``[lo, hi]``; null scores never pass.

    Unset bounds are open, so at its defaults the filter keeps exactly the
    documents with a non-null score.
    """
    score = score or default_document_score(docs)
    if score is None:
        return docs
    return docs.where(_closed_range(null_if_nan(q(score)), lo, hi))


def filter_page_range(pages: DataFrame, lo=None, hi=None) -> DataFrame:
    """Rows whose page number lies in ``[lo, hi]``; null page numbers are dropped."""
    page = page_column(pages)
    if page is None:
        return pages
    return pages.where(_closed_range(q(page), lo, hi))


def _any_at_least(df: DataFrame, columns, threshold):
    return reduce(lambda a, b: a | b, [F.coalesce(clean(df, c) >= F.lit(threshold), F.lit(False)) for c in columns])


def filter_any_overall(pages: DataFrame, min_score: float = 0.0, columns=None) -> DataFrame:
    """Pages where at least one overall score is ``>= min_score``.

    Applied even at 0, so pages without any overall score are dropped; null
    and NaN never pass.
    """
    columns = list(columns) if columns is not None else overall_columns(pages)
    if not columns:
        return pages
    # The plain comparison lets NaN through but is one that Parquet can evaluate.
    pushed = reduce(lambda a, b: a | b, [q(c) >= F.lit(float(min_score)) for c in columns])
    return pages.where(pushed).where(_any_at_least(pages, columns, min_score))


def filter_any_words(df: DataFrame, min_words: float = 0, columns=None) -> DataFrame:
    """Rows where any word count is ``>= min_words``; switched off at 0.

    On documents the word counts are mean words per page.
    """
    columns = list(columns) if columns is not None else word_count_columns(df)
    if not min_words or not columns:
        return df
    return df.where(_any_at_least(df, columns, min_words))


def search_filename(df: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose filename contains a match of ``pattern``, ignoring case.

    The pattern is an unanchored Java regular expression, case-insensitive for
    all Unicode letters. An empty pattern switches the filter off; a null
    filename never matches.
    """
    if not pattern or "filename" not in df.columns:
        return df
    return df.where(F.col("filename").rlike("(?iu)" + pattern))


def drill_down_columns(df: DataFrame) -> list[str]:
    """First page-number column, every column with ``score`` in its name (of any type, so ``scored_at`` too), first word count."""
    names = df.columns
    words = [n.lower().replace("_", " ") for n in names]
    page = next((n for n, w in zip(names, words) if "page" in w and "num" in w), None)
    scores = [n for n, w in zip(names, words) if "score" in w]
    count = next((n for n, w in zip(names, words) if "word" in w and "count" in w), None)
    return [c for c in [page, *scores, count] if c is not None]


def document_pages(pages: DataFrame, filename: str) -> DataFrame:
    """The page rows of one file, whatever their discipline, with the drill-down columns."""
    cols = drill_down_columns(pages)
    return pages.where(F.col("filename") == F.lit(filename)).select(*[q(c) for c in cols])


def select_metrics(df: DataFrame, role: str = "score", keys=("filename", "discipline", "page_num")) -> DataFrame:
    """Keys plus the columns of one role: ``score``, ``overall`` or ``word_count``.

    NaN becomes null in the projected metrics.
    """
    chooser = {"score": score_columns, "overall": overall_columns, "word_count": word_count_columns}[role]
    metrics = chooser(df)
    present = [k for k in keys if k in df.columns]
    return df.select(*[q(k) for k in present], *[clean(df, c).alias(c) for c in metrics])
