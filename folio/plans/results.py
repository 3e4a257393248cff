"""The document and page result tables: the two tables every report starts from.

Both are one lazy plan. Filters that only touch page columns sit below the
join and reach the Parquet scan; filters on document means sit above the
rollup, where the means exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from folio.functions.columns import KEYS, nan_to_null
from folio.operators.aggregates import rollup_documents, rollup_pages_with_metadata
from folio.operators.filters import (
    filter_any_overall,
    filter_any_words,
    filter_discipline,
    filter_page_range,
    filter_score_range,
    search_filename,
)
from folio.operators.joins import enrich_pages, repeat_pages
from folio.operators.keys import page_key


def document_table(pages: DataFrame, meta: DataFrame) -> DataFrame:
    """Pages keyed, enriched with metadata and rolled up: one row per document, no filter."""
    return rollup_pages_with_metadata(nan_to_null(page_key(pages)), meta)


def document_results(
    pages: DataFrame,
    meta: DataFrame,
    discipline: str | None = None,
    score: str | None = None,
    lo: float | None = None,
    hi: float | None = None,
    min_words: float = 0,
    pattern: str | None = None,
) -> DataFrame:
    """The filtered document table.

    Defaults: documents with a non-null default score (the first pymupdf
    overall score); discipline, word-count and name filters off. The
    discipline filter is applied to the pages, below the join, so that it
    prunes both scans; the others act on document means.
    """
    docs = document_table(filter_discipline(pages, discipline), filter_discipline(meta, discipline))
    docs = filter_score_range(docs, score, lo, hi)
    docs = filter_any_words(docs, min_words)
    return search_filename(docs, pattern)


def document_scores(
    pages: DataFrame,
    score: str | None = None,
    lo: float | None = None,
    hi: float | None = None,
) -> DataFrame:
    """The keys and numeric page means of :func:`document_results`, for reports on scores.

    Metadata adds no document and takes none away, so this reads the pages
    once and no metadata.
    """
    keyed = nan_to_null(page_key(pages))
    numeric = [f.name for f in keyed.schema.fields if isinstance(f.dataType, NumericType)]
    return filter_score_range(rollup_documents(keyed.select(*KEYS, *numeric)), score, lo, hi)


def page_results(
    pages: DataFrame,
    meta: DataFrame,
    discipline: str | None = None,
    page_lo: int | None = None,
    page_hi: int | None = None,
    min_overall: float = 0.0,
    min_words: float = 0,
    pattern: str | None = None,
) -> DataFrame:
    """The filtered page table: keyed pages left-joined to metadata.

    Defaults: rows with a page number and at least one overall score >= 0;
    discipline, word-count and name filters off. Repeated rows stay repeated.
    NaN is null in the output.
    """
    return enrich_pages(filtered_pages(pages, discipline, page_lo, page_hi, min_overall, min_words, pattern), meta)


def result_pages(pages: DataFrame, meta: DataFrame) -> DataFrame:
    """The rows of :func:`page_results` with its page columns only, for reports on scores.

    Metadata adds no page and takes none away, but repeats a page that several of its
    rows match.
    """
    return repeat_pages(filtered_pages(pages), meta)


def filtered_pages(
    pages: DataFrame,
    discipline: str | None = None,
    page_lo: int | None = None,
    page_hi: int | None = None,
    min_overall: float = 0.0,
    min_words: float = 0,
    pattern: str | None = None,
) -> DataFrame:
    """The page rows :func:`page_results` keeps, keyed and NaN-cleaned, before the metadata join.

    Every filter touches page columns only, so it runs below the join and
    reaches the scan.
    """
    pages = nan_to_null(page_key(pages))
    pages = filter_discipline(pages, discipline)
    pages = filter_page_range(pages, page_lo, page_hi)
    pages = filter_any_overall(pages, min_overall)
    pages = filter_any_words(pages, min_words)
    return search_filename(pages, pattern)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write a result table as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
