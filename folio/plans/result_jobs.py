"""Jobs over the document and page result tables.

Each job takes a session and a folder holding ``page_scores.parquet`` and
``doc_metadata.parquet`` and returns a lazy DataFrame. Beside each job, a
``*_SQL`` constant states in DuckDB SQL what the job returns, for tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from folio.functions.columns import (
    CRITERIA,
    TOOLS,
    criterion_column,
    nan_to_null,
    overall_column,
    perplexity_column,
    word_count_column,
)
from folio.operators import aggregates as agg
from folio.operators import filters as flt
from folio.operators import paging, projections, reshape
from folio.operators.joins import enrich_pages as _enrich_pages
from folio.operators.joins import pages_of_documents as _pages_of_documents
from folio.operators.keys import metadata_key as _metadata_key
from folio.operators.keys import page_key as _page_key
from folio.plans import browsing, export, results
from folio.plans.expected_sql import (
    DOCUMENT_RESULTS_SQL,
    DOCUMENT_TABLE_SQL,
    KEYED_METADATA_SQL,
    PAGE_COLUMNS,
    PAGE_RESULTS_SQL,
    PAGES_SQL,
    TOOL_VALUES_SQL,
    enriched_sql,
    keyed_pages_sql,
    per_tool_sql,
    round_sql,
)
from folio.plans.tables import Tables
from folio.session import shared_dir

OVERALL = [overall_column(t) for t in TOOLS]
SCORE_COLUMNS = [c for t in TOOLS for c in [criterion_column(k, t) for k in CRITERIA] + [overall_column(t)]]
DOC_COLUMNS_SQL = ["filename", "discipline", "title", "abstract", "authors", "id_openalex", *OVERALL]


def _docs(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return results.document_results(t.page_scores(), t.metadata())


def _doc_scores(spark: SparkSession, tables: str) -> DataFrame:
    return results.document_scores(Tables(spark, tables).page_scores())


def _document_table(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return results.document_table(t.page_scores(), t.metadata())


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return results.page_results(t.page_scores(), t.metadata())


def _score_pages(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return results.result_pages(t.page_scores(), t.metadata())


# -- result tables -----------------------------------------------------------

def document_results(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with a pymupdf overall score: keyed, enriched, rolled up."""
    return _docs(spark, tables)


def page_results(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched pages with a page number and some overall score >= 0."""
    return _pages(spark, tables)


ENRICH_PAGES_SQL = enriched_sql(nan_as_null=False)


def enrich_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page row left-joined to its metadata rows, values as stored."""
    t = Tables(spark, tables)
    return _enrich_pages(t.page_scores(), t.metadata())


ROLLUP_DOCUMENTS_SQL = DOCUMENT_TABLE_SQL


def rollup_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (filename, discipline) with means and first non-null values; no filter."""
    return _document_table(spark, tables)


METADATA_KEY_SQL = KEYED_METADATA_SQL


def metadata_key(spark: SparkSession, tables: str) -> DataFrame:
    """Every metadata row with its extracted-file key."""
    return _metadata_key(Tables(spark, tables).metadata())


PAGE_KEY_SQL = keyed_pages_sql(nan_as_null=False)


def page_key(spark: SparkSession, tables: str) -> DataFrame:
    """Every page-score row with its extracted-file key."""
    return _page_key(Tables(spark, tables).page_scores())


SCAN_METADATA_SQL = "SELECT * FROM doc_metadata"


def scan_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """The metadata table with every column and its declared type, as catalogued."""
    return Tables(spark, tables).metadata()


# -- filters -----------------------------------------------------------------

FILTER_DISCIPLINE_SQL = f"SELECT * FROM ({PAGES_SQL}) p WHERE discipline = 'History'"


def filter_discipline(spark: SparkSession, tables: str, discipline: str = "History") -> DataFrame:
    """Page-score rows of one discipline, compared exactly (History by default)."""
    return flt.filter_discipline(Tables(spark, tables).page_scores(), discipline)


FILTER_PAGE_RANGE_SQL = f"SELECT * FROM ({PAGES_SQL}) p WHERE page_num BETWEEN 2 AND 10"


def filter_page_range(spark: SparkSession, tables: str, lo: int = 2, hi: int = 10) -> DataFrame:
    """Page-score rows whose page number lies in a closed range (2 to 10 by default)."""
    return flt.filter_page_range(Tables(spark, tables).page_scores(), lo, hi)


FILTER_ANY_OVERALL_SQL = f"SELECT * FROM ({PAGES_SQL}) p WHERE " + " OR ".join(
    f"({c} >= 0.8 AND NOT isnan({c}))" for c in OVERALL
)


def filter_any_overall(spark: SparkSession, tables: str, threshold: float = 0.8) -> DataFrame:
    """Page-score rows where some tool's overall score reaches a threshold (0.8 by default)."""
    return flt.filter_any_overall(Tables(spark, tables).page_scores(), threshold)


FILTER_SCORE_RANGE_SQL = f"SELECT * FROM ({DOCUMENT_TABLE_SQL}) d WHERE overall_score_marker BETWEEN 0.7 AND 1.0"


def filter_score_range(spark: SparkSession, tables: str, score: str = "overall_score_marker", lo: float = 0.7, hi: float = 1.0) -> DataFrame:
    """Documents whose mean score lies in a closed range (marker overall in [0.7, 1] by default)."""
    return flt.filter_score_range(_document_table(spark, tables), score, lo, hi)


FILTER_ANY_WORDS_SQL = f"SELECT * FROM ({DOCUMENT_TABLE_SQL}) d WHERE " + " OR ".join(
    f"{word_count_column(t)} >= 300" for t in TOOLS
)


def filter_any_words(spark: SparkSession, tables: str, min_words: float = 300) -> DataFrame:
    """Documents where some tool's mean words per page reaches a minimum (300 by default)."""
    return flt.filter_any_words(_document_table(spark, tables), min_words)


SEARCH_FILENAME_SQL = f"SELECT * FROM ({DOCUMENT_RESULTS_SQL}) d WHERE regexp_matches(filename, 'ARCADIA_EXAMPLE_ORG_19', 'i')"


def search_filename(spark: SparkSession, tables: str, pattern: str = "ARCADIA_EXAMPLE_ORG_19") -> DataFrame:
    """Result documents whose file key matches a case-insensitive regular expression."""
    return flt.search_filename(_docs(spark, tables), pattern)


LARGEST_DOCUMENT = "extracted_oai_proceedings_example_org_vol_0000001"

DOCUMENT_PAGES_SQL = (
    f"SELECT page_num, {', '.join(SCORE_COLUMNS)}, scored_at, word_count_pymupdf FROM ({enriched_sql()}) e "
    f"WHERE filename = '{LARGEST_DOCUMENT}'"
)


def document_pages(spark: SparkSession, tables: str, filename: str = LARGEST_DOCUMENT) -> DataFrame:
    """The enriched page rows of one file (the largest document by default)."""
    t = Tables(spark, tables)
    enriched = _enrich_pages(nan_to_null(_page_key(t.page_scores())), t.metadata())
    return flt.document_pages(enriched, filename)


SELECT_ROW_SQL = f"SELECT * FROM ({DOCUMENT_RESULTS_SQL}) d ORDER BY filename, discipline LIMIT 1 OFFSET 54"


def select_row(spark: SparkSession, tables: str, page: int = 3, rows_per_page: int = 25, index: int = 4) -> DataFrame:
    """One result document picked by page of results and position on that page."""
    return paging.select_row(_docs(spark, tables), page, rows_per_page, index)


PAGES_OF_DOCUMENTS_SQL = (
    f"SELECT * FROM ({enriched_sql(nan_as_null=False)}) e WHERE filename IN "
    f"(SELECT filename FROM ({FILTER_SCORE_RANGE_SQL}) d)"
)


def pages_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched pages of the files kept by the marker score-range filter."""
    t = Tables(spark, tables)
    docs = filter_score_range(spark, tables)
    return _pages_of_documents(_enrich_pages(t.page_scores(), t.metadata()), docs)


# -- summaries ---------------------------------------------------------------

LIST_DISCIPLINES_SQL = "SELECT DISTINCT discipline FROM page_scores WHERE discipline IS NOT NULL ORDER BY discipline"


def list_disciplines(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct disciplines of the page scores in binary order: the discipline filter's choices."""
    return agg.list_disciplines(Tables(spark, tables).page_scores())


SCORE_BOUNDS_SQL = f"SELECT min(overall_score_pymupdf) AS lo, max(overall_score_pymupdf) AS hi FROM ({DOCUMENT_TABLE_SQL}) d"


def score_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Smallest and largest document pymupdf overall score: the initial score-range filter."""
    return agg.score_bounds(_doc_scores(spark, tables), "overall_score_pymupdf")


PAGE_BOUNDS_SQL = "SELECT coalesce(min(page_num), 1)::INTEGER AS lo, coalesce(max(page_num), 1)::INTEGER AS hi FROM page_scores"


def page_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Smallest and largest page number: the initial page-range filter."""
    return agg.page_bounds(Tables(spark, tables).page_scores())


DOCUMENT_SUMMARY_SQL = (
    "SELECT count(*)::BIGINT AS documents, avg(overall_score_pymupdf) AS average_score, "
    f"count(DISTINCT discipline)::BIGINT AS disciplines FROM ({DOCUMENT_RESULTS_SQL}) d"
)


def document_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Headline numbers of the document results: count, mean pymupdf score, disciplines."""
    return agg.document_summary(_doc_scores(spark, tables), "overall_score_pymupdf")


PAGE_SUMMARY_SQL = (
    "SELECT count(*)::BIGINT AS pages, avg(overall_score_pymupdf) AS average_score, "
    f"count(DISTINCT filename)::BIGINT AS files FROM ({PAGE_RESULTS_SQL}) p"
)


def page_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Headline numbers of the page results: count, page-weighted mean pymupdf score, files."""
    return agg.page_summary(_score_pages(spark, tables), "overall_score_pymupdf")


SCORE_HISTOGRAM_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS score_column, b AS bin, b / 20.0::DOUBLE AS bin_lo, (b + 1) / 20.0::DOUBLE AS bin_hi, count(*)::BIGINT AS count
    FROM (SELECT least(floor({c} * 20), 19)::INTEGER AS b FROM ({PAGE_RESULTS_SQL}) p
          WHERE {c} IS NOT NULL AND {c} BETWEEN 0 AND 1) x GROUP BY b"""
    for c in OVERALL
)


def score_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Page counts per 0.05-wide bin of each tool's overall score."""
    return agg.score_histogram(_score_pages(spark, tables), OVERALL, 20)


SCORE_BY_DISCIPLINE_SQL = (
    "SELECT discipline, avg(overall_score_pymupdf) AS average_score, count(overall_score_pymupdf)::BIGINT AS count "
    f"FROM ({PAGE_RESULTS_SQL}) p WHERE discipline IS NOT NULL GROUP BY discipline"
)


def score_by_discipline(spark: SparkSession, tables: str) -> DataFrame:
    """Mean pymupdf overall score and scored pages per discipline over the page results."""
    return agg.score_by_discipline(_score_pages(spark, tables), "overall_score_pymupdf")


SCORE_BY_PAGE_NUMBER_SQL = (
    "SELECT page_num AS page_number, avg(overall_score_pymupdf) AS average_score, "
    f"count(overall_score_pymupdf)::BIGINT AS count FROM ({PAGE_RESULTS_SQL}) p "
    "GROUP BY page_num HAVING count(overall_score_pymupdf) >= 5"
)


def score_by_page_number(spark: SparkSession, tables: str, min_count: int = 5) -> DataFrame:
    """Mean pymupdf overall score per page number with at least five scored pages."""
    return agg.score_by_page_number(_score_pages(spark, tables), "overall_score_pymupdf", min_count)


# -- projections and paging --------------------------------------------------

SELECT_METRICS_SQL = f"SELECT filename, discipline, page_num, {', '.join(SCORE_COLUMNS)} FROM ({keyed_pages_sql()}) p"


def select_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Page keys plus every score column, the columns a score filter may use."""
    return flt.select_metrics(_page_key(Tables(spark, tables).page_scores()), "score")


DOCUMENT_COLUMNS_SQL = f"SELECT {', '.join(DOC_COLUMNS_SQL)} FROM ({DOCUMENT_RESULTS_SQL}) d"


def document_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The document results in their default column choice."""
    return projections.document_columns(_docs(spark, tables))


PAGE_COLUMNS_SQL = f"SELECT filename, page_num, discipline, title, abstract, {', '.join(OVERALL)} FROM ({PAGE_RESULTS_SQL}) p"


def page_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The page results in their default column choice."""
    return projections.page_columns(_pages(spark, tables))


BROWSING_ORDER = ["filename", "discipline", "page_num", "title", "abstract", *OVERALL]

BROWSE_PAGE_RESULTS_SQL = f"""
SELECT position, 1 + position // 25 AS result_page, * EXCLUDE (position)
FROM (SELECT *, row_number() OVER (ORDER BY {', '.join(f'{c} ASC NULLS LAST' for c in BROWSING_ORDER)}) - 1 AS position
      FROM ({PAGE_COLUMNS_SQL}) p)
"""


def browse_page_results(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Store the page results in browsing order and return them with their positions.

    :func:`folio.plans.browsing.read_result_page` serves a single result page from
    ``out_dir``, by default a new folder under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or os.path.join(shared_dir(spark), "browsing", uuid.uuid4().hex)
    browsing.write_in_order(page_columns(spark, tables), BROWSING_ORDER, out_dir)
    return browsing.read_in_order(spark, out_dir)


def _overall_fill_sql(t: str) -> str:
    parts = " + ".join(criterion_column(c, t) for c in CRITERIA)
    return f"coalesce({overall_column(t)}, ({parts}) / 5.0::DOUBLE) AS {overall_column(t)}"


OVERALL_SCORE_SQL = "SELECT " + ", ".join(
    _overall_fill_sql(c.rsplit("_", 1)[1]) if c in OVERALL else c for c in PAGE_COLUMNS
) + f" FROM ({keyed_pages_sql()}) p"


def overall_score(spark: SparkSession, tables: str) -> DataFrame:
    """Page scores with each missing overall score filled as the mean of its five criteria."""
    return projections.overall_score(Tables(spark, tables).page_scores())


PAGINATE_SQL = (
    f"SELECT (row_number() OVER (ORDER BY filename, discipline) - 1)::BIGINT AS position, {', '.join(DOC_COLUMNS_SQL)} "
    f"FROM ({DOCUMENT_RESULTS_SQL}) d ORDER BY filename, discipline LIMIT 25 OFFSET 25"
)


def paginate(spark: SparkSession, tables: str, page: int = 2, rows_per_page: int = 25) -> DataFrame:
    """Page 2 of the document results in their default column choice."""
    return paging.paginate(projections.document_columns(_docs(spark, tables)), page, rows_per_page)


PAGINATION_INFO_SQL = (
    "SELECT count(*)::BIGINT AS total_rows, ceil(count(*) / 25)::BIGINT AS total_pages, 26::BIGINT AS first_row, "
    f"least(50, count(*))::BIGINT AS last_row FROM ({DOCUMENT_RESULTS_SQL}) d"
)


def pagination_info(spark: SparkSession, tables: str, page: int = 2, rows_per_page: int = 25) -> DataFrame:
    """Row and page counts for paging through the document results."""
    return paging.pagination_info(_doc_scores(spark, tables), page, rows_per_page)


# -- per-document cards and per-tool reshapes --------------------------------

SCORE_CARD_SQL = (
    "SELECT filename, discipline, "
    + ", ".join(f"{round_sql(c, 3)} AS {c}" for c in OVERALL)
    + ", trunc(word_count_pymupdf)::BIGINT AS word_count_pymupdf, trunc(word_count_marker)::BIGINT AS word_count_marker "
    + f"FROM ({DOCUMENT_RESULTS_SQL}) d"
)


def score_card(spark: SparkSession, tables: str) -> DataFrame:
    """Per result document: the three overall scores to 3 decimals and truncated word counts."""
    return projections.score_card(_doc_scores(spark, tables))


TOOL_COMPARISON_SQL = (
    "SELECT filename, discipline, tl.tool AS tool, "
    f"{round_sql(per_tool_sql(overall_column), 3)} AS overall_score, "
    f"trunc({per_tool_sql(word_count_column)})::BIGINT AS word_count, "
    f"{round_sql(per_tool_sql(perplexity_column), 2)} AS perplexity "
    f"FROM ({DOCUMENT_RESULTS_SQL}) d, {TOOL_VALUES_SQL}"
)


def tool_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Three rows per result document comparing each tool's overall score, word count and perplexity."""
    return reshape.tool_comparison(_doc_scores(spark, tables))


CRITERIA_BREAKDOWN_SQL = (
    "SELECT filename, discipline, tl.tool AS tool, "
    + ", ".join(f"{round_sql(per_tool_sql(lambda t, c=c: criterion_column(c, t)), 3)} AS {c}" for c in CRITERIA)
    + f" FROM ({DOCUMENT_RESULTS_SQL}) d, {TOOL_VALUES_SQL}"
)


def criteria_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Three rows per result document with each tool's five criterion scores."""
    return reshape.criteria_breakdown(_doc_scores(spark, tables))


PAGE_SCORE_SERIES_SQL = " UNION ALL ".join(
    f"SELECT filename, discipline, page_num AS page_number, '{c}' AS score_column, {c} AS score FROM ({PAGE_RESULTS_SQL}) p"
    for c in SCORE_COLUMNS
)


def page_score_series(spark: SparkSession, tables: str) -> DataFrame:
    """Every score of every result page as a long table, for score-by-page series."""
    return reshape.page_score_series(_score_pages(spark, tables))



# -- CSV exports --------------------------------------------------------------


def _read_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)


def export_documents_csv(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write every document result with display headers as CSV and read the export back.

    Without ``out_dir`` the export goes to a new folder under the session's
    ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or os.path.join(shared_dir(spark), "exports", uuid.uuid4().hex)
    return _read_export(spark, export.export_documents_csv(_docs(spark, tables), out_dir))


EXPORT_SELECTION_SQL = f"""
SELECT * FROM ({DOCUMENT_RESULTS_SQL}) d
WHERE discipline = 'History' AND overall_score_pymupdf BETWEEN 0.5 AND 1.0
  AND greatest({', '.join(f'word_count_{t}' for t in TOOLS)}) >= 200 AND regexp_matches(filename, '^EXTRACTED_OAI', 'i')
"""


def export_selection(
    spark: SparkSession,
    tables: str,
    discipline: str = "History",
    score: str = "overall_score_pymupdf",
    lo: float = 0.5,
    hi: float = 1.0,
    min_words: float = 200,
    name: str = "^EXTRACTED_OAI",
    out_dir: str | None = None,
) -> DataFrame:
    """Filter the documents, write them, their pages and their summary, and return the documents.

    ``out_dir`` (by default a new folder under the session's ``spark.checkpoint.dir``)
    gets the selected documents as the Parquet table ``documents``, documents and
    pages as CSV with display headers, and ``summary`` as JSON. All of them rest on
    the one written table.
    """
    out_dir = out_dir or os.path.join(shared_dir(spark), "selections", uuid.uuid4().hex)
    t = Tables(spark, tables)
    docs = results.document_results(t.page_scores(), t.metadata(), discipline, min_words=min_words, pattern=name)
    results.write_table(flt.filter_score_range(docs, score, lo, hi), f"{out_dir}/documents", mode="errorifexists")
    selected = spark.read.parquet(f"{out_dir}/documents")
    pages = flt.filter_discipline(nan_to_null(t.page_scores()), discipline)
    # Pages are narrowed to the selection before metadata joins them.
    chosen = _pages_of_documents(_page_key(pages), selected)
    export.export_documents_csv(selected, out_dir)
    export.export_pages_csv(_enrich_pages(chosen, flt.filter_discipline(t.metadata(), discipline)), out_dir)
    agg.document_summary(selected, score).write.json(f"{out_dir}/summary")
    return selected


def export_pages_csv(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write every page result with display headers as CSV and read the export back."""
    out_dir = out_dir or os.path.join(shared_dir(spark), "exports", uuid.uuid4().hex)
    return _read_export(spark, export.export_pages_csv(_pages(spark, tables), out_dir))
