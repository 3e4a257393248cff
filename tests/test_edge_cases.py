"""Hand-built tables with nulls, repeated and colliding keys, and their worked-out results.

Marker's overall score comes first in these pages on purpose, so the
default page score (the first overall column, marker) differs from the
default document score (the pymupdf overall column).
"""

import pytest
from pyspark.sql import functions as F

from folio.operators import aggregates as agg
from folio.operators import filters as flt
from folio.operators import paging, reshape
from folio.operators.joins import enrich_pages, pages_of_documents
from folio.plans import results

PAGES_SCHEMA = (
    "pdf_id string, discipline string, page_num int, overall_score_marker double, overall_score_pymupdf double, "
    "word_count_marker bigint, word_count_pymupdf bigint, note string"
)
PAGES = [
    ("oai:x.org/1", "hist", 1, 1.0, 0.5, 120, 100, None),
    ("oai:x.org/1", "hist", 2, 0.5, 1.0, 280, 301, "second"),
    ("oai:x.org/1", "hist", 3, None, None, None, None, "later"),
    ("oai:x.org/1", "law", 1, 0.25, 0.25, 40, 50, None),
    ("b.2", "hist", 1, 0.75, None, 500, None, None),
    ("c/3", "law", 1, 0.0, 0.5, 10, 10, None),
    ("c/3", "law", None, 0.5, 0.5, 20, 20, "unnumbered"),
    ("d-4", None, 1, 1.0, 1.0, 70, 70, None),
]
META_SCHEMA = "id_gotriple string, discipline string, title string"
META = [
    ("oai:x.org/1", "hist", "Alpha"),
    ("c/3", "law", "Gamma"),
    ("c.3", "law", "Gamma twin"),
    ("d-4", None, "Delta"),
    ("z", "hist", "Unused"),
]
X1 = "extracted_oai_x_org_1"


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, PAGES_SCHEMA)


@pytest.fixture()
def meta(spark):
    return spark.createDataFrame(META, META_SCHEMA)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_enrich_keeps_every_page_and_repeats_for_colliding_metadata(pages, meta):
    rows = enrich_pages(pages, meta).collect()
    assert len(rows) == 10
    assert sum(1 for r in rows if r["filename"] == "extracted_c_3") == 4
    assert [r["title"] for r in rows if r["filename"] == "extracted_d-4"] == ["Delta"]
    assert sum(1 for r in rows if r["title"] is None) == 2
    assert enrich_pages(pages, meta).columns[: len(PAGES_SCHEMA.split(","))] == [c.split()[0] for c in PAGES_SCHEMA.split(", ")]


def test_rollup_means_and_first_values(pages, meta):
    docs = by_key(results.document_table(pages, meta).collect(), "filename", "discipline")
    assert len(docs) == 4
    x1 = docs[(X1, "hist")]
    assert x1["overall_score_marker"] == 0.75 and x1["overall_score_pymupdf"] == 0.75
    assert x1["word_count_pymupdf"] == 200.5
    assert x1["note"] == "second"
    c3 = docs[("extracted_c_3", "law")]
    assert c3["title"] == "Gamma" and c3["note"] == "unnumbered"


def test_rollup_rewrite_equals_join_then_rollup(pages, meta):
    direct = agg.rollup_documents(enrich_pages(pages, meta))
    rewritten = results.document_table(pages, meta)
    assert direct.columns == rewritten.columns
    assert sorted(map(tuple, direct.collect()), key=repr) == sorted(map(tuple, rewritten.collect()), key=repr)


def test_document_defaults_summary_and_bounds(pages, meta):
    table = results.document_table(pages, meta)
    bounds = agg.score_bounds(table).first()
    assert (bounds["lo"], bounds["hi"]) == (0.25, 0.75)
    summary = agg.document_summary(results.document_results(pages, meta)).first()
    assert summary["documents"] == 3
    assert summary["average_score"] == pytest.approx(0.5)
    assert summary["disciplines"] == 2


def test_score_range_then_pages_of_documents_uses_filename_alone(pages, meta):
    docs = results.document_results(pages, meta, lo=0.7, hi=1.0)
    assert [r["filename"] for r in docs.collect()] == [X1]
    kept = pages_of_documents(enrich_pages(pages, meta), docs).collect()
    assert len(kept) == 4
    assert {r["discipline"] for r in kept} == {"hist", "law"}


def test_word_filter_uses_mean_words_per_page(pages, meta):
    kept = flt.filter_any_words(results.document_table(pages, meta), 300).collect()
    assert [r["filename"] for r in kept] == ["extracted_b_2"]


def test_page_results_defaults_and_summaries(pages, meta):
    page_rows = results.page_results(pages, meta)
    summary = agg.page_summary(page_rows).first()
    assert (summary["pages"], summary["files"]) == (7, 4)
    assert summary["average_score"] == pytest.approx(0.5)
    hist = {(r["bin"], r["count"]) for r in agg.score_histogram(page_rows, ["overall_score_marker"]).collect()}
    assert hist == {(0, 2), (5, 1), (10, 1), (15, 1), (19, 2)}
    by_discipline = by_key(agg.score_by_discipline(page_rows).collect(), "discipline")
    assert by_discipline[("hist",)]["average_score"] == pytest.approx(0.75)
    assert by_discipline[("hist",)]["count"] == 3
    assert by_discipline[("law",)]["average_score"] == pytest.approx(1 / 12)
    by_page = agg.score_by_page_number(page_rows).collect()
    assert [(r["page_number"], r["count"]) for r in by_page] == [(1, 6)]
    assert by_page[0]["average_score"] == pytest.approx(0.5)


def test_tool_comparison_keeps_absent_tools_as_null_rows(pages, meta):
    docs = results.document_table(pages, meta).where(F.col("filename") == X1).where(F.col("discipline") == "hist")
    rows = by_key(reshape.tool_comparison(docs).collect(), "tool")
    assert (rows[("pymupdf",)]["overall_score"], rows[("pymupdf",)]["word_count"]) == (0.75, 200)
    assert (rows[("marker",)]["overall_score"], rows[("marker",)]["word_count"]) == (0.75, 200)
    assert rows[("mineru",)]["overall_score"] is None and rows[("mineru",)]["word_count"] is None
    assert all(r["perplexity"] is None for r in rows.values())


def test_page_bounds_default_to_one_without_page_numbers(spark):
    empty = spark.createDataFrame([("a", "x", None)], "pdf_id string, discipline string, page_num int")
    row = agg.page_bounds(empty).first()
    assert (row["lo"], row["hi"]) == (1, 1)


def test_nan_is_null_for_filters_and_means(spark):
    rows = [("a", "x", 1, float("nan")), ("a", "x", 2, 0.9), ("b", "x", 1, float("nan"))]
    df = spark.createDataFrame(rows, "pdf_id string, discipline string, page_num int, overall_score_pymupdf double")
    assert flt.filter_any_overall(df, 0.5).count() == 1
    docs = results.document_table(df, spark.createDataFrame([], "id_gotriple string, discipline string"))
    means = {r["filename"]: r["overall_score_pymupdf"] for r in docs.collect()}
    assert means == {"extracted_a": 0.9, "extracted_b": None}


def test_missing_key_columns_raise(spark):
    df = spark.createDataFrame([("x", 1)], "discipline string, page_num int")
    meta = spark.createDataFrame([("a", "x")], "id_gotriple string, discipline string")
    with pytest.raises(ValueError):
        results.document_results(df, meta)


def test_search_is_unicode_case_insensitive_and_regex(spark):
    df = spark.createDataFrame([("extracted_ÉTUDE_1",), ("extracted_other",), (None,)], "filename string")
    assert [r[0] for r in flt.search_filename(df, "étude").collect()] == ["extracted_ÉTUDE_1"]
    assert flt.search_filename(df, "ext.acted").count() == 2
    assert flt.search_filename(df, "").count() == 3


def test_discipline_filter_is_exact(spark):
    df = spark.createDataFrame([("History",), ("history",), (None,), ("History ",)], "discipline string")
    assert flt.filter_discipline(df, "History").count() == 1
    assert flt.filter_discipline(df, "All").count() == 4


def test_pages_concatenate_to_the_whole_table(spark):
    df = spark.range(0, 103).select(F.format_string("f%03d", "id").alias("filename"), F.lit("d").alias("discipline"))
    df = df.repartition(7)
    got = []
    for page in range(1, 6):
        got += [r["filename"] for r in paging.paginate(df, page, 25).collect()]
    assert got == sorted(r["filename"] for r in df.collect())
    assert paging.paginate(df, 6, 25).count() == 0
    positions = [r["position"] for r in paging.paginate(df, 2, 25).collect()]
    assert positions == list(range(25, 50))
    info = paging.pagination_info(df, 5, 25).first()
    assert (info["total_rows"], info["total_pages"], info["first_row"], info["last_row"]) == (103, 5, 101, 103)
    empty = paging.pagination_info(df.limit(0), 1, 25).first()
    assert (empty["total_rows"], empty["total_pages"]) == (0, 0)


def test_page_tables_are_paged_by_filename_discipline_and_page(pages, meta):
    page_rows = results.page_results(pages, meta)
    first = paging.paginate(page_rows, 1, 3).collect()
    assert [(r["filename"], r["discipline"], r["page_num"]) for r in first] == [
        ("extracted_b_2", "hist", 1),
        ("extracted_c_3", "law", 1),
        ("extracted_c_3", "law", 1),
    ]


def test_pdf_lookup_uses_unknown_without_a_discipline_column(spark):
    from folio.operators.joins import attach_pdf

    rows = spark.createDataFrame([("extracted_a",), ("extracted_b",)], "filename string")
    pdfs = spark.createDataFrame(
        [("Unknown", "extracted_a", "/corpus/pdfs/Unknown/extracted_a.pdf", 10), ("Unknown", "extracted_b", "/corpus/pdfs/Unknown/extracted_b.pdf", 0)],
        "discipline string, filename string, path string, length bigint",
    )
    got = {r["filename"]: (r["has_pdf"], r["pdf_path"]) for r in attach_pdf(rows, pdfs).collect()}
    assert got == {"extracted_a": (True, "/corpus/pdfs/Unknown/extracted_a.pdf"), "extracted_b": (False, None)}


def test_word_filter_is_off_at_zero_and_keeps_missing_counts(pages, meta):
    docs = results.document_table(pages, meta)
    assert flt.filter_any_words(docs, 0).count() == docs.count()
    kept = flt.filter_any_words(docs, 1).collect()
    assert all(any(r[c] is not None and r[c] >= 1 for c in ("word_count_marker", "word_count_pymupdf")) for r in kept)
