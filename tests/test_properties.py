"""Properties that must hold on any input: filters commute, counts add up, rewrites are exact."""

import os

import pytest
from pyspark.sql import functions as F

from folio.functions.columns import TOOLS, overall_column
from folio.operators import aggregates as agg
from folio.operators import filters as flt
from folio.operators.joins import enrich_pages
from folio.operators.keys import page_key
from folio.plans import results
from folio.plans.tables import Tables
from oracle import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def _rows(df):
    """Rows as sorted text, so that NaN compares equal to NaN."""
    return sorted(repr(tuple(r)) for r in df.collect())


def test_filters_with_fixed_bounds_commute(odd):
    pages = page_key(odd.page_scores())
    a = flt.filter_any_overall(flt.filter_page_range(flt.filter_discipline(pages, "History"), 2, 10), 0.5)
    b = flt.filter_discipline(flt.filter_page_range(flt.filter_any_overall(pages, 0.5), 2, 10), "History")
    assert _rows(a) == _rows(b)


def test_histogram_counts_sum_to_in_range_scores(odd):
    pages = results.page_results(odd.page_scores(), odd.metadata())
    columns = [overall_column(t) for t in TOOLS]
    hist = {r["score_column"]: r["total"] for r in agg.score_histogram(pages, columns).groupBy("score_column").agg(F.sum("count").alias("total")).collect()}
    for c in columns:
        in_range = pages.where(F.col(c).isNotNull() & ~F.isnan(c) & F.col(c).between(0, 1)).count()
        assert hist.get(c, 0) == in_range


def assert_same_rows(left, right):
    assert left.columns == right.columns
    a = sorted((tuple(r) for r in left.collect()), key=lambda r: repr(r[:2]))
    b = sorted((tuple(r) for r in right.collect()), key=lambda r: repr(r[:2]))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-12, abs=1e-12)
            else:
                assert u == v


def test_rollup_rewrite_is_exact_on_dirty_tables(odd):
    direct = agg.rollup_documents(enrich_pages(odd.page_scores(), odd.metadata()))
    assert_same_rows(direct, results.document_table(odd.page_scores(), odd.metadata()))


def test_null_id_gives_null_key_and_no_document(spark):
    df = spark.createDataFrame([(None, "x", 1, 0.5), ("a", "x", 1, 0.5)], "pdf_id string, discipline string, page_num int, overall_score_pymupdf double")
    keys = [r["filename"] for r in page_key(df).collect()]
    assert keys == [None, "extracted_a"]
    meta = spark.createDataFrame([], "id_gotriple string, discipline string")
    assert [r["filename"] for r in results.document_table(df, meta).collect()] == ["extracted_a"]


def test_discipline_filter_reaches_the_same_documents_as_filtering_after(spark):
    t = Tables(spark, data_dir("sf0.01"))
    pushed = results.document_results(t.page_scores(), t.metadata(), discipline="History")
    after = flt.filter_discipline(results.document_results(t.page_scores(), t.metadata()), "History")
    assert_same_rows(pushed, after)
