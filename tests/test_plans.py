"""Physical plans: filters reach the scans, scans read only needed columns, no row-at-a-time Python,
no cartesian products, and per-group top-k is cut down before the shuffle."""

import os

import pytest

from folio.operators.joins import enrich_pages, repeat_pages
from folio.operators.keys import metadata_key
from folio.plans import analysis_jobs as A
from folio.plans import corpus_jobs as C
from folio.plans import result_jobs as R
from folio.plans import results
from folio.plans.tables import Tables
from oracle import data_dir


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    R.document_results,
    R.page_results,
    R.rollup_documents,
    R.score_by_discipline,
    R.tool_comparison,
    R.paginate,
    A.validate_page_scores,
    A.latest_page_scores,
    A.tool_leaderboard,
    A.page_position_profile,
    A.worst_pages_per_tool,
    C.inspect_documents,
    C.extraction_coverage,
    C.markdown_stats,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_or_cartesian_products(spark, job):
    plan = planned(job(spark, data_dir("sf0.001")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_discipline_filter_reaches_both_scans(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = planned(results.document_results(t.page_scores(), t.metadata(), discipline="History"))
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert {("page_scores" in line, "doc_metadata" in line) for line in scans} == {(True, False), (False, True)}
    assert all("EqualTo(discipline,History)" in line for line in scans)


def test_summary_scan_reads_only_needed_columns(spark):
    plan = planned(R.score_by_discipline(spark, data_dir("sf0.001")))
    page_scan = next(line for line in plan.split("\n") if "FileScan" in line and "page_scores" in line)
    assert "perplexity" not in page_scan and "line_continuity" not in page_scan
    assert "overall_score_pymupdf" in page_scan


@pytest.mark.parametrize("job", [A.worst_pages_per_tool, A.review_sample], ids=["worst_pages_per_tool", "review_sample"])
def test_per_group_top_k_is_limited_before_the_shuffle(spark, job):
    plan = executed(job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rollup_aggregates_before_the_shuffle(spark):
    plan = planned(R.rollup_documents(spark, data_dir("sf0.001")))
    assert plan.count("partial_avg") >= 1
    assert "partial_min_by" in plan


def test_hot_document_partition_is_split_in_the_enrichment_join(spark):
    """One document holds about a tenth of the pages. With broadcasts off and
    skew thresholds scaled down to these small tables, adaptive execution
    splits that document's partition across tasks. Splits follow map-task
    boundaries, so the pages are first spread over several map tasks, as a
    large table's scan would be."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = Tables(spark, data_dir("sf0.1"))
        plan = executed(enrich_pages(t.page_scores().repartition(16), t.metadata()))
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_score_reports_read_the_pages_once(spark):
    for job in (R.score_bounds, R.document_summary, R.pagination_info, R.tool_comparison):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1


SCORE_REPORTS = [
    R.page_summary,
    R.score_histogram,
    R.score_by_discipline,
    R.score_by_page_number,
    A.tool_leaderboard,
    A.tool_discipline_matrix,
    A.pairwise_tool_wins,
    A.worst_pages_per_tool,
]


@pytest.mark.parametrize("job", SCORE_REPORTS, ids=[j.__name__ for j in SCORE_REPORTS])
def test_score_reports_never_shuffle_page_rows(spark, job):
    """Between the scan of the pages and the first reduction of their rows lies no exchange of them."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = planned(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))).split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for at, line in enumerate(plan):
        if "FileScan" in line and "page_scores" in line:
            above = [i for i, other in enumerate(plan[:at]) if " Exchange " in other or "- Exchange" in other]
            reduced = [i for i, other in enumerate(plan[:at]) if "partial_" in other or "WindowGroupLimit" in other or "HashAggregate" in other]
            assert not above or max(reduced) > max(above)


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_pages_repeat_as_often_as_metadata_matches(spark, max_bytes):
    pages = spark.createDataFrame(
        [("a", "Law", 1), ("a", "Law", 1), ("b", None, 2), ("c", "Art", 3), (None, "Art", 4)], "filename string, discipline string, page_num int"
    )
    ids = [("a", "Law"), ("a", "Law"), ("a", "Law"), ("b", None), ("b", None), ("c", "Art"), (None, "Art"), (None, "Art")]
    meta = spark.createDataFrame(ids, "id_gotriple string, discipline string")
    keyed = metadata_key(meta).where("filename is not null")
    names = {r["id_gotriple"]: r["filename"] for r in keyed.collect()}
    pages = pages.replace(names, subset=["filename"])
    expected = enrich_pages(pages, meta).select(pages.columns)
    found = repeat_pages(pages, meta, max_broadcast_bytes=max_bytes)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert found.count() == 3 * 2 + 2 + 1 + 1
    assert repeat_pages(pages, meta.distinct()).count() == 5
