"""Every job with an exact answer returns the same rows as its expected SQL run in DuckDB."""

import pytest

from folio.plans import analysis_jobs as A
from folio.plans import corpus_jobs as C
from folio.plans import result_jobs as R
from folio.plans import stream_jobs as S
from oracle import assert_same, data_dir

PAIRS = [
    (R.document_results, R.DOCUMENT_RESULTS_SQL),
    (R.page_results, R.PAGE_RESULTS_SQL),
    (R.enrich_pages, R.ENRICH_PAGES_SQL),
    (R.rollup_documents, R.ROLLUP_DOCUMENTS_SQL),
    (R.metadata_key, R.METADATA_KEY_SQL),
    (R.page_key, R.PAGE_KEY_SQL),
    (R.scan_metadata, R.SCAN_METADATA_SQL),
    (R.filter_discipline, R.FILTER_DISCIPLINE_SQL),
    (R.filter_page_range, R.FILTER_PAGE_RANGE_SQL),
    (R.filter_any_overall, R.FILTER_ANY_OVERALL_SQL),
    (R.filter_score_range, R.FILTER_SCORE_RANGE_SQL),
    (R.filter_any_words, R.FILTER_ANY_WORDS_SQL),
    (R.search_filename, R.SEARCH_FILENAME_SQL),
    (R.document_pages, R.DOCUMENT_PAGES_SQL),
    (R.select_row, R.SELECT_ROW_SQL),
    (R.pages_of_documents, R.PAGES_OF_DOCUMENTS_SQL),
    (R.list_disciplines, R.LIST_DISCIPLINES_SQL),
    (R.score_bounds, R.SCORE_BOUNDS_SQL),
    (R.page_bounds, R.PAGE_BOUNDS_SQL),
    (R.document_summary, R.DOCUMENT_SUMMARY_SQL),
    (R.page_summary, R.PAGE_SUMMARY_SQL),
    (R.score_histogram, R.SCORE_HISTOGRAM_SQL),
    (R.score_by_discipline, R.SCORE_BY_DISCIPLINE_SQL),
    (R.score_by_page_number, R.SCORE_BY_PAGE_NUMBER_SQL),
    (R.select_metrics, R.SELECT_METRICS_SQL),
    (R.document_columns, R.DOCUMENT_COLUMNS_SQL),
    (R.page_columns, R.PAGE_COLUMNS_SQL),
    (R.overall_score, R.OVERALL_SCORE_SQL),
    (R.paginate, R.PAGINATE_SQL),
    (R.pagination_info, R.PAGINATION_INFO_SQL),
    (R.score_card, R.SCORE_CARD_SQL),
    (R.tool_comparison, R.TOOL_COMPARISON_SQL),
    (R.criteria_breakdown, R.CRITERIA_BREAKDOWN_SQL),
    (R.page_score_series, R.PAGE_SCORE_SERIES_SQL),
    (A.validate_page_scores, A.VALIDATE_PAGE_SCORES_SQL),
    (A.duplicate_page_rows, A.DUPLICATE_PAGE_ROWS_SQL),
    (A.latest_page_scores, A.LATEST_PAGE_SCORES_SQL),
    (A.overall_score_consistency, A.OVERALL_SCORE_CONSISTENCY_SQL),
    (A.orphan_records, A.ORPHAN_RECORDS_SQL),
    (A.metadata_key_collisions, A.METADATA_KEY_COLLISIONS_SQL),
    (A.cross_listed_documents, A.CROSS_LISTED_DOCUMENTS_SQL),
    (A.rescore_stability, A.RESCORE_STABILITY_SQL),
    (A.discipline_variants, A.DISCIPLINE_VARIANTS_SQL),
    (A.tool_leaderboard, A.TOOL_LEADERBOARD_SQL),
    (A.score_cube, A.SCORE_CUBE_SQL),
    (A.tool_discipline_matrix, A.TOOL_DISCIPLINE_MATRIX_SQL),
    (A.discipline_tool_ranking, A.DISCIPLINE_TOOL_RANKING_SQL),
    (A.pairwise_tool_wins, A.PAIRWISE_TOOL_WINS_SQL),
    (A.tool_agreement_correlation, A.TOOL_AGREEMENT_CORRELATION_SQL),
    (A.best_tool_per_document, A.BEST_TOOL_PER_DOCUMENT_SQL),
    (A.tool_disagreement_top_documents, A.TOOL_DISAGREEMENT_TOP_DOCUMENTS_SQL),
    (A.worst_pages_per_tool, A.WORST_PAGES_PER_TOOL_SQL),
    (A.page_position_profile, A.PAGE_POSITION_PROFILE_SQL),
    (A.judge_drift_weekly, A.JUDGE_DRIFT_WEEKLY_SQL),
    (A.criterion_correlation, A.CRITERION_CORRELATION_SQL),
    (C.scan_markdown, C.SCAN_MARKDOWN_SQL),
    (C.scan_pdfs, C.SCAN_PDFS_SQL),
    (C.markdown_stats, C.MARKDOWN_STATS_SQL),
    (C.discipline_text_stats, C.DISCIPLINE_TEXT_STATS_SQL),
    (C.word_count_agreement, C.WORD_COUNT_AGREEMENT_SQL),
    (C.extraction_coverage, C.EXTRACTION_COVERAGE_SQL),
    (C.attach_markdown, C.ATTACH_MARKDOWN_SQL),
    (C.attach_pdf, C.ATTACH_PDF_SQL),
    (C.inspect_documents, C.INSPECT_DOCUMENTS_SQL),
    (C.export_markdown_corpus, C.EXPORT_MARKDOWN_CORPUS_SQL),
    (A.judging_worklist, A.JUDGING_WORKLIST_SQL),
    (R.browse_page_results, R.BROWSE_PAGE_RESULTS_SQL),
    (C.inspect_pages, C.INSPECT_PAGES_SQL),
    (C.tool_text_overlap, C.TOOL_TEXT_OVERLAP_SQL),
    (C.best_text_corpus, C.BEST_TEXT_CORPUS_SQL),
    (R.export_selection, R.EXPORT_SELECTION_SQL),
    (S.streaming_discipline_means, S.STREAMING_DISCIPLINE_MEANS_SQL),
    (S.streaming_hourly_volume, S.STREAMING_HOURLY_VOLUME_SQL),
    (S.streaming_dedup_page_scores, S.STREAMING_DEDUP_PAGE_SCORES_SQL),
    (S.streaming_latest_scores, S.STREAMING_LATEST_SCORES_SQL),
]

# Jobs that keep "any one" of several rows tied on the latest score time; the
# odd tables hold such ties, so only the tie-free scales are compared exactly.
TIE_DEPENDENT = {"latest_page_scores", "streaming_latest_scores"}


@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_matches_expected_sql(spark, job, sql):
    tables = data_dir("sf0.01")
    assert_same(job(spark, tables), sql, tables)


ODD_PAIRS = [(job, sql) for job, sql in PAIRS if job.__name__ not in TIE_DEPENDENT]


@pytest.mark.parametrize("job,sql", ODD_PAIRS, ids=[job.__name__ for job, _ in ODD_PAIRS])
def test_matches_expected_sql_on_odd_rows(spark, job, sql):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, tables), sql, tables)
