"""Data-quality and tool-comparison jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; a
``*_SQL`` constant beside it states the same result in DuckDB SQL where the
result is exact.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.columns import CRITERIA, TOOLS, criterion_column, overall_column
from folio.operators import adjusted_scores, cube, models, quality, statistics, tools, worklist
from folio.operators.keys import page_key
from folio.plans import judged_documents, results
from folio.plans.expected_sql import (
    DOCUMENT_RESULTS_SQL,
    DOUBLE_COLUMNS,
    KEYED_METADATA_SQL,
    PAGES_SQL,
    PAGE_COLUMNS,
    PAGE_RESULTS_SQL,
    TOOL_VALUES_SQL,
    key_sql,
    keyed_pages_sql,
    nan_null_sql,
    utc_sql,
)
from folio.plans.tables import Tables
from folio.session import shared_dir

KEY_SQL = ["pdf_id", "discipline", "page_num"]
SCORES_SQL = [criterion_column(c, t) for t in TOOLS for c in CRITERIA] + [overall_column(t) for t in TOOLS]


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return results.result_pages(t.page_scores(), t.metadata())


def _docs(spark: SparkSession, tables: str) -> DataFrame:
    return results.document_scores(Tables(spark, tables).page_scores())


def tool_long_sql(source: str, keys, with_criteria: bool = False) -> str:
    """One row per source row and tool, in DuckDB SQL."""
    parts = []
    for i, t in enumerate(TOOLS):
        cols = [*keys, f"'{t}' AS tool", f"{i} AS tool_order", f"{overall_column(t)} AS overall"]
        if with_criteria:
            cols += [f"{criterion_column(c, t)} AS {c}" for c in CRITERIA]
        parts.append(f"SELECT {', '.join(cols)} FROM ({source}) s")
    return " UNION ALL ".join(parts)


def _or(conditions) -> str:
    return "(" + " OR ".join(f"coalesce({c}, false)" for c in conditions) + ")"


def _mismatch_sql(t: str) -> str:
    parts = [nan_null_sql(criterion_column(c, t)) for c in CRITERIA]
    return f"abs({nan_null_sql(overall_column(t))} - ({' + '.join(parts)}) / 5.0) > 1e-9"


# -- data quality -------------------------------------------------------------

_ROW_RULES_SQL = {
    "null_key": "pdf_id IS NULL OR discipline IS NULL OR page_num IS NULL",
    "padded_id": r"coalesce(regexp_matches(pdf_id, '^\s|\s$'), false)",
    "nan_value": _or(f"isnan({c})" for c in DOUBLE_COLUMNS),
    "out_of_range": _or(f"(NOT isnan({c}) AND ({c} < 0 OR {c} > 1))" for c in SCORES_SQL),
    "overall_mismatch": _or(_mismatch_sql(t) for t in TOOLS),
}

VALIDATE_PAGE_SCORES_SQL = (
    " UNION ALL ".join(
        f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {cond})::BIGINT AS rows FROM page_scores"
        for name, cond in _ROW_RULES_SQL.items()
    )
    + " UNION ALL SELECT 'exact_repeat', ((SELECT count(*) FROM page_scores) - (SELECT count(*) FROM (SELECT DISTINCT * FROM page_scores) d))::BIGINT"
    + " UNION ALL SELECT 'rescored', (SELECT count(*) FROM (SELECT pdf_id, discipline, page_num FROM (SELECT DISTINCT * FROM page_scores) d"
    + " WHERE pdf_id IS NOT NULL AND discipline IS NOT NULL AND page_num IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1) k)::BIGINT"
)


def validate_page_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Rows breaking each data-quality rule of the page-score table."""
    return quality.validate_page_scores(Tables(spark, tables).page_scores())


DUPLICATE_PAGE_ROWS_SQL = f"""
SELECT pdf_id, discipline, page_num, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM (SELECT {', '.join(PAGE_COLUMNS)}, count(*) AS n FROM ({PAGES_SQL}) p
      WHERE pdf_id IS NOT NULL AND discipline IS NOT NULL AND page_num IS NOT NULL
      GROUP BY {', '.join(PAGE_COLUMNS)}) d
GROUP BY pdf_id, discipline, page_num HAVING sum(n) >= 2
"""


def publish_rule_counts(spark: SparkSession, tables: str, out_path: str, load_id: str) -> None:
    """Append this load's rule counts, tagged with ``load_id``, to the checks table at ``out_path``.

    Run it with every load of the page-score table, so the counts of each
    load stay next to the earlier ones.
    """
    counts = validate_page_scores(spark, tables).withColumn("load_id", F.lit(load_id))
    counts.withColumn("checked_at", F.current_timestamp()).write.mode("append").partitionBy("load_id").parquet(out_path)


def duplicate_page_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Pages scored more than once, separating exact repeats from re-scores."""
    return quality.duplicate_page_rows(Tables(spark, tables).page_scores())


_VALUE_COLUMNS = [c for c in PAGE_COLUMNS if c not in KEY_SQL]
LATEST_PAGE_SCORES_SQL = f"""
SELECT pdf_id, discipline, page_num, {', '.join(f'r.{c} AS {c}' for c in _VALUE_COLUMNS)}
FROM (SELECT pdf_id, discipline, page_num,
             arg_max(struct_pack({', '.join(f'{c} := {c}' for c in _VALUE_COLUMNS)}), scored_at) AS r
      FROM ({keyed_pages_sql()}) p
      WHERE pdf_id IS NOT NULL AND discipline IS NOT NULL AND page_num IS NOT NULL
      GROUP BY pdf_id, discipline, page_num) l
"""


def latest_page_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The most recent score of each page: the clean page table later jobs should use."""
    return quality.latest_page_scores(Tables(spark, tables).page_scores())


def write_latest_page_scores(spark: SparkSession, tables: str, out_path: str) -> None:
    """Write the deduplicated page table as Parquet."""
    results.write_table(latest_page_scores(spark, tables), out_path)


OVERALL_SCORE_CONSISTENCY_SQL = " UNION ALL ".join(
    f"""SELECT pdf_id, discipline, page_num, scored_at, '{t}' AS tool, reported, computed FROM (
        SELECT pdf_id, discipline, page_num, scored_at, {nan_null_sql(overall_column(t))} AS reported,
               ({' + '.join(nan_null_sql(criterion_column(c, t)) for c in CRITERIA)}) / 5.0 AS computed
        FROM ({PAGES_SQL}) p) x
      WHERE reported IS NOT NULL AND computed IS NOT NULL AND abs(reported - computed) > 1e-9"""
    for t in TOOLS
)


def overall_score_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Reported overall scores that disagree with the mean of their five criteria."""
    return quality.overall_score_consistency(Tables(spark, tables).page_scores())


ORPHAN_RECORDS_SQL = f"""
WITH p AS (SELECT DISTINCT filename, discipline FROM ({keyed_pages_sql(False)}) x WHERE filename IS NOT NULL),
     m AS (SELECT DISTINCT filename, discipline FROM ({KEYED_METADATA_SQL}) y WHERE filename IS NOT NULL)
SELECT 'pages_without_metadata' AS side, filename, discipline FROM p
 WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.filename = p.filename AND m.discipline IS NOT DISTINCT FROM p.discipline)
UNION ALL
SELECT 'metadata_without_pages', filename, discipline FROM m
 WHERE NOT EXISTS (SELECT 1 FROM p WHERE m.filename = p.filename AND m.discipline IS NOT DISTINCT FROM p.discipline)
"""


def orphan_records(spark: SparkSession, tables: str) -> DataFrame:
    """Document keys present on only one side of the page-metadata join."""
    t = Tables(spark, tables)
    return quality.orphan_records(t.page_scores(), t.metadata())


METADATA_KEY_COLLISIONS_SQL = f"""
SELECT filename, list_sort(list(DISTINCT id_gotriple)) AS ids, count(*)::BIGINT AS metadata_rows
FROM ({KEYED_METADATA_SQL}) m GROUP BY filename HAVING count(DISTINCT id_gotriple) >= 2
"""


def metadata_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """File keys that two or more distinct metadata ids collapse into."""
    return quality.metadata_key_collisions(Tables(spark, tables).metadata())


CROSS_LISTED_DOCUMENTS_SQL = f"""
SELECT filename, list_sort(list(DISTINCT discipline) FILTER (WHERE discipline IS NOT NULL)) AS disciplines,
       count(*)::BIGINT AS rows
FROM ({keyed_pages_sql(False)}) p WHERE filename IS NOT NULL
GROUP BY filename HAVING count(DISTINCT discipline) >= 2
"""


def cross_listed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Files scored under two or more disciplines, with their disciplines and rows."""
    return quality.cross_listed_documents(page_key(Tables(spark, tables).page_scores()))


RESCORE_STABILITY_SQL = f"""
SELECT tool, count(*)::BIGINT AS rescored_pages, count(*) FILTER (WHERE last <> first)::BIGINT AS changed_pages,
       avg(last - first) AS mean_change, avg(abs(last - first)) AS mean_abs_change
FROM (SELECT pdf_id, discipline, page_num, tool,
             first(score ORDER BY scored_at, score) AS first, first(score ORDER BY scored_at DESC, score DESC) AS last,
             min(scored_at) AS t0, max(scored_at) AS t1
      FROM ({' UNION ALL '.join(f"SELECT pdf_id, discipline, page_num, scored_at, '{t}' AS tool, {nan_null_sql(overall_column(t))} AS score FROM page_scores" for t in TOOLS)}) l
      WHERE pdf_id IS NOT NULL AND discipline IS NOT NULL AND page_num IS NOT NULL AND score IS NOT NULL
      GROUP BY pdf_id, discipline, page_num, tool) p
WHERE t1 > t0 GROUP BY tool
"""


def rescore_stability(spark: SparkSession, tables: str) -> DataFrame:
    """How much each tool's overall score moved between a page's first and latest judging."""
    return quality.rescore_stability(Tables(spark, tables).page_scores())


DISCIPLINE_VARIANTS_SQL = """
SELECT lower(trim(discipline)) AS folded, list_sort(list(DISTINCT discipline)) AS spellings, count(*)::BIGINT AS rows
FROM page_scores WHERE discipline IS NOT NULL
GROUP BY lower(trim(discipline)) HAVING count(DISTINCT discipline) >= 2
"""


def discipline_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Disciplines of the page scores that differ only in case or surrounding spaces."""
    return quality.discipline_variants(Tables(spark, tables).page_scores())


# -- tool comparisons ---------------------------------------------------------

_LONG_PAGES = tool_long_sql(PAGE_RESULTS_SQL, ["filename", "discipline", "page_num", "scored_at"], with_criteria=True)

TOOL_LEADERBOARD_SQL = f"""
SELECT tool, pages, mean_overall, {', '.join(f'mean_{c}' for c in CRITERIA)}, documents,
       rank() OVER (ORDER BY mean_overall DESC NULLS LAST)::INTEGER AS rank
FROM (SELECT tool, count(overall)::BIGINT AS pages, avg(overall) AS mean_overall,
             {', '.join(f'avg({c}) AS mean_{c}' for c in CRITERIA)},
             count(DISTINCT CASE WHEN overall IS NOT NULL THEN filename END)::BIGINT AS documents
      FROM ({_LONG_PAGES}) l GROUP BY tool) b
"""


def tool_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """The three tools ranked by mean overall page score, with per-criterion means."""
    return tools.tool_leaderboard(_pages(spark, tables))


TOOL_DISCIPLINE_MATRIX_SQL = f"""
SELECT discipline, tool, count(overall)::BIGINT AS pages, avg(overall) AS mean_overall
FROM ({_LONG_PAGES}) l WHERE discipline IS NOT NULL GROUP BY discipline, tool
"""


def tool_discipline_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Mean overall page score and scored pages of each tool in each discipline."""
    return tools.tool_discipline_matrix(_pages(spark, tables))


DISCIPLINE_TOOL_RANKING_SQL = f"""
SELECT discipline, tool, mean_overall, rank() OVER (PARTITION BY discipline ORDER BY mean_overall DESC)::INTEGER AS rank
FROM ({TOOL_DISCIPLINE_MATRIX_SQL}) m WHERE pages > 0
"""


def discipline_tool_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """The tools ranked within each discipline by mean overall page score."""
    return tools.discipline_tool_ranking(_pages(spark, tables))


PAIRWISE_TOOL_WINS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS tool_a, '{b}' AS tool_b, pages, wins, ties, (pages - wins - ties)::BIGINT AS losses,
               CASE WHEN pages > 0 THEN wins / pages END AS win_rate
        FROM (SELECT count(*) FILTER (WHERE {oa} IS NOT NULL AND {ob} IS NOT NULL)::BIGINT AS pages,
                     count(*) FILTER (WHERE {oa} > {ob})::BIGINT AS wins,
                     count(*) FILTER (WHERE {oa} = {ob})::BIGINT AS ties
              FROM ({PAGE_RESULTS_SQL}) p) c"""
    for a in TOOLS
    for b in TOOLS
    if a != b
    for oa, ob in [(overall_column(a), overall_column(b))]
)


def pairwise_tool_wins(spark: SparkSession, tables: str) -> DataFrame:
    """How often each tool beats, ties and loses to each other tool on the same page."""
    return tools.pairwise_tool_wins(_pages(spark, tables))


TOOL_AGREEMENT_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS tool_a, '{b}' AS tool_b, count(*)::BIGINT AS pages,
               CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
        FROM (SELECT {overall_column(a)} AS x, {overall_column(b)} AS y FROM ({PAGE_RESULTS_SQL}) p) s
        WHERE x IS NOT NULL AND y IS NOT NULL"""
    for i, a in enumerate(TOOLS)
    for b in TOOLS[i + 1 :]
)


def tool_agreement_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of two tools' overall page scores, per pair of tools."""
    return tools.tool_agreement_correlation(_pages(spark, tables))


_LONG_DOCS = tool_long_sql(DOCUMENT_RESULTS_SQL, ["filename", "discipline"])

BEST_TOOL_PER_DOCUMENT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY filename, discipline ORDER BY round(overall, 9) DESC, tool_order) AS rn,
                  count(*) OVER (PARTITION BY filename, discipline) AS cnt
           FROM ({_LONG_DOCS}) l WHERE overall IS NOT NULL)
SELECT a.filename, a.discipline, a.tool AS best_tool, a.overall AS best_score,
       CASE WHEN round(a.overall, 9) = round(b.overall, 9) THEN 0 WHEN a.cnt > 1 THEN a.overall - b.overall END AS margin
FROM r a LEFT JOIN r b ON a.filename = b.filename AND a.discipline = b.discipline AND b.rn = 2
WHERE a.rn = 1
"""


def best_tool_per_document(spark: SparkSession, tables: str) -> DataFrame:
    """Per result document, the best tool and its margin over the next."""
    return tools.best_tool_per_document(_docs(spark, tables))


TOOL_DISAGREEMENT_TOP_DOCUMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(spread, 9) DESC, filename, discipline)::INTEGER AS rank, filename, discipline, spread, best_tool, worst_tool
FROM (SELECT filename, discipline, max(overall) - min(overall) AS spread,
             first(tool ORDER BY round(overall, 9) DESC, tool_order) AS best_tool,
             first(tool ORDER BY round(overall, 9), tool_order) AS worst_tool
      FROM ({_LONG_DOCS}) l WHERE overall IS NOT NULL GROUP BY filename, discipline HAVING count(*) >= 2) s
ORDER BY round(spread, 9) DESC, filename, discipline LIMIT 100
"""


def tool_disagreement_top_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The hundred result documents with the largest spread between tools."""
    return tools.tool_disagreement_top_documents(_docs(spark, tables))


WORST_PAGES_PER_TOOL_SQL = f"""
SELECT tool, rank, filename, discipline, page_num, overall AS overall_score FROM (
  SELECT *, row_number() OVER (PARTITION BY tool ORDER BY overall, filename NULLS LAST, discipline NULLS LAST,
                                page_num NULLS LAST, scored_at NULLS LAST)::INTEGER AS rank
  FROM ({_LONG_PAGES}) l WHERE overall IS NOT NULL) r
WHERE rank <= 20
"""


def worst_pages_per_tool(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty lowest-scoring result pages of each tool, for manual review."""
    return tools.worst_pages_per_tool(_pages(spark, tables))


PAGE_POSITION_PROFILE_SQL = f"""
WITH p AS ({PAGE_RESULTS_SQL}),
     n AS (SELECT filename, discipline, max(page_num) AS n FROM p GROUP BY filename, discipline),
     q AS (SELECT p.*, floor(10 * (p.page_num - 1) / n.n)::INTEGER AS decile FROM p JOIN n
           ON p.filename IS NOT DISTINCT FROM n.filename AND p.discipline IS NOT DISTINCT FROM n.discipline)
SELECT tool, decile, count(overall)::BIGINT AS pages, avg(overall) AS mean_overall
FROM ({tool_long_sql('SELECT * FROM q', ['decile'])}) l GROUP BY tool, decile HAVING count(overall) > 0
"""


def page_position_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean overall score of each tool by decile of relative page position."""
    t = Tables(spark, tables)
    return tools.page_position_profile(_pages(spark, tables), length_pages=results.filtered_pages(t.page_scores()))


JUDGE_DRIFT_WEEKLY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS tool, date_trunc('week', scored_at AT TIME ZONE 'UTC') AS week_start,
               count(x)::BIGINT AS pages, avg(x) AS mean_overall
        FROM (SELECT scored_at, {nan_null_sql(overall_column(t))} AS x FROM page_scores WHERE scored_at IS NOT NULL) s
        GROUP BY 2 HAVING count(x) > 0"""
    for t in TOOLS
)


def judge_drift_weekly(spark: SparkSession, tables: str) -> DataFrame:
    """Mean overall page score per tool and week of score time, to spot the judge drifting."""
    return tools.judge_drift_weekly(Tables(spark, tables).page_scores())


CRITERION_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS tool, '{a}' AS criterion_a, '{b}' AS criterion_b, count(*)::BIGINT AS pages,
               CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
        FROM (SELECT {nan_null_sql(criterion_column(a, t))} AS x, {nan_null_sql(criterion_column(b, t))} AS y FROM page_scores) s
        WHERE x IS NOT NULL AND y IS NOT NULL"""
    for t in TOOLS
    for i, a in enumerate(CRITERIA)
    for b in CRITERIA[i + 1 :]
)


def criterion_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Correlation between each pair of a tool's five criterion scores over all pages."""
    return tools.criterion_correlation(Tables(spark, tables).page_scores())


def approx_score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate deciles and quartiles of each tool's overall page score."""
    return tools.approx_score_quantiles(_pages(spark, tables))


def approx_distinct_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate number of distinct scored files per discipline."""
    return tools.approx_distinct_documents(page_key(Tables(spark, tables).page_scores()))


# -- statistics and models ------------------------------------------------------


def review_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Up to twenty random weak pymupdf pages per discipline for human review."""
    return statistics.review_sample(_pages(spark, tables))


def bootstrap_tool_mean_ci(spark: SparkSession, tables: str) -> DataFrame:
    """95% bootstrap intervals of each tool's mean overall page score, resampling documents."""
    return statistics.bootstrap_tool_mean_ci(_pages(spark, tables))


def tool_strength_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Bradley-Terry strengths of the tools fitted to page-level wins."""
    return statistics.tool_strength_ranking(_pages(spark, tables))


def adjusted_tool_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Mean overall page score of each tool as if all had been judged on every file."""
    t = Tables(spark, tables)
    return adjusted_scores.adjusted_tool_scores(results.filtered_pages(t.page_scores()), t.metadata())


JUDGING_WORKLIST_SQL = f"""
WITH pages AS (SELECT trim(pdf_id, ' ') AS pdf_id, page_num, {', '.join(f'{nan_null_sql(overall_column(t))} AS {t}' for t in TOOLS)}
               FROM page_scores WHERE pdf_id IS NOT NULL AND page_num >= 1),
     due AS (SELECT pdf_id, unnest(range(1, max(page_num)::BIGINT + 1)) AS page FROM pages GROUP BY pdf_id),
     judged AS ({' UNION '.join(f"SELECT pdf_id, page_num AS page, '{t}' AS tool FROM pages WHERE {t} IS NOT NULL" for t in TOOLS)}),
     missing AS (SELECT d.pdf_id, tl.tool, d.page, d.page - row_number() OVER (PARTITION BY d.pdf_id, tl.tool ORDER BY d.page) AS run
                 FROM due d CROSS JOIN {TOOL_VALUES_SQL} ANTI JOIN judged j
                 ON j.pdf_id = d.pdf_id AND j.page = d.page AND j.tool = tl.tool)
SELECT pdf_id, tool, min(page)::INTEGER AS first_page, max(page)::INTEGER AS last_page, count(*)::BIGINT AS pages
FROM missing GROUP BY pdf_id, tool, run
"""


def judging_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of pages still to be judged, per document and tool."""
    return worklist.judging_worklist(Tables(spark, tables).page_scores())


def document_score_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """K-means families of result documents by their tools' mean overall scores."""
    return models.document_score_clusters(_docs(spark, tables))


def predict_page_score(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy of a per-tool linear model of the overall page score."""
    return models.predict_page_score(page_key(Tables(spark, tables).page_scores()))


def score_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Mean page scores by discipline, language and publication decade, with all subtotals."""
    t = Tables(spark, tables)
    return cube.score_cube(results.filtered_pages(t.page_scores()), t.metadata())


SCORE_CUBE_SQL = f"""
SELECT {', '.join(f'grouping({c}) = 0 AS by_{c}' for c in cube.GROUPED)}, {', '.join(cube.GROUPED)},
  count(*)::BIGINT AS pages, {', '.join(f'avg({overall_column(t)}) AS mean_{t}' for t in TOOLS)}
FROM (SELECT *, (floor(year / 10) * 10)::INTEGER AS decade FROM ({PAGE_RESULTS_SQL}) p) d
GROUP BY CUBE ({', '.join(cube.GROUPED)})
"""


def documents_judged_to_date(
    spark: SparkSession, tables: str, state_root: str | None = None, since: str | None = None
) -> DataFrame:
    """Distinct documents judged per discipline, on each day and up to it.

    Summaries of days live under ``state_root``, by default a new folder under
    ``spark.checkpoint.dir``. Only rows scored from the day ``since`` (UTC) on are read
    and added to them; without it, all rows.
    """
    root = state_root or os.path.join(shared_dir(spark), "documents_judged_to_date", uuid.uuid4().hex)
    pages = Tables(spark, tables).page_scores()
    if since:
        start = dt.datetime.fromisoformat(since).replace(tzinfo=dt.timezone.utc)
        pages = pages.where(F.col("scored_at") >= F.timestamp_seconds(F.lit(int(start.timestamp()))))
    judged_documents.add_judged_days(page_key(pages), root)
    return judged_documents.read_judged_days(spark, root)


# Exact numbers; the job's are estimates.
DOCUMENTS_JUDGED_TO_DATE_SQL = f"""
WITH seen AS (
  SELECT DISTINCT discipline, {utc_sql('scored_at')}::DATE AS day, filename FROM (
    SELECT discipline, scored_at, {key_sql('pdf_id')} AS filename FROM page_scores) p
  WHERE discipline IS NOT NULL AND scored_at IS NOT NULL)
SELECT d.discipline, d.day, count(DISTINCT s.filename) FILTER (WHERE s.day = d.day)::DOUBLE AS files_on_day,
  count(DISTINCT s.filename)::DOUBLE AS files_to_date
FROM (SELECT DISTINCT discipline, day FROM seen) d JOIN seen s ON s.discipline = d.discipline AND s.day <= d.day
GROUP BY d.discipline, d.day
"""


def predict_unjudged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Probable overall scores of pages that the judge hasn't scored, to tell which need it."""
    return models.predict_unjudged_pages(page_key(Tables(spark, tables).page_scores()))
