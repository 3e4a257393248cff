"""Jobs over the extracted-Markdown and PDF file tables.

The file tables have the shape of Spark's binaryFile source (path,
modification_time, length, content): ``markdown_files.parquet`` holds the
tree ``/corpus/markdown/<tool>/<discipline>/<filename>_<tool>.md`` and
``pdf_files.parquet`` the tree ``/corpus/pdfs/<discipline>/<filename>.pdf``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from folio.functions.columns import CRITERIA, TOOLS, criterion_column, overall_column, perplexity_column, word_count_column
from folio.functions.text import WORD
from folio.operators import corpus, text_comparison
from folio.operators.joins import attach_markdown as _attach_markdown
from folio.operators.joins import attach_pdf as _attach_pdf
from folio.operators.keys import metadata_key, page_key
from folio.operators.quality import latest_word_counts
from folio.plans import results
from folio.plans.expected_sql import (
    DOCUMENT_RESULTS_SQL,
    KEYED_METADATA_SQL,
    PAGE_RESULTS_SQL,
    TOOL_VALUES_SQL,
    key_sql,
    keyed_pages_sql,
    per_tool_sql,
    round_sql,
)
from folio.plans.tables import Tables
from folio.session import shared_dir
from folio.sources.files import scan_markdown as _scan_markdown
from folio.sources.files import scan_pdfs as _scan_pdfs


def _texts(spark: SparkSession, tables: str) -> DataFrame:
    return _scan_markdown(Tables(spark, tables).markdown_files())


def _pdfs(spark: SparkSession, tables: str) -> DataFrame:
    return _scan_pdfs(Tables(spark, tables).pdf_files())


def _docs(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return results.document_results(t.page_scores(), t.metadata())


# -- scans --------------------------------------------------------------------

SCAN_MARKDOWN_SQL = r"""
SELECT m.tool AS tool, m.discipline AS discipline,
       left(m.name, length(m.name) - length(m.tool) - 4) AS filename, path,
       regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS content
FROM (SELECT path, content,
             regexp_extract(path, '^/corpus/markdown/([^/]+)/([^/]+)/([^/]+)$', ['tool', 'discipline', 'name']) AS m
      FROM markdown_files
      WHERE regexp_matches(path, '^/corpus/markdown/[^/]+/[^/]+/[^/]+$')) f
WHERE NOT starts_with(m.name, '_') AND suffix(m.name, '_' || m.tool || '.md')
  AND length(m.name) > length(m.tool) + 4
"""


def scan_markdown(spark: SparkSession, tables: str) -> DataFrame:
    """Every Markdown file with tool, discipline, file key and decoded text."""
    return _texts(spark, tables)


SCAN_PDFS_SQL = r"""
SELECT m.discipline AS discipline, m.filename AS filename, path, length
FROM (SELECT path, length, regexp_extract(path, '^/corpus/pdfs/([^/]+)/([^/]+)\.pdf$', ['discipline', 'filename']) AS m
      FROM pdf_files WHERE regexp_matches(path, '^/corpus/pdfs/([^/]+)/([^/]+)\.pdf$')) f
"""


def scan_pdfs(spark: SparkSession, tables: str) -> DataFrame:
    """Every source PDF with discipline, file key, path and size."""
    return _pdfs(spark, tables)


# -- text statistics ----------------------------------------------------------

MARKDOWN_STATS_SQL = f"""
SELECT tool, discipline, filename,
       CASE WHEN length(content) > 0 THEN (length(content) - length(replace(content, chr(10), '')) + 1)::BIGINT END AS lines,
       CASE WHEN length(content) > 0 THEN len(regexp_extract_all(content, '{WORD}'))::BIGINT END AS words,
       CASE WHEN length(content) > 0 THEN length(content)::BIGINT END AS chars
FROM ({SCAN_MARKDOWN_SQL}) t
"""


def markdown_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Line, word and character counts of every extracted Markdown file."""
    return corpus.markdown_stats(_texts(spark, tables))


DISCIPLINE_TEXT_STATS_SQL = f"""
SELECT tool, discipline, count(*)::BIGINT AS files, count(words)::BIGINT AS files_with_text,
       sum(words)::BIGINT AS total_words, avg(words) AS mean_words, avg(chars) AS mean_chars
FROM ({MARKDOWN_STATS_SQL}) s GROUP BY tool, discipline
"""


def discipline_text_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Extracted-text volume per tool and discipline."""
    return corpus.discipline_text_stats(corpus.markdown_stats(_texts(spark, tables)))


_JUDGE_WORDS_SQL = " UNION ALL ".join(
    f"""SELECT {key_sql('pdf_id')} AS filename, discipline, '{t}' AS tool, max({word_count_column(t)}) AS w
    FROM (SELECT * FROM page_scores WHERE pdf_id IS NOT NULL AND discipline IS NOT NULL AND page_num IS NOT NULL
          QUALIFY rank() OVER (PARTITION BY pdf_id, discipline, page_num ORDER BY scored_at DESC) = 1) l
    GROUP BY pdf_id, discipline, page_num"""
    for t in TOOLS
)

WORD_COUNT_AGREEMENT_SQL = f"""
SELECT j.filename, j.discipline, j.tool, j.judge_words, s.words AS markdown_words,
       CASE WHEN j.judge_words <> 0 THEN s.words / j.judge_words END AS ratio
FROM (SELECT filename, discipline, tool, sum(w)::BIGINT AS judge_words FROM ({_JUDGE_WORDS_SQL}) x
      GROUP BY filename, discipline, tool HAVING sum(w) IS NOT NULL) j
JOIN ({MARKDOWN_STATS_SQL}) s ON s.tool = j.tool AND s.discipline = j.discipline AND s.filename = j.filename
WHERE s.words IS NOT NULL
"""


def word_count_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Judge page word counts of each document against its Markdown's words, per tool."""
    pages = Tables(spark, tables).page_scores()
    needed = ["pdf_id", "discipline", "page_num", "scored_at", *[word_count_column(t) for t in TOOLS]]
    latest = page_key(latest_word_counts(pages.select(*needed)))
    return corpus.word_count_agreement(latest, corpus.markdown_stats(_texts(spark, tables)))


_USABLE_SQL = f"SELECT * FROM ({SCAN_MARKDOWN_SQL}) t WHERE length(content) > 0"
_USABLE_PDF_SQL = f"SELECT * FROM ({SCAN_PDFS_SQL}) p WHERE length > 0"

EXTRACTION_COVERAGE_SQL = f"""
WITH d AS (SELECT filename, discipline,
                  {', '.join(f'bool_or({overall_column(t)} IS NOT NULL) AS scored_{t}' for t in TOOLS)}
           FROM ({keyed_pages_sql()}) p WHERE filename IS NOT NULL AND discipline IS NOT NULL
           GROUP BY filename, discipline)
SELECT d.filename, d.discipline, {', '.join(f'scored_{t}' for t in TOOLS)},
       {', '.join(f"EXISTS (SELECT 1 FROM ({_USABLE_SQL}) u WHERE u.tool = '{t}' AND u.discipline = d.discipline AND u.filename = d.filename) AS text_{t}" for t in TOOLS)},
       EXISTS (SELECT 1 FROM ({_USABLE_PDF_SQL}) q WHERE q.discipline = d.discipline AND q.filename = d.filename) AS has_pdf,
       EXISTS (SELECT 1 FROM ({KEYED_METADATA_SQL}) m WHERE m.discipline = d.discipline AND m.filename = d.filename) AS has_metadata
FROM d
"""


def extraction_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Which tools were judged, which texts exist, and whether PDF and metadata exist, per scored document."""
    t = Tables(spark, tables)
    return corpus.extraction_coverage(
        page_key(t.page_scores()), metadata_key(t.metadata()), _texts(spark, tables), _pdfs(spark, tables)
    )


# -- per-document lookups -----------------------------------------------------

ATTACH_MARKDOWN_SQL = f"""
SELECT d.filename, d.discipline, tl.tool AS tool, u.content IS NOT NULL AS has_markdown, u.content
FROM ({DOCUMENT_RESULTS_SQL}) d CROSS JOIN {TOOL_VALUES_SQL}
LEFT JOIN ({_USABLE_SQL}) u ON u.tool = tl.tool AND u.discipline = d.discipline AND u.filename = d.filename
"""


def attach_markdown(spark: SparkSession, tables: str) -> DataFrame:
    """Each result document paired with each tool's usable extracted text."""
    return _attach_markdown(_docs(spark, tables), _texts(spark, tables))


ATTACH_PDF_SQL = f"""
SELECT d.filename, d.discipline, q.path AS pdf_path, q.path IS NOT NULL AS has_pdf
FROM ({DOCUMENT_RESULTS_SQL}) d LEFT JOIN ({_USABLE_PDF_SQL}) q ON q.discipline = d.discipline AND q.filename = d.filename
"""


def attach_pdf(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each result document's source PDF exists, and where."""
    docs = _docs(spark, tables).select("filename", "discipline")
    return _attach_pdf(docs, _pdfs(spark, tables))


INSPECT_DOCUMENTS_SQL = f"""
SELECT d.filename, d.discipline, tl.tool AS tool,
       {round_sql(per_tool_sql(overall_column), 3)} AS overall_score,
       trunc({per_tool_sql(word_count_column)})::BIGINT AS word_count,
       {round_sql(per_tool_sql(perplexity_column), 2)} AS perplexity,
       {', '.join(f'{round_sql(per_tool_sql(lambda t, c=c: criterion_column(c, t)), 3)} AS {c}' for c in CRITERIA)},
       q.path IS NOT NULL AS has_pdf, q.path AS pdf_path,
       s.lines IS NOT NULL AS has_markdown, s.lines, s.words, s.chars
FROM ({DOCUMENT_RESULTS_SQL}) d CROSS JOIN {TOOL_VALUES_SQL}
LEFT JOIN ({_USABLE_PDF_SQL}) q ON q.discipline = d.discipline AND q.filename = d.filename
LEFT JOIN ({MARKDOWN_STATS_SQL}) s ON s.tool = tl.tool AND s.discipline = d.discipline AND s.filename = d.filename
"""


def inspect_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per result document and tool: rounded scores, PDF availability and text statistics."""
    return corpus.inspect_files(_docs(spark, tables), _texts(spark, tables), _pdfs(spark, tables))


INSPECT_PAGES_SQL = INSPECT_DOCUMENTS_SQL.replace("SELECT d.filename, d.discipline,", "SELECT d.filename, d.discipline, d.page_num,").replace(
    DOCUMENT_RESULTS_SQL, PAGE_RESULTS_SQL
)


def inspect_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Per result page and tool: the page's rounded scores beside its document's files and text statistics."""
    t = Tables(spark, tables)
    pages = results.page_results(t.page_scores(), t.metadata())
    return corpus.inspect_files(pages, _texts(spark, tables), _pdfs(spark, tables), ("filename", "discipline", "page_num"))


# -- comparing the tools' texts ------------------------------------------------

TOOL_TEXT_OVERLAP_SQL = f"""
WITH texts AS (SELECT filename, discipline, tool, regexp_extract_all(content, '{WORD}') AS words FROM ({_USABLE_SQL}) u),
     counts AS (SELECT filename, discipline, tool, word, count(*) AS n
                FROM (SELECT filename, discipline, tool, unnest(words) AS word FROM texts) w GROUP BY ALL),
     common AS (SELECT a.filename, a.discipline, a.tool AS tool_a, b.tool AS tool_b, sum(least(a.n, b.n)) AS n
                FROM counts a JOIN counts b USING (filename, discipline, word) GROUP BY ALL)
SELECT a.filename, a.discipline, a.tool AS tool_a, b.tool AS tool_b, len(a.words)::BIGINT AS words_a, len(b.words)::BIGINT AS words_b,
       coalesce(c.n, 0)::BIGINT AS common_words,
       CASE WHEN len(a.words) + len(b.words) > 0 THEN 2 * coalesce(c.n, 0) / (len(a.words) + len(b.words)) END AS overlap
FROM texts a JOIN texts b USING (filename, discipline)
LEFT JOIN common c ON c.filename = a.filename AND c.discipline = a.discipline AND c.tool_a = a.tool AND c.tool_b = b.tool
WHERE (a.tool, b.tool) IN ({', '.join(str(pair) for pair in text_comparison.PAIRS)})
"""


def tool_text_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How far each pair of tools agrees on the words of each document."""
    return text_comparison.text_overlap(_texts(spark, tables))


def lost_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that one tool extracted from a document and another tool lost."""
    return text_comparison.lost_passages(_texts(spark, tables))


BEST_TEXT_CORPUS_SQL = f"""
WITH scores AS (SELECT filename, discipline, tl.tool, avg({per_tool_sql(overall_column)}) AS overall_score
                FROM ({keyed_pages_sql()}) p CROSS JOIN {TOOL_VALUES_SQL} GROUP BY ALL)
SELECT u.filename, u.discipline, u.tool, s.overall_score, u.content
FROM ({_USABLE_SQL}) u JOIN {TOOL_VALUES_SQL} ON tl.tool = u.tool
LEFT JOIN scores s ON s.filename = u.filename AND s.discipline = u.discipline AND s.tool = u.tool
QUALIFY row_number() OVER (PARTITION BY u.filename, u.discipline
                           ORDER BY round(s.overall_score, 9) DESC NULLS LAST, tl.tool_order) = 1
"""


def best_text_corpus(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Write one text per document, from the tool the judge scored best on it, and read the table back.

    Without ``out_path`` the table goes to a new folder under the session's
    ``spark.checkpoint.dir``.
    """
    out_path = out_path or os.path.join(shared_dir(spark), "best_text_corpus", uuid.uuid4().hex)
    results.write_table(text_comparison.best_texts(_texts(spark, tables), page_key(Tables(spark, tables).page_scores())), out_path)
    return spark.read.parquet(out_path)


# -- export -------------------------------------------------------------------

EXPORT_MARKDOWN_CORPUS_SQL = f"""
SELECT tool, discipline, filename, filename || '_' || tool || '.md' AS file_name, content FROM ({_USABLE_SQL}) u
"""


def write_markdown_corpus(texts: DataFrame, out_path: str) -> None:
    """Write usable texts as Parquet partitioned by tool and discipline."""
    results.write_table(corpus.markdown_export_table(texts), out_path, partition_by=("tool", "discipline"))


def export_markdown_corpus(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Write every usable extracted text, partitioned by tool and discipline, and read it back.

    Without ``out_path`` the table goes to a new folder under the session's
    ``spark.checkpoint.dir``.
    """
    out_path = out_path or os.path.join(shared_dir(spark), "markdown_corpus", uuid.uuid4().hex)
    write_markdown_corpus(_texts(spark, tables), out_path)
    schema = corpus.markdown_export_table(_texts(spark, tables)).schema
    written = spark.read.schema(schema).parquet(out_path)
    return written.select(*schema.fieldNames())

