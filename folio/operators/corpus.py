"""Corpus jobs over the extracted-Markdown and PDF trees.

Text statistics are computed where the text is read, so only three counts
per file ever cross a shuffle; joins to documents carry those counts, not the
text, unless the text itself is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import TOOLS, clean, overall_column, word_count_column
from folio.functions.text import char_count, line_count, usable_text, word_count
from folio.operators.joins import attach_pdf
from folio.operators.reshape import tool_scores

FILE_KEYS = ("tool", "discipline", "filename")


def markdown_stats(texts: DataFrame) -> DataFrame:
    """Lines, words and characters of every Markdown file from :func:`scan_markdown`.

    Lines are line feeds plus one, words are runs of non-white-space
    characters, characters are code points; all three are null for empty or
    undecodable files, and a white-space-only file has 0 words.
    """
    text = F.col("content")
    return texts.select(
        *FILE_KEYS,
        line_count(text).alias("lines"),
        word_count(text).alias("words"),
        char_count(text).alias("chars"),
    )


def discipline_text_stats(stats: DataFrame) -> DataFrame:
    """Per tool and discipline: files, files with text, total and mean words, mean characters."""
    return stats.groupBy("tool", "discipline").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("words").alias("files_with_text"),
        F.sum("words").cast("long").alias("total_words"),
        F.avg("words").alias("mean_words"),
        F.avg("chars").alias("mean_chars"),
    )


def usable_markdown(texts: DataFrame) -> DataFrame:
    """Files whose text decodes and is non-empty (white space alone counts as text)."""
    return texts.where(usable_text(F.col("content")).isNotNull())


def word_count_agreement(pages: DataFrame, stats: DataFrame, tools=TOOLS) -> DataFrame:
    """Judge word counts of a document against the words of its Markdown, per tool.

    ``judge_words`` sums the tool's page word counts per (filename,
    discipline); ``markdown_words`` is the word count of that tool's file. One
    row per document and tool where both exist; ``ratio`` is null when the
    judge counted no words.
    """
    structs = [
        F.struct(F.lit(t).alias("tool"), clean(pages, word_count_column(t)).cast("long").alias("w"))
        for t in tools
        if word_count_column(t) in pages.columns
    ]
    judge = (
        pages.where(F.col("filename").isNotNull() & F.col("discipline").isNotNull())
        .select("filename", "discipline", F.inline(F.array(*structs)))
        .groupBy("filename", "discipline", "tool")
        .agg(F.sum("w").cast("long").alias("judge_words"))
        .where(F.col("judge_words").isNotNull())
    )
    words = stats.where(F.col("words").isNotNull()).select(*FILE_KEYS, F.col("words").alias("markdown_words"))
    joined = judge.join(words, list(FILE_KEYS), "inner")
    return joined.select(
        "filename",
        "discipline",
        "tool",
        "judge_words",
        "markdown_words",
        F.when(F.col("judge_words") != 0, F.col("markdown_words") / F.col("judge_words")).alias("ratio"),
    )


def extraction_coverage(pages: DataFrame, meta: DataFrame, texts: DataFrame, pdfs: DataFrame, tools=TOOLS) -> DataFrame:
    """Per scored document: which tools were judged, which texts exist, PDF and metadata presence.

    Every input is reduced to one row per (filename, discipline) before the
    joins, so the joins line up on partitionings the aggregates already have.
    """
    keys = ["filename", "discipline"]
    scored = (
        pages.where(F.col("filename").isNotNull() & F.col("discipline").isNotNull())
        .groupBy(*keys)
        .agg(
            *[
                F.max(clean(pages, overall_column(t)).isNotNull()).alias(f"scored_{t}")
                if overall_column(t) in pages.columns
                else F.lit(False).alias(f"scored_{t}")
                for t in tools
            ]
        )
    )
    text_flags = (
        usable_markdown(texts)
        .where(F.col("tool").isin(list(tools)))
        .groupBy(*keys)
        .agg(*[F.max(F.col("tool") == F.lit(t)).alias(f"text_{t}") for t in tools])
    )
    pdf_flags = pdfs.where(F.col("length") > 0).select(*keys).distinct().withColumn("has_pdf", F.lit(True))
    meta_flags = meta.select(*keys).where(F.col("filename").isNotNull()).distinct().withColumn("has_metadata", F.lit(True))
    joined = (
        scored.join(text_flags, keys, "left")
        .join(pdf_flags, keys, "left")
        .join(meta_flags, keys, "left")
    )
    flags = [f"text_{t}" for t in tools] + ["has_pdf", "has_metadata"]
    return joined.select(
        *keys,
        *[f"scored_{t}" for t in tools],
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags],
    )


def inspect_files(rows: DataFrame, texts: DataFrame, pdfs: DataFrame, keys=("filename", "discipline"), tools=TOOLS) -> DataFrame:
    """Per document or page and tool: its rounded scores, and PDF availability and Markdown statistics of the document.

    ``keys`` are the columns that name a row, with filename and discipline among them.

    Scores come from :func:`folio.operators.reshape.tool_scores` (overall and criteria to 3 decimals, word count truncated, perplexity to
    2 decimals). Markdown statistics are computed on the text side first, so
    only counts are joined.
    """
    scores = tool_scores(rows, tools, keys)
    with_pdf = attach_pdf(scores, pdfs)
    stats = markdown_stats(usable_markdown(texts)).select(*FILE_KEYS, "lines", "words", "chars")
    joined = with_pdf.join(stats, list(FILE_KEYS), "left")
    return joined.select(
        *keys,
        "tool",
        "overall_score",
        "word_count",
        "perplexity",
        "line_continuity",
        "paragraph_integrity",
        "content_sequencing",
        "layout_separation",
        "text_completeness",
        "has_pdf",
        "pdf_path",
        F.col("lines").isNotNull().alias("has_markdown"),
        "lines",
        "words",
        "chars",
    )


def markdown_export_table(texts: DataFrame) -> DataFrame:
    """Usable texts with their download name ``<filename>_<tool>.md``."""
    return usable_markdown(texts).select(
        *FILE_KEYS,
        F.concat(F.col("filename"), F.lit("_"), F.col("tool"), F.lit(".md")).alias("file_name"),
        F.col("content"),
    )
