"""Wide-to-long reshaping: one row per tool, or one row per score column.

Each reshape is a generator inside the scan's stage (``explode`` of an array
of structs), so it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

from folio.functions.columns import (
    CRITERIA,
    TOOLS,
    criterion_column,
    overall_column,
    page_column,
    perplexity_column,
    q,
    score_columns,
    word_count_column,
)
from folio.functions.text import round_to, truncate


def _or_null(df: DataFrame, name: str, dtype: DataType) -> Column:
    return q(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def per_tool(df: DataFrame, keys, fields, tools=TOOLS) -> DataFrame:
    """One row per input row and tool.

    ``fields`` maps an output name to ``(column_for_tool, dtype, transform)``;
    a column absent from ``df`` gives a typed null, so every tool keeps its row.
    """
    structs = []
    for t in tools:
        members = [F.lit(t).alias("tool")]
        for out, (column_for, dtype, transform) in fields.items():
            value = _or_null(df, column_for(t), dtype)
            members.append(transform(value).cast(dtype).alias(out))
        structs.append(F.struct(*members))
    exploded = df.select(*[q(k) for k in keys], F.inline(F.array(*structs)))
    return exploded


COMPARISON_FIELDS = {
    "overall_score": (overall_column, DoubleType(), lambda c: round_to(c, 3)),
    "word_count": (word_count_column, LongType(), truncate),
    "perplexity": (perplexity_column, DoubleType(), lambda c: round_to(c, 2)),
}


def criteria_fields(criteria=CRITERIA) -> dict:
    return {c: ((lambda t, c=c: criterion_column(c, t)), DoubleType(), lambda v: round_to(v, 3)) for c in criteria}


def tool_comparison(df: DataFrame, tools=TOOLS, keys=("filename", "discipline")) -> DataFrame:
    """Per row and tool: overall score (3 decimals), word count (truncated), perplexity (2 decimals)."""
    return per_tool(df, keys, COMPARISON_FIELDS, tools)


def criteria_breakdown(df: DataFrame, tools=TOOLS, keys=("filename", "discipline"), criteria=CRITERIA) -> DataFrame:
    """Per row and tool: the criterion scores to 3 decimals."""
    return per_tool(df, keys, criteria_fields(criteria), tools)


def tool_scores(df: DataFrame, tools=TOOLS, keys=("filename", "discipline")) -> DataFrame:
    """Per row and tool: the comparison fields followed by the rounded criteria."""
    return per_tool(df, keys, {**COMPARISON_FIELDS, **criteria_fields()}, tools)


def page_score_series(pages: DataFrame, keys=("filename", "discipline")) -> DataFrame:
    """Every numeric score of every page as ``(keys, page_number, score_column, score)``; nulls kept."""
    page = page_column(pages)
    scores = score_columns(pages)
    ids = [q(k) for k in keys] + [q(page).alias("page_number")]
    return pages.select(*ids, *[q(c).cast("double").alias(c) for c in scores]).unpivot(
        [*keys, "page_number"], scores, "score_column", "score"
    )
