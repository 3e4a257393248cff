"""Column names, column roles discovered from the schema, and NaN handling.

Roles are found from names the way the result tables are built: a name is
lower-cased and ``_`` read as a space, and schema order is kept because the
*first* matching column is the default in several places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

# The extraction tools compared, in display order.
TOOLS = ("pymupdf", "marker", "mineru")

# The five judge criteria, in display order; a tool's overall score is their mean.
CRITERIA = (
    "line_continuity",
    "paragraph_integrity",
    "content_sequencing",
    "layout_separation",
    "text_completeness",
)

KEYS = ("filename", "discipline")
PAGE_COLUMNS = ("page_number", "page_num")


def criterion_column(criterion: str, tool: str) -> str:
    return f"{criterion}_score_{tool}"


def overall_column(tool: str) -> str:
    return f"overall_score_{tool}"


def word_count_column(tool: str) -> str:
    return f"word_count_{tool}"


def perplexity_column(tool: str) -> str:
    return f"perplexity_{tool}"


def tool_metric_columns(tool: str) -> list[str]:
    """The eight metric columns of one tool, in table order."""
    return [criterion_column(c, tool) for c in CRITERIA] + [
        overall_column(tool),
        word_count_column(tool),
        perplexity_column(tool),
    ]


def _words(name: str) -> str:
    return name.lower().replace("_", " ")


def is_numeric(df: DataFrame, name: str) -> bool:
    """Numeric in Spark's sense; booleans are not numeric."""
    return isinstance(df.schema[name].dataType, NumericType)


def score_columns(df: DataFrame) -> list[str]:
    """Numeric columns whose name contains ``score``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and "score" in _words(f.name)]


def overall_columns(df: DataFrame) -> list[str]:
    """Score columns whose name also contains ``overall``."""
    return [c for c in score_columns(df) if "overall" in _words(c)]


def word_count_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and "word count" in _words(f.name)]


def page_column(df: DataFrame) -> str | None:
    """``page_number`` if present, else ``page_num``, else None."""
    for name in PAGE_COLUMNS:
        if name in df.columns:
            return name
    return None


def default_document_score(df: DataFrame) -> str | None:
    """First score naming ``pymupdf`` and ``overall``, else the first score."""
    scores = score_columns(df)
    for name in scores:
        words = _words(name)
        if "pymupdf" in words and "overall" in words:
            return name
    return scores[0] if scores else None


def default_page_score(df: DataFrame) -> str | None:
    """The first overall score in schema order."""
    overall = overall_columns(df)
    return overall[0] if overall else None


def tools_present(df: DataFrame, tools=TOOLS) -> list[str]:
    """Tools that have an overall-score column in ``df``."""
    return [t for t in tools if overall_column(t) in df.columns]


def q(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def null_if_nan(column: Column) -> Column:
    """NaN becomes null; every other value is kept."""
    return F.nanvl(column, F.lit(None).cast("double"))


def clean(df: DataFrame, name: str) -> Column:
    """The column with NaN as null when it is floating point; otherwise as is."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return null_if_nan(q(name))
    return q(name)


def nan_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN by null in the floating-point columns of ``df``.

    Missing scores arrive as NaN in some sources; NaN compares greater than
    every number in Spark and poisons means, so analytics treat it as null.
    """
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    targets = [c for c in (columns if columns is not None else df.columns) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: null_if_nan(q(c)).cast(df.schema[c].dataType) for c in targets})
