"""Mean page scores for every combination of discipline, language and decade, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import KEYS, TOOLS, clean, overall_column
from folio.operators.keys import metadata_key

GROUPED = ("discipline", "language", "decade")


def score_cube(pages: DataFrame, meta: DataFrame, tools=TOOLS) -> DataFrame:
    """Pages and mean overall score per tool, in eight groupings by :data:`GROUPED`.

    ``by_<column>`` tells whether a row is grouped by that column; if not, the column
    is null. Null is also a value of its own. ``pages`` are keyed; a page counts once
    for each metadata row of its document, and once if there is none. A table without
    pages gives no rows.

    All pages of a document share its metadata, so pages are summed per document
    before the join, and per combination of values before the subtotals.
    """
    totals = {"pages": F.count(F.lit(1))}
    for tool in tools:
        score = clean(pages, overall_column(tool)).cast("double")
        totals |= {f"sum_{tool}": F.sum(score), f"count_{tool}": F.count(score)}
    documents = pages.groupBy(*KEYS).agg(*[total.alias(name) for name, total in totals.items()]).alias("d")
    decade = (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")
    catalogued = metadata_key(meta).where(F.col("filename").isNotNull()).groupBy(*KEYS, "language", decade)
    matches = catalogued.agg(F.count(F.lit(1)).alias("repeats")).alias("m")
    same = (F.col("d.filename") == F.col("m.filename")) & F.col("d.discipline").eqNullSafe(F.col("m.discipline"))
    repeats = F.coalesce(F.col("repeats"), F.lit(1))
    combined = documents.join(matches, same, "left").groupBy("d.discipline", "language", "decade")
    sums = combined.agg(*[F.sum(F.col(name) * repeats).alias(name) for name in totals])
    return sums.cube(*GROUPED).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in GROUPED],
        F.sum("pages").alias("pages"),
        *[F.try_divide(F.sum(f"sum_{t}"), F.sum(f"count_{t}")).alias(f"mean_{t}") for t in tools],
    ).select(*[f"by_{c}" for c in GROUPED], *GROUPED, "pages", *[f"mean_{t}" for t in tools])
