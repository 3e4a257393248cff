"""Data-quality checks on page scores and metadata.

Row-level checks are narrow expressions. Checks that compare whole rows
first collapse identical rows into one row with a multiplicity (a partial
aggregate on every column, so repeated rows never travel through the
shuffle twice) and then group the distinct rows by page key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from folio.functions.columns import (
    CRITERIA,
    TOOLS,
    clean,
    criterion_column,
    nan_to_null,
    null_if_nan,
    overall_column,
    q,
    word_count_column,
)
from folio.operators.keys import metadata_key, page_key

PAGE_KEY = ("pdf_id", "discipline", "page_num")
MISMATCH_TOLERANCE = 1e-9


def _any(conditions) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def _key_present(keys=PAGE_KEY) -> Column:
    return reduce(lambda a, b: a & b, [q(k).isNotNull() for k in keys])


def _score_columns(df: DataFrame, tools=TOOLS) -> list[str]:
    names = [criterion_column(c, t) for t in tools for c in CRITERIA] + [overall_column(t) for t in tools]
    return [n for n in names if n in df.columns]


def _mismatch(df: DataFrame, tool: str) -> Column:
    """Overall and all five criteria present (not NaN) and overall off their mean."""
    parts = [criterion_column(c, tool) for c in CRITERIA]
    cols = [null_if_nan(q(p)) for p in parts]
    overall = null_if_nan(q(overall_column(tool)))
    mean = reduce(lambda a, b: a + b, cols) / F.lit(float(len(parts)))
    return F.abs(overall - mean) > F.lit(MISMATCH_TOLERANCE)


def with_multiplicity(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with ``__rows``, how often each occurs.

    Grouping treats NaN as equal to NaN and null as equal to null.
    """
    return df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__rows"))


def validate_page_scores(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """One row per data-quality rule with the number of rows breaking it.

    Rules: ``null_key``, ``padded_id``, ``nan_value``, ``out_of_range``,
    ``overall_mismatch`` (per row), ``exact_repeat`` (rows minus distinct
    rows) and ``rescored`` (page keys with more than one distinct row).
    """
    floating = [f.name for f in pages.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    scores = _score_columns(pages, tools)
    rules = {
        "null_key": ~_key_present(),
        "padded_id": q("pdf_id").rlike(r"^\s|\s$"),
        "nan_value": _any(F.isnan(q(c)) for c in floating),
        "out_of_range": _any(~null_if_nan(q(c)).between(0.0, 1.0) for c in scores),
        "overall_mismatch": _any(_mismatch(pages, t) for t in tools if overall_column(t) in pages.columns),
    }
    distinct = with_multiplicity(pages)
    weighted = distinct.select(
        *[q(k) for k in PAGE_KEY],
        F.col("__rows"),
        *[F.when(cond, F.col("__rows")).otherwise(F.lit(0)).alias(name) for name, cond in rules.items()],
    )
    per_key = weighted.groupBy(*[q(k) for k in PAGE_KEY]).agg(
        F.sum("__rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(name).alias(name) for name in rules],
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in rules],
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("long").alias("exact_repeat"),
        F.coalesce(F.sum(F.when(_key_present() & (F.col("distinct_rows") > 1), 1).otherwise(0)), F.lit(0))
        .cast("long")
        .alias("rescored"),
    )
    names = [*rules, "exact_repeat", "rescored"]
    return totals.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows")) for n in names]))
    )


def duplicate_page_rows(pages: DataFrame) -> DataFrame:
    """Page keys (all non-null) scored more than once.

    ``rows`` counts every row, ``distinct_rows`` the distinct rows over all
    columns, and the first and last score times bound the re-scoring.
    """
    distinct = with_multiplicity(pages.where(_key_present()))
    return (
        distinct.groupBy(*[q(k) for k in PAGE_KEY])
        .agg(
            F.sum("__rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("scored_at").alias("first_scored_at"),
            F.max("scored_at").alias("last_scored_at"),
        )
        .where(F.col("rows") >= 2)
    )


def latest_page_scores(pages: DataFrame, keys=PAGE_KEY, time_col: str = "scored_at") -> DataFrame:
    """The most recent row of each page key (all parts non-null), NaN as null.

    ``max_by`` keeps one whole row per key and is combined map-side, so a
    page scored many times costs one row per partition in the shuffle. When
    different rows tie on the latest time, one of them is kept.
    """
    pages = nan_to_null(pages)
    values = [c for c in pages.columns if c not in keys]
    latest = (
        pages.where(_key_present(keys))
        .groupBy(*[q(k) for k in keys])
        .agg(F.max_by(F.struct(*[q(c) for c in values]), q(time_col)).alias("__row"))
    )
    return latest.select(*[q(c) if c in keys else F.col("__row").getField(c).alias(c) for c in pages.columns])


def latest_word_counts(pages: DataFrame, keys=PAGE_KEY, time_col: str = "scored_at", tools=TOOLS) -> DataFrame:
    """Each page key with every tool's word count of its latest score.

    When rows tie on the latest time, each tool's count is the greatest among them.
    """
    # Structs compare by time first; a null count is the smallest.
    latest = {word_count_column(t): F.max(F.struct(q(time_col), clean(pages, word_count_column(t)).alias("n"))) for t in tools}
    counted = pages.where(_key_present(keys)).groupBy(*[q(k) for k in keys])
    return counted.agg(*[value.getField("n").alias(name) for name, value in latest.items()])


def overall_score_consistency(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """Rows and tools whose reported overall differs from the mean of its five criteria by more than 1e-9."""
    structs = []
    for t in tools:
        parts = [criterion_column(c, t) for c in CRITERIA]
        if not all(p in pages.columns for p in parts) or overall_column(t) not in pages.columns:
            continue
        total = reduce(lambda a, b: a + b, [null_if_nan(q(p)) for p in parts])
        structs.append(
            F.struct(
                F.lit(t).alias("tool"),
                null_if_nan(q(overall_column(t))).alias("reported"),
                (total / F.lit(float(len(parts)))).alias("computed"),
            )
        )
    long = pages.select("pdf_id", "discipline", "page_num", "scored_at", F.inline(F.array(*structs)))
    return long.where(
        F.col("reported").isNotNull()
        & F.col("computed").isNotNull()
        & (F.abs(F.col("reported") - F.col("computed")) > F.lit(MISMATCH_TOLERANCE))
    )


def orphan_records(pages: DataFrame, meta: DataFrame) -> DataFrame:
    """Document keys present on only one side of the page-metadata join.

    Keys are distinct (filename, discipline) with a non-null filename; a null
    discipline matches only a null discipline.
    """
    page_keys = page_key(pages).select("filename", "discipline").where(F.col("filename").isNotNull()).distinct()
    meta_keys = metadata_key(meta).select("filename", "discipline").where(F.col("filename").isNotNull()).distinct()

    def only_in(left: DataFrame, right: DataFrame, side: str) -> DataFrame:
        r = right.select(F.col("filename").alias("__f"), F.col("discipline").alias("__d"))
        cond = (left["filename"] == r["__f"]) & left["discipline"].eqNullSafe(r["__d"])
        return left.join(r, cond, "left_anti").select(F.lit(side).alias("side"), "filename", "discipline")

    return only_in(page_keys, meta_keys, "pages_without_metadata").unionByName(
        only_in(meta_keys, page_keys, "metadata_without_pages")
    )


def metadata_key_collisions(meta: DataFrame, id_col: str = "id_gotriple") -> DataFrame:
    """File keys reached by two or more distinct metadata ids.

    Rows are first counted per (filename, id), so the id list of a key holds
    only its distinct ids, however many rows repeat them.
    """
    per_id = metadata_key(meta, id_col).groupBy("filename", q(id_col).alias("__id")).agg(F.count(F.lit(1)).alias("__rows"))
    return (
        per_id.groupBy("filename")
        .agg(
            F.sort_array(F.collect_list("__id")).alias("ids"),
            F.sum("__rows").cast("long").alias("metadata_rows"),
            F.count("__id").alias("__ids"),
        )
        .where(F.col("__ids") >= 2)
        .select("filename", "ids", "metadata_rows")
    )


def cross_listed_documents(pages: DataFrame) -> DataFrame:
    """Files scored under two or more distinct non-null disciplines.

    ``rows`` counts all of the file's page rows, repeats and null disciplines
    included. Rows are first counted per (filename, discipline), so only the
    distinct disciplines of a file are gathered.
    """
    per_discipline = (
        page_key(pages)
        .where(F.col("filename").isNotNull())
        .groupBy("filename", "discipline")
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    return (
        per_discipline.groupBy("filename")
        .agg(
            F.sort_array(F.collect_list("discipline")).alias("disciplines"),
            F.sum("__rows").cast("long").alias("rows"),
            F.count("discipline").alias("__n"),
        )
        .where(F.col("__n") >= 2)
        .select("filename", "disciplines", "rows")
    )


def rescore_stability(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """How far each tool's overall score moved when a page was scored again.

    Per page key (all parts non-null) and tool, over the rows with a score
    (NaN as null): the first score is the earliest (then smallest), the last
    the latest (then largest); pages whose scores all carry one time are not
    re-scores. Per tool: re-scored pages, pages whose score changed, and the
    mean signed and absolute change from first to last.
    """
    structs = [
        F.struct(F.lit(t).alias("tool"), null_if_nan(q(overall_column(t))).alias("score"))
        for t in tools
        if overall_column(t) in pages.columns
    ]
    long = pages.where(_key_present()).select(*PAGE_KEY, "scored_at", F.inline(F.array(*structs)))
    scored = long.where(F.col("score").isNotNull())
    order = F.struct("scored_at", "score")
    per_page = (
        scored.groupBy(*PAGE_KEY, "tool")
        .agg(
            F.min_by("score", order).alias("first"),
            F.max_by("score", order).alias("last"),
            F.min("scored_at").alias("t0"),
            F.max("scored_at").alias("t1"),
        )
        .where(F.col("t1") > F.col("t0"))
    )
    change = F.col("last") - F.col("first")
    return per_page.groupBy("tool").agg(
        F.count(F.lit(1)).alias("rescored_pages"),
        F.count(F.when(change != 0, 1)).alias("changed_pages"),
        F.avg(change).alias("mean_change"),
        F.avg(F.abs(change)).alias("mean_abs_change"),
    )


def discipline_variants(pages: DataFrame) -> DataFrame:
    """Disciplines that differ only in letter case or surrounding white space.

    Exact-match jobs treat such spellings as different disciplines; this
    report lists them so they can be fixed upstream. One row per folded
    name (lower-cased, trimmed) with two or more spellings: the spellings
    sorted in binary order and the page rows carrying any of them. Rows are
    first counted per spelling, so only distinct spellings are gathered.
    """
    per_spelling = (
        pages.where(F.col("discipline").isNotNull())
        .groupBy("discipline")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn("folded", F.lower(F.trim(F.col("discipline"))))
    )
    return (
        per_spelling.groupBy("folded")
        .agg(
            F.sort_array(F.collect_list("discipline")).alias("spellings"),
            F.sum("__rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("__n"),
        )
        .where(F.col("__n") >= 2)
        .select("folded", "spellings", "rows")
    )
