"""Roll pages up to documents and summarise results.

Every aggregate here is algebraic (mean, count, min/max, min_by), so Spark
combines partial results on the map side before the shuffle: a document that
holds a large share of all pages still reaches the reducer as one row per
input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType, StructType

from folio.functions.columns import (
    KEYS,
    PAGE_COLUMNS,
    clean,
    default_document_score,
    default_page_score,
    null_if_nan,
    overall_columns,
    page_column,
    q,
)
from folio.operators.joins import _suffix_clashes
from folio.operators.keys import metadata_key, page_key


def _has_map(dtype: DataType) -> bool:
    if isinstance(dtype, MapType):
        return True
    if isinstance(dtype, ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def first_non_null(df: DataFrame, name: str, page: str | None) -> Column:
    """First non-null value of a column ordered by page (nulls last), then value.

    Rows whose value is null get a null ordering and are skipped by ``min_by``,
    so the result is null only when every value is null. Maps are not
    orderable and are ordered by their JSON text instead.
    """
    c = q(name)
    by_value = F.to_json(c) if _has_map(df.schema[name].dataType) else c
    if page is None:
        order = by_value
    else:
        p = q(page)
        order = F.struct(p.isNull(), p, by_value)
    return F.min_by(c, F.when(c.isNotNull(), order)).alias(name)


def _split_columns(df: DataFrame, keys) -> tuple[list[str], list[str]]:
    values = [c for c in df.columns if c not in keys and c not in PAGE_COLUMNS]
    numeric = [c for c in values if isinstance(df.schema[c].dataType, NumericType)]
    other = [c for c in values if c not in numeric]
    return numeric, other


def rollup_documents(enriched: DataFrame, keys=KEYS, split: bool = False) -> DataFrame:
    """One row per (filename, discipline), both non-null.

    Page-number columns are dropped. Every other numeric column becomes the
    mean of its non-null values (NaN counts as null, so word counts become
    mean words per page); every other column takes its first non-null value by
    page number, nulls last, then by value. Columns come out as keys, numeric
    means, then the rest, each in input order.

    With ``split`` the means and the first values are two aggregates over
    the same rows, joined on the keys they are both partitioned by: the
    means run as a code-generated hash aggregate, and only the keys, the
    page number and the non-numeric columns go through the sort-based
    aggregate that ``min_by`` over text needs. The input is then read twice
    (each time only the columns that side needs), so split only inputs that
    are cheap to read again, such as table scans.
    """
    page = page_column(enriched)
    numeric, other = _split_columns(enriched, keys)
    rows = enriched.where(_all_not_null(keys))
    group = [q(k) for k in keys]
    means = [F.avg(clean(enriched, c)).alias(c) for c in numeric]
    firsts = [first_non_null(enriched, c, page) for c in other]
    if not split or not numeric or not other:
        return rows.groupBy(*group).agg(*means, *firsts)
    narrow = rows.select(*group, *([q(page)] if page else []), *[q(c) for c in other])
    joined = rows.groupBy(*group).agg(*means).join(narrow.groupBy(*group).agg(*firsts), list(keys))
    return joined.select(*[q(c) for c in (*keys, *numeric, *other)])


def _all_not_null(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & q(k).isNotNull()
    return cond


def rollup_pages_with_metadata(pages: DataFrame, meta: DataFrame) -> DataFrame:
    """The document table of :func:`rollup_documents` over :func:`enrich_pages`,
    computed without copying metadata onto every page.

    Every page of a document matches the same metadata rows, so the join
    repeats all of a document's pages equally. Means are therefore unchanged
    by aggregating each side on its own, and the first non-null metadata value
    (by page, then value) is the smallest non-null value among the document's
    metadata rows. Both sides are reduced to one row per key (partial
    aggregation absorbs a hot document) and then joined on partitionings that
    already match, so long abstracts never enter the page-level aggregate.
    """
    pages = page_key(pages)
    meta = metadata_key(meta)
    pages, meta = _suffix_clashes(pages, meta, KEYS)
    page_docs = rollup_documents(pages, split=True)
    meta_docs = rollup_documents(meta.drop(*[c for c in PAGE_COLUMNS if c in meta.columns]), split=True)
    page_numeric, page_other = _split_columns(pages, KEYS)
    meta_numeric, meta_other = _split_columns(meta, KEYS)
    joined = page_docs.join(meta_docs, list(KEYS), "left")
    return joined.select(*[q(c) for c in (*KEYS, *page_numeric, *meta_numeric, *page_other, *meta_other)])


def list_disciplines(df: DataFrame) -> DataFrame:
    """Distinct non-null disciplines in binary string order."""
    return df.select("discipline").where(F.col("discipline").isNotNull()).distinct().orderBy("discipline")


def score_bounds(docs: DataFrame, score: str | None = None) -> DataFrame:
    """Smallest and largest non-null value of one document score (``lo``, ``hi``)."""
    score = score or default_document_score(docs)
    s = null_if_nan(q(score))
    return docs.agg(F.min(s).cast("double").alias("lo"), F.max(s).cast("double").alias("hi"))


def page_bounds(pages: DataFrame) -> DataFrame:
    """Smallest and largest page number; both 1 when every page number is null."""
    page = page_column(pages)
    if page is None:
        raise ValueError("pages have no page_num or page_number column")
    p = q(page)
    return pages.agg(
        F.coalesce(F.min(p), F.lit(1)).cast("int").alias("lo"),
        F.coalesce(F.max(p), F.lit(1)).cast("int").alias("hi"),
    )


def document_summary(docs: DataFrame, score: str | None = None) -> DataFrame:
    """Documents, unweighted mean of the document score, distinct disciplines."""
    score = score or default_document_score(docs)
    return docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg(null_if_nan(q(score))).alias("average_score"),
        F.countDistinct("discipline").alias("disciplines"),
    )


def page_summary(pages: DataFrame, score: str | None = None) -> DataFrame:
    """Pages, page-weighted mean of the default page score, distinct filenames."""
    score = score or default_page_score(pages)
    return pages.agg(
        F.count(F.lit(1)).alias("pages"),
        F.avg(null_if_nan(q(score))).alias("average_score"),
        F.countDistinct("filename").alias("files"),
    )


def score_histogram(pages: DataFrame, scores=None, bins: int = 20) -> DataFrame:
    """Page counts per equal-width bin on [0, 1] for the first three overall scores.

    ``bin = floor(bins * x)`` with 1.0 in the last bin. Null, NaN and
    out-of-range values are dropped and empty bins omitted.
    """
    scores = list(scores) if scores is not None else overall_columns(pages)[:3]
    long = pages.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("score_column"), q(c).cast("double").alias("x")) for c in scores])).alias("s")
    ).select("s.score_column", "s.x")
    valid = long.where(F.col("x").isNotNull() & ~F.isnan("x") & F.col("x").between(0.0, 1.0))
    binned = valid.select("score_column", F.least(F.floor(F.col("x") * bins), F.lit(bins - 1)).cast("int").alias("bin"))
    return (
        binned.groupBy("score_column", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "score_column",
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("bin_lo"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_hi"),
            "count",
        )
    )


def score_by_discipline(pages: DataFrame, score: str | None = None) -> DataFrame:
    """Per non-null discipline: mean of non-null scores and how many there are."""
    score = score or default_page_score(pages)
    s = null_if_nan(q(score))
    return (
        pages.where(F.col("discipline").isNotNull())
        .groupBy("discipline")
        .agg(F.avg(s).alias("average_score"), F.count(s).alias("count"))
    )


def score_by_page_number(pages: DataFrame, score: str | None = None, min_count: int = 5) -> DataFrame:
    """Per page number with at least ``min_count`` non-null scores: their mean and count."""
    score = score or default_page_score(pages)
    page = page_column(pages)
    if page is None:
        raise ValueError("pages have no page_num or page_number column")
    s = null_if_nan(q(score))
    return (
        pages.where(q(page).isNotNull())
        .groupBy(q(page).alias("page_number"))
        .agg(F.avg(s).alias("average_score"), F.count(s).alias("count"))
        .where(F.col("count") >= min_count)
    )
