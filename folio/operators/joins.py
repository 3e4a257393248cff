"""Joins between page scores, metadata and the extracted-file trees.

No join here forces a broadcast: metadata, text and PDF listings all grow
with the corpus. Spark broadcasts a side on its own when the measured size is
under ``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both
sides on the key, and adaptive execution splits a skewed key (one document
may hold a large share of all pages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import TOOLS, q
from folio.operators.keys import metadata_key, page_key

_M = "__meta_"

# Repeated metadata keys are sent to every task up to this size, and shuffled beyond it.
MAX_BROADCAST_BYTES = 64 << 20


def _suffix_clashes(pages: DataFrame, meta: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """Give columns present on both sides (other than the keys) ``_x`` / ``_y``."""
    clash = (set(pages.columns) & set(meta.columns)) - set(keys)
    if clash:
        pages = pages.select(*[q(c).alias(c + "_x" if c in clash else c) for c in pages.columns])
        meta = meta.select(*[q(c).alias(c + "_y" if c in clash else c) for c in meta.columns])
    return pages, meta


def enrich_pages(pages: DataFrame, meta: DataFrame) -> DataFrame:
    """Left outer join of page scores to metadata on (filename, discipline).

    Keys are derived first (:func:`page_key`, :func:`metadata_key`). A null
    discipline matches a null discipline; a null filename never matches.
    Repeated or colliding metadata rows repeat the page. Output columns: the
    page columns, ``filename``, then the metadata columns except the keys.
    """
    pages = page_key(pages)
    meta = metadata_key(meta)
    if "discipline" not in pages.columns or "discipline" not in meta.columns:
        raise ValueError("both tables need a 'discipline' column")
    pages, meta = _suffix_clashes(pages, meta, ("filename", "discipline"))
    meta_cols = [c for c in meta.columns if c not in ("filename", "discipline")]
    right = meta.select(
        F.col("filename").alias(_M + "filename"),
        F.col("discipline").alias(_M + "discipline"),
        *[q(c) for c in meta_cols],
    )
    cond = (pages["filename"] == right[_M + "filename"]) & pages["discipline"].eqNullSafe(right[_M + "discipline"])
    joined = pages.join(right, cond, "left")
    return joined.select(*[pages[c] for c in pages.columns], *[right[c] for c in meta_cols])


def repeat_pages(pages: DataFrame, meta: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Each page row as often as :func:`enrich_pages` returns it, without the columns of metadata.

    Only keys that metadata holds twice or more change anything. They are measured
    first, with one aggregate of metadata: without any, the pages stay as they are;
    if few, pages meet them without a shuffle.
    """
    pages = page_key(pages)
    keys = metadata_key(meta).where(F.col("filename").isNotNull())
    repeated = (
        keys.groupBy(F.col("filename").alias(_M + "filename"), F.col("discipline").alias(_M + "discipline"))
        .count()
        .where(F.col("count") > 1)
    )
    row_bytes = F.octet_length(_M + "filename") + F.coalesce(F.octet_length(_M + "discipline"), F.lit(0)) + 64
    size = repeated.agg(F.sum(row_bytes * F.col("count"))).first()[0]
    if size is None:
        return pages
    right = repeated.select(
        _M + "filename", _M + "discipline", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("count"))).alias("copy")
    ).drop("copy")
    if size <= max_broadcast_bytes:
        right = F.broadcast(right)
    same = (pages["filename"] == right[_M + "filename"]) & pages["discipline"].eqNullSafe(right[_M + "discipline"])
    return pages.join(right, same, "left").select(*[pages[c] for c in pages.columns])


def pages_of_documents(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Pages whose filename belongs to some document, on filename alone.

    A left semi join: each page appears at most as often as in ``pages``, and
    a page filed under another discipline of a kept file is kept too.
    """
    keys = docs.select(F.col("filename").alias(_M + "filename")).where(F.col(_M + "filename").isNotNull())
    return pages.join(keys, pages["filename"] == keys[_M + "filename"], "left_semi")


def attach_markdown(rows: DataFrame, texts: DataFrame, tools=TOOLS) -> DataFrame:
    """One row per input row and tool, with that tool's text if it exists.

    ``texts`` comes from :func:`folio.sources.files.scan_markdown`. Text that is
    empty or failed to decode counts as missing: ``has_markdown`` is false and
    ``content`` null.
    """
    tool_rows = rows.select("filename", "discipline").withColumn(
        "tool", F.explode(F.array(*[F.lit(t) for t in tools]))
    )
    usable = texts.where(F.length("content") > 0).select(
        F.col("tool").alias(_M + "tool"),
        F.col("discipline").alias(_M + "discipline"),
        F.col("filename").alias(_M + "filename"),
        F.col("content"),
    )
    cond = (
        (tool_rows["tool"] == usable[_M + "tool"])
        & (tool_rows["discipline"] == usable[_M + "discipline"])
        & (tool_rows["filename"] == usable[_M + "filename"])
    )
    joined = tool_rows.join(usable, cond, "left")
    return joined.select(
        tool_rows["filename"],
        tool_rows["discipline"],
        tool_rows["tool"],
        usable[_M + "tool"].isNotNull().alias("has_markdown"),
        usable["content"],
    )


def attach_pdf(rows: DataFrame, pdfs: DataFrame) -> DataFrame:
    """Add ``pdf_path`` and ``has_pdf`` to each row from a PDF listing.

    ``pdfs`` comes from :func:`folio.sources.files.scan_pdfs`; empty files
    count as missing. Without a discipline column the discipline 'Unknown' is
    looked up.
    """
    if "discipline" not in rows.columns:
        rows = rows.withColumn("discipline", F.lit("Unknown"))
    # The path is built from (discipline, filename), so each key has one file.
    present = pdfs.where(F.col("length") > 0).select(
        F.col("discipline").alias(_M + "discipline"),
        F.col("filename").alias(_M + "filename"),
        F.col("path").alias("pdf_path"),
    )
    cond = (rows["discipline"] == present[_M + "discipline"]) & (rows["filename"] == present[_M + "filename"])
    joined = rows.join(present, cond, "left")
    return joined.select(
        *[rows[c] for c in rows.columns],
        present["pdf_path"],
        present["pdf_path"].isNotNull().alias("has_pdf"),
    )
