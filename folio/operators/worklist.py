"""Pages that the judge has still to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.columns import TOOLS, clean, overall_column

BLOCK_PAGES = 4096


def judging_worklist(pages: DataFrame, tools=TOOLS, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """Unbroken runs of pages without a tool's overall score, per document and tool.

    A document is an id without surrounding spaces; its pages run from 1 to the
    greatest page number seen. Judged pages are gathered in blocks of
    ``block_pages`` numbers, each compared with the last judged page before it, so
    that a document of very many pages is spread over tasks.
    """
    known = pages.where(F.col("pdf_id").isNotNull() & (F.col("page_num") >= 1)).select(
        F.trim("pdf_id").alias("pdf_id"),
        F.col("page_num").cast("bigint").alias("page"),
        F.array_compact(F.array(*[F.when(clean(pages, overall_column(t)).isNotNull(), F.lit(t)) for t in tools])).alias("judged"),
    )
    # A page after the last one closes the final run of every tool.
    ends = known.groupBy("pdf_id").agg((F.max("page") + 1).alias("page"), F.array(*map(F.lit, tools)).alias("judged"))
    judged = known.unionByName(ends).select("pdf_id", F.explode("judged").alias("tool"), "page")
    blocks = judged.groupBy("pdf_id", "tool", F.floor(F.col("page") / block_pages).alias("block")).agg(
        F.sort_array(F.collect_set("page")).alias("found")
    )
    before = F.lag(F.array_max("found"), 1, 0).over(Window.partitionBy("pdf_id", "tool").orderBy("block"))
    steps = F.arrays_zip(F.concat(F.array("before"), F.col("found")).alias("before"), F.col("found").alias("page"))
    gaps = (
        blocks.withColumn("before", before)
        .select("pdf_id", "tool", F.explode(steps).alias("step"))
        .select("pdf_id", "tool", F.col("step.before").alias("before"), F.col("step.page").alias("page"))
        .where("page - before > 1")
    )
    return gaps.select(
        "pdf_id",
        "tool",
        (F.col("before") + 1).cast("int").alias("first_page"),
        (F.col("page") - 1).cast("int").alias("last_page"),
        (F.col("page") - F.col("before") - 1).alias("pages"),
    )
