"""Comparisons between extraction tools over the page and document tables.

Most reports first turn each page into one row per tool (a generator in the
scan's stage) and then aggregate. Aggregates over a handful of groups (one per
tool or tool pair) are combined map-side, so the shuffle carries one row per
group and partition however skewed the pages are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.columns import CRITERIA, TOOLS, clean, criterion_column, overall_column, q, tools_present


def tool_rows(pages: DataFrame, keys, tools=TOOLS, criteria: bool = False) -> DataFrame:
    """One row per input row and tool: ``keys``, ``tool``, ``tool_order``, ``overall`` (NaN as null)
    and, with ``criteria``, the five criterion scores under their criterion names."""
    structs = []
    for i, t in enumerate(tools):
        members = [F.lit(t).alias("tool"), F.lit(i).alias("tool_order"), clean(pages, overall_column(t)).cast("double").alias("overall")]
        if criteria:
            members += [
                (clean(pages, criterion_column(c, t)) if criterion_column(c, t) in pages.columns else F.lit(None))
                .cast("double")
                .alias(c)
                for c in CRITERIA
            ]
        structs.append(F.struct(*members))
    return pages.select(*[q(k) for k in keys], F.inline(F.array(*structs)))


def tool_leaderboard(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """Per tool: scored pages, mean overall, mean of each criterion, documents, rank.

    ``rank`` is 1 plus the number of tools with a strictly higher mean overall;
    it is computed over the aggregated rows, one per tool.
    """
    long = tool_rows(pages, ["filename"], tools_present(pages, tools), criteria=True)
    board = long.groupBy("tool", "tool_order").agg(
        F.count("overall").alias("pages"),
        F.avg("overall").alias("mean_overall"),
        *[F.avg(c).alias(f"mean_{c}") for c in CRITERIA],
        F.countDistinct(F.when(F.col("overall").isNotNull(), F.col("filename"))).alias("documents"),
    )
    rank = F.rank().over(Window.orderBy(F.col("mean_overall").desc_nulls_last())).cast("int")
    return board.select(
        "tool", "pages", "mean_overall", *[f"mean_{c}" for c in CRITERIA], "documents", rank.alias("rank")
    )


def tool_discipline_matrix(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """Per non-null discipline and tool: scored pages and mean overall (null when none)."""
    long = tool_rows(pages.where(F.col("discipline").isNotNull()), ["discipline"], tools_present(pages, tools))
    return long.groupBy("discipline", "tool").agg(
        F.count("overall").alias("pages"), F.avg("overall").alias("mean_overall")
    )


def discipline_tool_ranking(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """Tools ranked within each discipline by mean overall page score.

    Only tools with at least one score in the discipline get a row; ``rank``
    is 1 plus the number of tools there with a strictly higher mean.
    """
    matrix = tool_discipline_matrix(pages, tools).where(F.col("pages") > 0)
    rank = F.rank().over(Window.partitionBy("discipline").orderBy(F.col("mean_overall").desc())).cast("int")
    return matrix.select("discipline", "tool", "mean_overall", rank.alias("rank"))


def pairwise_tool_wins(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """For each ordered pair of tools: pages both scored, wins, ties, losses, win rate."""
    tools = tools_present(pages, tools)
    pairs = []
    for a in tools:
        for b in tools:
            if a != b:
                pairs.append(
                    F.struct(
                        F.lit(a).alias("tool_a"),
                        F.lit(b).alias("tool_b"),
                        clean(pages, overall_column(a)).alias("a"),
                        clean(pages, overall_column(b)).alias("b"),
                    )
                )
    long = pages.select(F.inline(F.array(*pairs)))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    counts = long.groupBy("tool_a", "tool_b").agg(
        F.sum(F.when(both, 1).otherwise(0)).cast("long").alias("pages"),
        F.sum(F.when(both & (F.col("a") > F.col("b")), 1).otherwise(0)).cast("long").alias("wins"),
        F.sum(F.when(both & (F.col("a") == F.col("b")), 1).otherwise(0)).cast("long").alias("ties"),
    )
    return counts.select(
        "tool_a",
        "tool_b",
        "pages",
        "wins",
        "ties",
        (F.col("pages") - F.col("wins") - F.col("ties")).alias("losses"),
        F.when(F.col("pages") > 0, F.col("wins") / F.col("pages")).alias("win_rate"),
    )


def tool_agreement_correlation(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """Pearson correlation of overall scores for each unordered tool pair.

    Null when fewer than two pages have both scores or a variance is zero.
    """
    tools = tools_present(pages, tools)
    pairs = []
    for i, a in enumerate(tools):
        for b in tools[i + 1 :]:
            pairs.append(
                F.struct(
                    F.lit(a).alias("tool_a"),
                    F.lit(b).alias("tool_b"),
                    clean(pages, overall_column(a)).alias("a"),
                    clean(pages, overall_column(b)).alias("b"),
                )
            )
    long = pages.select(F.inline(F.array(*pairs)))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    stats = long.groupBy("tool_a", "tool_b").agg(
        F.count(F.when(both, 1)).alias("pages"),
        F.corr(F.when(both, F.col("a")), F.when(both, F.col("b"))).alias("r"),
        F.var_pop(F.when(both, F.col("a"))).alias("va"),
        F.var_pop(F.when(both, F.col("b"))).alias("vb"),
    )
    ok = (F.col("pages") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0)
    return stats.select("tool_a", "tool_b", F.col("pages").cast("long").alias("pages"), F.when(ok, F.col("r")).alias("correlation"))


def _ranked_tools(docs: DataFrame, tools) -> Column:
    """Non-null (rounded, -order, tool, score) structs of a document, best first.

    Scores are compared at 9 decimals: equal means reached by different sums
    differ in their last bits.
    """
    entries = F.array(
        *[
            F.struct(
                F.round(clean(docs, overall_column(t)), 9).alias("rounded"),
                F.lit(-i).alias("neg_order"),
                F.lit(t).alias("tool"),
                clean(docs, overall_column(t)).alias("score"),
            )
            for i, t in enumerate(tools)
        ]
    )
    present = F.filter(entries, lambda e: e.getField("score").isNotNull())
    return F.sort_array(present, asc=False)


def best_tool_per_document(docs: DataFrame, tools=TOOLS) -> DataFrame:
    """Per document: the tool with the highest mean overall score and its margin over the next.

    Ties go to the earlier tool; the margin is 0 on a tie and null when only
    one tool has a score.
    """
    ranked = docs.select("filename", "discipline", _ranked_tools(docs, tools_present(docs, tools)).alias("r"))
    first, second = F.col("r").getItem(0), F.col("r").getItem(1)
    return ranked.where(F.size("r") > 0).select(
        "filename",
        "discipline",
        first.getField("tool").alias("best_tool"),
        first.getField("score").alias("best_score"),
        F.when(F.size("r") < 2, None)
        .when(first.getField("rounded") == second.getField("rounded"), 0.0)
        .otherwise(first.getField("score") - second.getField("score"))
        .alias("margin"),
    )


def tool_disagreement(docs: DataFrame, tools=TOOLS) -> DataFrame:
    """Per document with two or more tool scores: spread (best minus worst), best and worst tool.

    Ties go to the earlier tool for both best and worst.
    """
    tools = tools_present(docs, tools)
    entries = F.array(
        *[
            F.struct(
                F.round(clean(docs, overall_column(t)), 9).alias("rounded"),
                F.lit(i).alias("order"),
                F.lit(t).alias("tool"),
                clean(docs, overall_column(t)).alias("score"),
            )
            for i, t in enumerate(tools)
        ]
    )
    worst = F.sort_array(F.filter(entries, lambda e: e.getField("score").isNotNull())).getItem(0)
    ranked = docs.select("filename", "discipline", _ranked_tools(docs, tools).alias("r"), worst.alias("w"))
    return ranked.where(F.size("r") >= 2).select(
        "filename",
        "discipline",
        (F.col("r").getItem(0).getField("score") - F.col("w").getField("score")).alias("spread"),
        F.col("r").getItem(0).getField("tool").alias("best_tool"),
        F.col("w").getField("tool").alias("worst_tool"),
    )


def tool_disagreement_top_documents(docs: DataFrame, tools=TOOLS, top: int = 100) -> DataFrame:
    """The ``top`` documents with the largest spread, ranked 1..top.

    Ordered by spread descending, then filename and discipline. Spreads are
    compared at 9 decimals, so that means summed in another order cannot swap
    documents whose spreads are equal. The top-k is taken per partition before
    the merge; the ranking runs over at most ``top`` rows.
    """
    order = [F.round("spread", 9).desc(), F.col("filename").asc(), F.col("discipline").asc()]
    best = tool_disagreement(docs, tools).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "filename",
        "discipline",
        "spread",
        "best_tool",
        "worst_tool",
    )


def worst_pages_per_tool(pages: DataFrame, tools=TOOLS, top: int = 20) -> DataFrame:
    """The ``top`` lowest-scoring pages of each tool.

    Ordered by score, then filename, discipline, page_num and scored_at
    (nulls last). ``row_number() <= top`` over a per-tool window lets Spark
    keep only the best ``top`` rows per tool in each partition before the
    shuffle, so no task ever sorts a whole tool's pages.
    """
    long = tool_rows(pages, ["filename", "discipline", "page_num", "scored_at"], tools_present(pages, tools))
    scored = long.where(F.col("overall").isNotNull())
    order = [
        F.col("overall").asc(),
        F.col("filename").asc_nulls_last(),
        F.col("discipline").asc_nulls_last(),
        F.col("page_num").asc_nulls_last(),
        F.col("scored_at").asc_nulls_last(),
    ]
    rank = F.row_number().over(Window.partitionBy("tool").orderBy(*order))
    return (
        scored.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= top)
        .select("tool", "rank", "filename", "discipline", "page_num", F.col("overall").alias("overall_score"))
    )


def page_position_profile(pages: DataFrame, tools=TOOLS, length_pages: DataFrame | None = None) -> DataFrame:
    """Mean overall score per tool and decile of relative page position.

    A document's length is its largest page number per (filename,
    discipline); ``decile = floor(10 * (page_num - 1) / length)``. Lengths
    are an aggregate joined back on the document key rather than a window, so
    a very long document is split across tasks by adaptive skew handling
    instead of landing in one window partition. ``length_pages`` may supply
    cheaper rows with the same page numbers per document (for example the
    pages before a metadata join, which only repeats rows).
    """
    pages = pages.where(F.col("page_num").isNotNull())
    source = pages if length_pages is None else length_pages.where(F.col("page_num").isNotNull())
    lengths = source.groupBy(F.col("filename").alias("__f"), F.col("discipline").alias("__d")).agg(
        F.max("page_num").alias("__n")
    )
    cond = pages["filename"].eqNullSafe(lengths["__f"]) & pages["discipline"].eqNullSafe(lengths["__d"])
    positioned = pages.join(lengths, cond, "inner").withColumn(
        "decile", F.floor(F.lit(10) * (F.col("page_num") - 1) / F.col("__n")).cast("int")
    )
    long = tool_rows(positioned, ["decile"], tools_present(pages, tools))
    return (
        long.groupBy("tool", "decile")
        .agg(F.count("overall").alias("pages"), F.avg("overall").alias("mean_overall"))
        .where(F.col("pages") > 0)
    )


def approx_score_quantiles(pages: DataFrame, quantiles=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000, tools=TOOLS) -> DataFrame:
    """Approximate quantiles of each tool's overall page score.

    ``percentile_approx`` keeps a mergeable summary per partition, so the cost
    is one small sketch per tool and partition. With ``accuracy`` 10000 the
    rank error is at most n / 10000.
    """
    long = tool_rows(pages, [], tools_present(pages, tools)).where(F.col("overall").isNotNull())
    qs = F.array(*[F.lit(float(x)) for x in quantiles])
    sketch = long.groupBy("tool").agg(F.percentile_approx("overall", qs, accuracy).alias("values"))
    return sketch.select(
        "tool",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))),
    ).select("tool", F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value"))


def approx_distinct_documents(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null filenames per non-null discipline (HyperLogLog++)."""
    return (
        pages.where(F.col("discipline").isNotNull())
        .groupBy("discipline")
        .agg(F.approx_count_distinct("filename", rsd).cast("double").alias("files_estimate"))
    )


def judge_drift_weekly(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """Mean overall page score per tool and week of score time (weeks start on Monday, UTC).

    A judge whose scores move from week to week for the same tools shows
    up here; only weeks with at least one score of the tool give a row.
    """
    tools = tools_present(pages, tools)
    weeks = pages.where(F.col("scored_at").isNotNull()).withColumn("week_start", F.date_trunc("week", "scored_at"))
    long = tool_rows(weeks, ["week_start"], tools)
    return (
        long.groupBy("tool", "week_start")
        .agg(F.count("overall").alias("pages"), F.avg("overall").alias("mean_overall"))
        .where(F.col("pages") > 0)
    )


def criterion_correlation(pages: DataFrame, tools=TOOLS) -> DataFrame:
    """Pearson correlation between each pair of a tool's criterion scores over pages.

    One row per tool and unordered pair of criteria (in criterion order):
    pages with both scores present (NaN as null) and their correlation, null
    when fewer than two pages or a variance is zero. Criteria the judge
    scores independently correlate weakly.
    """
    pairs = []
    for t in tools_present(pages, tools):
        for i, a in enumerate(CRITERIA):
            for b in CRITERIA[i + 1 :]:
                ca, cb = criterion_column(a, t), criterion_column(b, t)
                if ca in pages.columns and cb in pages.columns:
                    pairs.append(
                        F.struct(
                            F.lit(t).alias("tool"),
                            F.lit(a).alias("criterion_a"),
                            F.lit(b).alias("criterion_b"),
                            clean(pages, ca).alias("x"),
                            clean(pages, cb).alias("y"),
                        )
                    )
    long = pages.select(F.inline(F.array(*pairs)))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    stats = long.groupBy("tool", "criterion_a", "criterion_b").agg(
        F.count(F.when(both, 1)).alias("pages"),
        F.corr(F.when(both, F.col("x")), F.when(both, F.col("y"))).alias("r"),
        F.var_pop(F.when(both, F.col("x"))).alias("vx"),
        F.var_pop(F.when(both, F.col("y"))).alias("vy"),
    )
    ok = (F.col("pages") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select("tool", "criterion_a", "criterion_b", "pages", F.when(ok, F.col("r")).alias("correlation"))
