"""Mix sources to target sizes by entropy balancing.

Each document gets a rate between 0 and 2 copies. Among all rates that give every
source its target number of words, entropy balancing takes those closest to one
copy each: the odds of a document's rate are exponentially tilted by its size,
with one multiplier per source. The multipliers solve a convex dual problem by
Newton steps, each a distributed sum over distinct sizes. Systematic rounding
turns rates into whole copies, and a few documents per source then move by one
copy to close the remaining gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.frames import documents, word_count

MOST_COPIES = 2
# Documents whose rounding shares one sorted run; larger groups of equal size are split.
RUN_DOCUMENTS = 10_000
SIZE_PARTS = 16


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total_percent: int = 150
) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``total_percent`` of all words. A target stops at twice its source's size
    and the excess is shared again by weight until no target is above. The
    table has one narrow row per source, so one task can order it.
    """
    whole = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    # Sources reach their limit in order of size per weight. ``level`` is the
    # share per unit of weight if exactly the sources before this one are full.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    full_words = MOST_COPIES * F.coalesce(F.sum("source_size").over(filling), F.lit(0))
    full_weight = F.coalesce(F.sum("weight").over(filling), F.lit(0))
    level = (F.sum("source_size").over(whole) * (total_percent / 100) - full_words) / (
        F.sum("weight").over(whole) - full_weight
    )
    limit = MOST_COPIES * F.col("source_size")
    return (
        sources.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(limit > F.col("level") * F.col("weight"), F.col("level"))).over(whole))
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit)))
        .drop("place", "weight", "level")
    )


def _rate(tilt: Column, relative_size: Column) -> Column:
    """Copies of a document: the most there can be, times the tilted odds' probability."""
    exponent = F.greatest(F.least(tilt * relative_size, F.lit(500.0)), F.lit(-500.0))
    return MOST_COPIES / (1 + F.exp(-exponent))


def balance(histogram: DataFrame, targets: DataFrame, steps: int = 16, checkpoint_every: int = 4) -> DataFrame:
    """Solve the dual problem; returns ``source_key``, ``mean_size`` and ``tilt``.

    ``histogram`` has ``source_key``, ``size`` and the number ``n`` of documents
    of that size; ``targets`` has ``source_key``, ``source_size`` and ``target``.
    Newton steps that leave the bracket around the solution are replaced by its
    middle, so they converge from any start.
    """
    state = (
        histogram.groupBy("source_key")
        .agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size"))
        .join(targets.select("source_key", "target"), "source_key")
        .select("*", F.lit(0.0).alias("tilt"), F.lit(-4096.0).alias("low"), F.lit(4096.0).alias("high"))
    )
    relative, rate = F.col("size") / F.col("mean_size"), _rate(F.col("tilt"), F.col("size") / F.col("mean_size"))
    words = F.col("size") * F.col("n")
    # A source's sizes are dealt out, so that no task sums a whole source.
    part = F.pmod(F.xxhash64("size"), F.lit(SIZE_PARTS)).cast("int")
    histogram = histogram.withColumn("part", part)
    parts = F.explode(F.sequence(F.lit(0), F.lit(SIZE_PARTS - 1))).alias("part")
    for step in range(1, steps + 1):
        sums = (
            histogram.join(state.select("*", parts), ["source_key", "part"])
            .groupBy("source_key", "mean_size", "target", "tilt", "low", "high")
            .agg(
                (F.sum(words * rate) - F.col("target")).alias("gap"),
                F.sum(words * relative * rate * (1 - rate / MOST_COPIES)).alias("slope"),
            )
        )
        bracket = sums.withColumn("low", F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low"))).withColumn(
            "high", F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high"))
        )
        newton = F.when(F.col("slope") > 0, F.col("tilt") - F.col("gap") / F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        middle = (F.col("low") + F.col("high")) / 2
        tilt = F.when(F.col("gap") == 0, F.col("tilt")).when(inside, newton).otherwise(middle)
        state = bracket.select("source_key", "mean_size", "target", tilt.alias("tilt"), "low", "high")
        if step % checkpoint_every == 0:
            state = state.checkpoint()
    return state.select("source_key", "mean_size", "tilt")


def _close_gaps(rounded: DataFrame) -> DataFrame:
    """Rows (``row``, ``change``) that move by one copy so that sources meet their targets.

    Candidates are a few documents of each power-of-two size class, so their
    number per source is bounded; from the largest down, those that fit the gap are taken.
    """
    gaps = rounded.groupBy("source_key").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    grows = F.col("gap") > 0
    movable = rounded.where("size > 0").join(gaps, "source_key").where(
        F.when(grows, F.col("copies") < MOST_COPIES).otherwise(F.col("copies") > 0)
    )
    picks = [F.max_by(F.struct("size", "draw", "row"), F.struct(F.xxhash64("draw", F.lit(i)), "row")) for i in range(3)]
    candidates = (
        movable.groupBy("source_key", "gap", F.floor(F.log2("size")).alias("size_class"))
        .agg(F.array_distinct(F.array(*picks)).alias("picks"))
        .groupBy("source_key", "gap")
        .agg(F.sort_array(F.flatten(F.collect_list("picks")), asc=False).alias("picks"))
    )
    chosen = F.aggregate(
        "picks",
        F.struct(F.abs("gap").alias("left"), F.expr("cast(array() as array<bigint>)").alias("rows")),
        lambda seen, pick: F.when(
            pick["size"] <= seen["left"],
            F.struct(
                (seen["left"] - pick["size"]).alias("left"), F.concat(seen["rows"], F.array(pick["row"])).alias("rows")
            ),
        ).otherwise(seen),
        lambda seen: seen["rows"],
    )
    return candidates.select(F.when(grows, 1).otherwise(-1).alias("change"), F.explode(chosen).alias("row"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    total_percent: int = 150,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Choose how many copies of each document a mix takes.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (of its
    source), ``rate`` (before rounding) and ``copies`` (0, 1 or 2).

    A null source is a source of its own. Null and empty texts have size 0 and
    no copies. Repeated rows and ids are separate documents. The choice depends
    on hashes of ids and texts, so reruns agree, however the input is split; among
    documents alike in both, any may get the copies.
    """
    key = F.when(F.col(source_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source_col)))
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        key.alias("source_key"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        # Decides what rounding does to a document, alike for every split of the input.
        F.xxhash64(id_col, text_col).alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    histogram = sized.groupBy("source_key", "size").agg(F.count("*").alias("n"))
    sources = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, total_percent).drop("source").checkpoint()
    tilts = balance(histogram.where("size > 0"), targets)

    # All documents of a cell (source and size) have the same rate. Cells in
    # order of size share one running total, so rounding errors cancel.
    by_size = Window.partitionBy("source_key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        histogram.join(targets, "source_key")
        .join(tilts, "source_key", "left")
        .withColumn(
            "rate",
            F.when(F.col("size") == 0, 0.0)
            .when(F.col("target") >= MOST_COPIES * F.col("source_size"), float(MOST_COPIES))
            .otherwise(_rate(F.col("tilt"), F.col("size") / F.col("mean_size"))),
        )
        .withColumn("start", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(by_size), F.lit(0.0)))
        .withColumn("runs", F.ceil(F.col("n") / RUN_DOCUMENTS))
        .drop("tilt", "mean_size", "n")
    )
    run = F.pmod("draw", F.col("runs"))
    in_run = Window.partitionBy("source_key", "size", "run").orderBy("draw", "row")
    place = F.row_number().over(in_run)
    offset = F.col("start") - F.floor("start")
    rounded = (
        sized.join(cells, ["source_key", "size"])
        .withColumn("run", run)
        .withColumn("place", place)
        .withColumn(
            "copies",
            F.floor(offset + F.col("place") * F.col("rate")) - F.floor(offset + (F.col("place") - 1) * F.col("rate")),
        )
        .drop("run", "place", "start", "runs")
        .checkpoint()
    )
    copies = F.col("copies") + F.coalesce(F.col("change"), F.lit(0))
    return rounded.join(_close_gaps(rounded), "row", "left").select(
        F.col("doc_id").alias(id_col),
        "size",
        "source_size",
        "target",
        "rate",
        copies.cast("bigint").alias("copies"),
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mix_sources(documents(spark, tables_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate"
    )
