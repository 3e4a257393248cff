"""Homomorphic fingerprints of documents as multisets of paragraphs.

Every paragraph (long ones cut at sentence ends) is hashed to a wide vector of
small signed numbers, and a document's fingerprint is the sum of its paragraphs'
vectors modulo 2^32 per lane. The order of paragraphs doesn't matter, equal
multisets have equal fingerprints, and a paragraph can be added or removed by
adding or subtracting its vector. As the lanes are random projections, the angle
between two fingerprints estimates how many paragraphs the texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.frames import documents

LANES = 64
MODULUS = 1 << 32
HEX_DIGITS = 8


def paragraphs(text: Column) -> Column:
    """Non-empty paragraphs of a text, cut after sentence ends; an empty text is one empty paragraph."""
    parts = F.filter(F.split(text, r"\n|(?<=[.!?]) "), lambda part: part != "")
    return F.when(F.size(parts) > 0, parts).otherwise(F.array(F.lit("")))


def lanes_of(hashes: Column) -> Column:
    """Sum of the vectors of hashed paragraphs: per lane, signed 16-bit numbers."""

    def lane_sums(bound: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(LANES - 1)),
            lambda lane: F.aggregate(
                bound,
                F.lit(0).cast("bigint"),
                lambda total, paragraph: total + F.shiftright(F.xxhash64(paragraph, lane), 48),
            ),
        )

    # Binding the hashes to a variable keeps them from being worked out for every lane.
    return F.get(F.transform(F.array(hashes), lane_sums), F.lit(0))


def fingerprint_text(lanes: Column) -> Column:
    """Lanes modulo 2^32 as hexadecimal text."""
    digits = F.transform(lanes, lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(MODULUS))), HEX_DIGITS, "0"))
    return F.array_join(digits, "")


def lanes_from_text(fingerprint: Column) -> Column:
    """The signed lanes that a fingerprint text stands for."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(LANES - 1)),
        lambda lane: F.pmod(
            F.conv(F.substring(fingerprint, lane * HEX_DIGITS + 1, F.lit(HEX_DIGITS)), 16, 10).cast("bigint")
            + MODULUS // 2,
            F.lit(MODULUS),
        )
        - MODULUS // 2,
    )


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Lanes after inserting (``sign`` 1) or deleting (-1) the paragraphs that ``b`` sums up."""
    return F.zip_with(a, b, lambda x, y: x + sign * y)


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two lane vectors, from 0 to 1; 1 for equal ones."""

    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    size = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(size > 0, dot(a, b) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def with_next_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pair every document with the next by descending id (after the last comes the first).

    Returns the id, ``text`` and ``next_text``, both without nulls. Texts cross
    one shuffle: ids are cut into ranges of similar size, each sorted by itself,
    and the first document of each range is copied to the end of the range
    before it. Null ids come last; rows with equal ids are ordered by a hash of
    their text.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(lowest)).alias("place"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    shares = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx("place", F.array(*map(F.lit, shares)), 100 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))
    # The number of cuts at or above a row's id: range 0 has the highest ids.
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut >= F.col("place"))) if cuts else F.lit(0)
    rows = rows.withColumn("part", part).withColumn("tie", F.xxhash64("text"))

    heads = rows.groupBy("part").agg(F.max(F.struct("place", "tie")).alias("head"))
    parts = heads.select("part").sort("part").collect()
    numbers = [row["part"] for row in parts]
    before = F.create_map(*[F.lit(x) for pair in zip(numbers, numbers[-1:] + numbers[:-1]) for x in pair]) if numbers else None
    if before is None:
        return rows.select(F.col("id").alias(id_col), "text", F.col("text").alias("next_text"))
    firsts = (
        rows.join(heads.select("head.*", before[F.col("part")].alias("to_part")), ["place", "tie"])
        .groupBy("to_part")
        .agg(F.min("text").alias("text"))
        .select(
            F.lit(None).cast(rows.schema["id"].dataType).alias("id"),
            F.lit(lowest).alias("place"),
            "text",
            F.col("to_part").alias("part"),
            F.lit(0).cast("bigint").alias("tie"),
            F.lit(True).alias("copied"),
        )
    )
    order = Window.partitionBy("part").orderBy("copied", F.desc("place"), F.desc("tie"))
    return (
        rows.withColumn("copied", F.lit(False))
        .unionByName(firsts)
        .withColumn("next_text", F.lead("text").over(order))
        .where(~F.col("copied"))
        .select(F.col("id").alias(id_col), "text", "next_text")
    )


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text.

    Returns the id, ``lanes`` (an array of numbers that :func:`combine` can add
    and subtract) and ``fingerprint``. A null text counts as empty. Equal texts
    have equal fingerprints, whatever their ids.
    """
    hashed = docs.select(
        id_col,
        F.transform(paragraphs(F.coalesce(F.col(text_col), F.lit(""))), lambda part: F.xxhash64(part)).alias("hashes"),
    )
    lanes = hashed.select(id_col, lanes_of(F.col("hashes")).alias("lanes"))
    return lanes.withColumn("fingerprint", fingerprint_text(F.col("lanes")))


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit.

    The edit replaces the last half of a text by as many characters from the
    start of the next document. ``near_edited`` and ``near_next`` say how like a
    document is to its edited text and to the next document.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)
    )

    def hashed(text: str) -> Column:
        return F.transform(paragraphs(F.col(text)), lambda part: F.xxhash64(part))

    texts = (
        with_next_document(documents(spark, tables_dir))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .withColumn("edited", edited)
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            hashed("text").alias("own"),
            hashed("edited").alias("changed"),
            hashed("next_text").alias("following"),
        )
    )
    lanes = texts.select(
        "doc_id", "n_chars", "edited_sha256", *[lanes_of(F.col(c)).alias(c) for c in ("own", "changed", "following")]
    )
    return lanes.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
