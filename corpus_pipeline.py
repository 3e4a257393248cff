"""A corpus pipeline: from raw documents to token ids in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a table that is written as Parquet and read again
as the next stage's documents. All stages but the last return the columns of the
``documents`` table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.bpe import encode_and_decode
from folio.llm.frames import documents, few_rows_at_once
from folio.llm.language_id import UNKNOWN, identify_languages, train_language_field
from folio.llm.ngram_jaccard import link_near_duplicates
from folio.llm.source_mixing import mix_sources
from folio.llm.suffix_dedup import remove_repeated_passages
from folio.session import ensure_shared_dir

KEY = "_row_key"
BITMAP_CELLS = 1 << 20


def keep_texts_in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and name the language of those without one.

    Null texts are dropped with them. Where no document tells its language, none can
    be learned and the names stay null.
    """
    few_rows_at_once(spark)
    found = identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), train_language_field(docs))
    known = F.col("lang_pred") != UNKNOWN
    return found.withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))).select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key made from all their columns.

    Unlike a row number, it is the same whenever and however the documents are read,
    so a lost executor can't mix documents up. Only equal rows share a key.
    """
    return docs.withColumn(KEY, F.xxhash64(*docs.columns))


def _first_of_key(joined: DataFrame) -> DataFrame:
    """One row of each key. After a join on the key, equal rows already stand together."""
    return joined.withColumn("_place", F.row_number().over(Window.partitionBy(KEY).orderBy(KEY))).where("_place = 1")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, repeated rows among them.

    Documents without a word, null texts too, have no duplicates and stay.
    """
    keyed = _keyed(docs)
    first = F.max(F.col(KEY) == F.col("component_id")).alias("first")
    groups = link_near_duplicates(keyed, id_col=KEY).groupBy(KEY).agg(first, F.count("*").alias("rows")).checkpoint()
    # Most documents stay and need no shuffle: a bitmap of fixed size tells which may not.
    cell, bit = F.pmod(F.col(KEY), F.lit(BITMAP_CELLS)), F.pmod(F.shiftright(KEY, 32), F.lit(64)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = groups.where("NOT first OR rows > 1").groupBy(cell.alias("_cell")).agg(F.bit_or(mark).alias("_marks"))
    marked = keyed.withColumn("_cell", cell).join(F.broadcast(marks), "_cell", "left")
    doubtful = F.coalesce(F.col("_marks").bitwiseAND(mark) != 0, F.lit(False))
    chosen = groups.where("first").select(KEY)
    decided = _first_of_key(marked.where(doubtful).join(chosen, KEY, "left_semi"))
    return marked.where(~doubtful).select(docs.columns).unionAll(decided.select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that documents share, and drop documents of which nothing is left.

    Repeated rows share all of their text, which goes if it is long enough.
    """
    cut = remove_repeated_passages(docs, keep=tuple(docs.columns))
    # A cut may split a character; its halves go.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = cut.withColumn("text", text).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for.

    A null source is a source of its own; null and empty texts are not taken.
    Repeated rows get their copies together.
    """
    keyed = _keyed(docs)
    mixed = mix_sources(keyed, id_col=KEY).groupBy(KEY).agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    taken = _first_of_key(keyed.join(mixed, KEY))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; a null or blank text has none."""
    ids = F.when(F.col("token_ids") != "", F.split("token_ids", " ")).otherwise(F.expr("cast(array() as array<string>)"))
    return encode_and_decode(docs).select("doc_id", ids.cast("array<int>").alias("token_ids"))


STAGES = [
    ("language_id", keep_texts_in_a_language),
    ("near_duplicates", keep_one_near_duplicate),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_to_targets),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; results are kept in the session's shared folder."""
    docs = documents(spark, sf_dir)
    folder = f"{ensure_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
