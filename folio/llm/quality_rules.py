"""Line-first quality rules: clean a text line by line, then judge what is left.

Each line meets rules on symbols, navigation, punctuation and boilerplate.
Failing lines are removed, and a document that loses too large a share of its
text is rejected. Everything is an expression over one row, so the operator
needs no shuffle and its cost follows the bytes read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import SPACE_RUN, documents, words_of

NOT_SYMBOLS = r"[^#*$%&|<>]+"
NOT_SEPARATORS = r"[^|»›·•]+"
SENTENCE_MARK = r"[.!?,:;…。、，！？：；।॥؟،؛۔።፣՝։]"

# Scripts whose prose separates sentences by spaces or marks of its own.
UNPUNCTUATED_SCRIPT = r"[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"

# Phrases of page furniture that survive text extraction.
BOILERPLATE = (
    r"(?i)\b(accept (all )?cookies|cookie (policy|settings)|privacy policy|terms of (use|service)"
    r"|all rights reserved|enable javascript|subscribe to our newsletter|share on (facebook|twitter))\b"
)


def _line_fails(
    line: Column, max_symbol_share: float, max_boilerplate_chars: int, min_unpunctuated_chars: int
) -> Column:
    """True for a line that is symbols, navigation, a bare word list or page furniture."""
    length = F.length(line)
    symbols = F.length(F.regexp_replace(line, NOT_SYMBOLS, ""))
    separators = F.length(F.regexp_replace(line, NOT_SEPARATORS, ""))
    return (
        (symbols > length * F.lit(max_symbol_share))
        | (line.rlike("[|»›·•]") & (separators >= 3) & (separators * 25 >= length))
        | ((length >= min_unpunctuated_chars) & ~line.rlike(SENTENCE_MARK) & ~line.rlike(UNPUNCTUATED_SCRIPT))
        | ((length <= max_boilerplate_chars) & line.rlike(BOILERPLATE))
    )


def _window_keys(words: Column, position_bits: Column, window: int) -> Column:
    """Every window's hash in the high bits and its position in the low ones, sorted."""
    keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (window - 1), F.lit(0))),
        lambda word, at: F.call_function(
            "shiftleft", F.xxhash64(word, *[F.get(words, at + i) for i in range(1, window)]), position_bits
        ).bitwiseOR(at.cast("bigint")),
    )
    return F.sort_array(keys)


def _covered_words(words: Column, equal_pairs: Column, window: int) -> Column:
    """Number of words inside windows that occur at least twice.

    ``equal_pairs`` names windows with equal hash bits (two positions packed
    into one long); their words are compared before they count.
    """

    def first(pair: Column) -> Column:
        return F.shiftright(pair, 32).cast("int")

    def second(pair: Column) -> Column:
        return pair.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")

    same = F.filter(
        equal_pairs,
        lambda pair: F.slice(words, first(pair) + 1, window) == F.slice(words, second(pair) + 1, window),
    )
    starts = F.sort_array(F.array_distinct(F.concat(F.transform(same, first), F.transform(same, second))))
    return F.aggregate(
        starts,
        F.struct(F.lit(-window).alias("last"), F.lit(0).alias("covered")),
        lambda seen, at: F.struct(
            at.alias("last"), (seen["covered"] + F.least(F.lit(window), at - seen["last"])).alias("covered")
        ),
        lambda seen: seen["covered"],
    )


def clean_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_lost_share: float = 0.5,
    max_symbol_share: float = 0.06,
    max_boilerplate_chars: int = 200,
    min_unpunctuated_chars: int = 80,
    window: int = 3,
) -> DataFrame:
    """Measure, clean and judge every document.

    Returns the id, ``cleaned_text`` (the lines that pass, in order),
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one), ``n_repeat_words`` (words inside a ``window``-word passage
    that the text repeats), ``lost_share`` (share of characters in removed
    lines), ``base_failed`` and ``kept``.

    A null text counts as empty: it has no words, fails the base rules and is
    not kept. Repeated rows and null ids are judged like any other row. Only
    the id and text columns are read; others are not returned.
    """
    split = docs.select(
        F.col(id_col).alias(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).select(
        id_col,
        words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.length(F.regexp_replace("text", NOT_SYMBOLS, "")).cast("bigint").alias("n_symbols"),
    )
    position_bits = F.coalesce(F.length(F.bin(F.size("words").cast("bigint"))), F.lit(0))
    hashed = split.withColumn("position_bits", position_bits).select(
        "*",
        F.filter(
            "lines",
            lambda line: ~_line_fails(line, max_symbol_share, max_boilerplate_chars, min_unpunctuated_chars),
        ).alias("kept_lines"),
        _window_keys(F.col("words"), F.col("position_bits"), window).alias("keys"),
    )
    paired = hashed.withColumn("positions", F.expr("shiftleft(1L, position_bits)")).withColumn(
        "equal_pairs",
        F.array_compact(
            F.zip_with(
                "keys",
                F.slice("keys", 2, F.greatest(F.size("keys"), F.lit(1))),
                lambda a, b: F.when(
                    a.bitwiseXOR(b).between(F.lit(0), F.col("positions") - 1),
                    (a.bitwiseAND(F.col("positions") - 1) * F.lit(1 << 32)).bitwiseOR(
                        b.bitwiseAND(F.col("positions") - 1)
                    ),
                ),
            )
        ),
    )

    def chars(lines: str) -> Column:
        return F.length(F.array_join(lines, ""))

    measured = paired.select(
        id_col,
        F.array_join("kept_lines", "\n").alias("cleaned_text"),
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _covered_words(F.col("words"), F.col("equal_pairs"), window).cast("bigint").alias("n_repeat_words"),
        F.when(chars("lines") > 0, 1 - chars("kept_lines") / chars("lines")).otherwise(F.lit(0.0)).alias("lost_share"),
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return measured.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost_share)
    )


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the keep-or-reject verdict of every document."""
    return clean_lines(documents(spark, tables_dir)).drop("cleaned_text").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
    )
