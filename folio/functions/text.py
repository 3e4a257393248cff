"""Text expressions: decoding extracted Markdown and counting lines, words, characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters that are not Unicode white space in
# Python's sense: tab to CR, U+001C to U+0020, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WORD = r"[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

# The same white-space characters, listed one by one.
WHITESPACE = "".join(
    chr(c)
    for c in [
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ]
)


def decode_utf8(content: Column) -> Column:
    """Binary (or string) content as text; null when it is not valid UTF-8.

    CRLF and lone CR become LF, as a text-mode read would give.
    """
    text = F.try_validate_utf8(content.cast("string"))
    return F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def usable_text(text: Column) -> Column:
    """Text that counts as present: decoded and non-empty; otherwise null."""
    return F.when(F.length(text) > 0, text)


def line_count(text: Column) -> Column:
    """Line feeds plus one; null for null or empty text."""
    t = usable_text(text)
    return (F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit(""))) + 1).cast("long")


def words(text: Column | str) -> Column:
    """Runs of non-white-space characters, in order.

    Every white-space character is mapped to a space with ``translate`` and
    the text split on single spaces; the non-empty pieces are the words.
    This gives the same words as matching :data:`WORD` without running a
    regular expression over the text.
    """
    spaced = F.translate(text, WHITESPACE, " " * len(WHITESPACE))
    return F.filter(F.split(spaced, " "), lambda piece: piece != F.lit(""))


def word_count(text: Column) -> Column:
    """Number of :func:`words`; null for null or empty text."""
    return F.size(words(usable_text(text))).cast("long")


def char_count(text: Column) -> Column:
    """Code points (an emoji counts once); null for null or empty text."""
    return F.length(usable_text(text)).cast("long")


# Means of the same scores summed in a different order can differ in the last
# bits and land on either side of a rounding tie; rounding to this many
# decimals first removes that noise so the final rounding is stable.
NOISE_DIGITS = 9


def round_to(column: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, half away from zero; null stays null."""
    return F.round(F.round(column, NOISE_DIGITS), digits)


def truncate(column: Column) -> Column:
    """Whole number toward zero, as a long."""
    return column.cast("long")
