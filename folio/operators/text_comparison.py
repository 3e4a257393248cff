"""Comparing the texts that different tools extracted from the same document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import TOOLS, clean, overall_column
from folio.operators.corpus import usable_markdown

DOCUMENT = ["filename", "discipline"]
PAIRS = [(a, b) for i, a in enumerate(TOOLS) for b in TOOLS[i + 1 :]]


def _by_document(texts: DataFrame, tools) -> DataFrame:
    """One row per document with its usable texts, each shuffled once: ``texts``, a list of (tool, content)."""
    listed = usable_markdown(texts).where(F.col("tool").isin(list(tools))).select(*DOCUMENT, "tool", "content")
    return listed.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("tool", "content")).alias("texts"))


def text_overlap(texts: DataFrame, pairs=PAIRS) -> DataFrame:
    """How many words two tools' texts of a document share, repeats counted.

    Words are counted one document at a time, so a task's memory follows its longest
    document and not its number of words. ``overlap`` is 1 for texts of the same words
    and null if neither text has any. Pairs of which one text is missing give no
    row.
    """
    pairs = list(pairs)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for *document, found in frame.itertuples(index=False):
                counts: dict[str, Counter] = {}
                for text in found:
                    counts.setdefault(text["tool"], Counter()).update(text["content"].split())
                totals = {tool: sum(words.values()) for tool, words in counts.items()}
                for a, b in pairs:
                    if a in counts and b in counts:
                        few, many = sorted((counts[a], counts[b]), key=len)
                        common = sum(min(n, many[word]) for word, n in few.items() if word in many)
                        rows.append((*document, a, b, totals[a], totals[b], common))
            yield pd.DataFrame(rows, columns=names)

    names = [*DOCUMENT, "tool_a", "tool_b", "words_a", "words_b", "common_words"]
    both = F.col("words_a") + F.col("words_b")
    return (
        _by_document(texts, dict.fromkeys(tool for pair in pairs for tool in pair))
        .mapInPandas(
            compare,
            "filename string, discipline string, tool_a string, tool_b string, words_a bigint, words_b bigint, common_words bigint",
        )
        .withColumn("overlap", F.when(both > 0, 2 * F.col("common_words") / both))
    )


def _numbered_sequences(texts: list[list[str]], matching: int) -> tuple[list[np.ndarray], int]:
    """For each text, a number for every sequence of ``matching`` words, the same for equal ones, and how many there are."""
    numbers: dict[tuple[str, ...], int] = {}
    found = [
        np.array([numbers.setdefault(sequence, len(numbers)) for sequence in zip(*[text[i:] for i in range(matching)])], np.int64)
        for text in texts
    ]
    return found, len(numbers)


def _runs_outside(size: int, known: np.ndarray, matching: int, least: int) -> list[tuple[int, int]]:
    """Runs of at least ``least`` of ``size`` words that no known sequence covers; ``known`` is by first word."""
    starts = np.flatnonzero(known)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + matching, -1)
    lost = np.concatenate([[False], np.cumsum(change[:size]) == 0, [False]])
    edges = np.flatnonzero(lost[1:] != lost[:-1])
    return [(first, last - first) for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()) if last - first >= least]


def lost_runs(text: list[str], other: list[str], matching: int, least: int) -> list[tuple[int, int]]:
    """Runs of at least ``least`` words of ``text`` outside every sequence of ``matching`` words that ``other`` has too.

    Returns the place of each run's first word, from 0, and the run's length.
    """
    (own, others), _ = _numbered_sequences([text, other], matching)
    return _runs_outside(len(text), np.isin(own, others), matching, least)


def lost_passages(texts: DataFrame, matching: int = 5, least: int = 10, tools=TOOLS) -> DataFrame:
    """Passages of each tool's text that another tool's text of the same document lacks.

    A word counts as kept if it lies in ``matching`` consecutive words that the
    other text has somewhere, too; every unbroken run of at least ``least`` other
    words is a lost passage. ``first_word`` counts from 1. A document's texts meet in
    one row, where each is split and its sequences numbered once for all pairs.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for *document, found in frame.itertuples(index=False):
                split = [text["content"].split() for text in found]
                numbered, count = _numbered_sequences(split, matching)
                for b, other in enumerate(found):
                    has = np.zeros(count, bool)
                    has[numbered[b]] = True
                    for a, text in enumerate(found):
                        if text["tool"] != other["tool"]:
                            for first, size in _runs_outside(len(split[a]), has[numbered[a]], matching, least):
                                passage = " ".join(split[a][first : first + size])
                                rows.append((*document, text["tool"], other["tool"], first + 1, size, passage))
            yield pd.DataFrame(rows, columns=names)

    names = [*DOCUMENT, "tool", "other_tool", "first_word", "words", "passage"]
    return _by_document(texts, tools).mapInPandas(
        compare,
        "filename string, discipline string, tool string, other_tool string, first_word bigint, words bigint, passage string",
    )


def best_texts(texts: DataFrame, pages: DataFrame, tools=TOOLS) -> DataFrame:
    """One text per document: that of the tool with the highest mean overall page score.

    A tool without a usable text is passed over, one without a score comes last,
    and ties go to the tool that ``tools`` lists first. ``pages`` have a
    ``filename``. Only keys and scores are compared; the text itself is joined to
    the chosen tools.
    """
    means = pages.groupBy(*DOCUMENT).agg(*[F.avg(clean(pages, overall_column(t))).alias(t) for t in tools])
    scores = means.select(
        *DOCUMENT, F.inline(F.array(*[F.struct(F.lit(t).alias("tool"), F.col(t).alias("overall_score")) for t in tools]))
    )
    usable = usable_markdown(texts).select(*DOCUMENT, "tool", "content")
    place = F.array_position(F.array(*[F.lit(t) for t in tools]), F.col("tool"))
    rank = F.struct(F.round("overall_score", 9).alias("score"), (-F.when(place > 0, place).otherwise(len(tools) + 1)).alias("place"))
    chosen = (
        usable.select(*DOCUMENT, "tool")
        .join(scores, [*DOCUMENT, "tool"], "left")
        .groupBy(*DOCUMENT)
        .agg(F.max_by(F.struct("tool", "overall_score"), rank).alias("best"))
        .select(*DOCUMENT, "best.*")
    )
    return chosen.join(usable, [*DOCUMENT, "tool"]).select(*DOCUMENT, "tool", "overall_score", "content")
