"""Comparing extracted texts, and exporting a selection, on small made-up rows."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from folio.__main__ import jobs, parameters
from folio.functions.text import WHITESPACE
from folio.operators import text_comparison
from folio.plans import result_jobs
from oracle import data_dir

TEXTS = "tool string, discipline string, filename string, content string"


def plain_lost(text, other, matching, least):
    """Mark kept words one by one, then read off the runs between them."""
    sequences = {tuple(other[i : i + matching]) for i in range(len(other) - matching + 1)}
    kept = set()
    for i in range(len(text) - matching + 1):
        if tuple(text[i : i + matching]) in sequences:
            kept.update(range(i, i + matching))
    runs, start = [], None
    for i in range(len(text) + 1):
        lost = i < len(text) and i not in kept
        if lost and start is None:
            start = i
        elif not lost and start is not None:
            runs += [(start, i - start)] if i - start >= least else []
            start = None
    return runs


def test_lost_runs_equal_marking_words():
    draw = random.Random(6)
    for _ in range(3000):
        text, other = (draw.choices("abc", k=draw.randint(0, 30)) for _ in range(2))
        matching, least = draw.randint(1, 5), draw.randint(1, 6)
        assert text_comparison.lost_runs(text, other, matching, least) == plain_lost(text, other, matching, least)


def test_lost_passages_of_each_pair(spark):
    start, lost, end = "one two three four five", " ".join(f"w{i}" for i in range(12)), "six seven eight nine ten"
    rows = [
        ("pymupdf", "Law", "a", f"{start}\n{lost} 　{end}"),
        ("marker", "Law", "a", f"{end} {start}"),
        ("mineru", "Law", "a", None),
        ("marker", "Law", "b", lost),
        ("mineru", "Law", "b", " "),
        ("marker", "History", "a", lost),
    ]
    found = text_comparison.lost_passages(spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted(map(tuple, found)) == [
        ("a", "Law", "pymupdf", "marker", 6, 12, lost),
        ("b", "Law", "marker", "mineru", 1, 12, lost),
    ]


def test_texts_split_at_the_white_space_that_word_counts_know():
    assert {chr(c) for c in range(0x110000) if not chr(c).split()} == set(WHITESPACE)


def test_words_are_compared_without_a_row_for_each(spark):
    rows = [(tool, "Law", f"f{i}", f"{tool} said {i}") for i in range(4) for tool in ("pymupdf", "marker")]
    texts = spark.createDataFrame(rows, TEXTS)
    overlap = text_comparison.text_overlap(texts)
    lost = text_comparison.lost_passages(texts, least=1)
    assert {(r["words_a"], r["common_words"]) for r in overlap.collect()} == {(3, 2)} and lost.count() == 8
    # Neither words nor pairs of texts become rows of their own: memory and traffic follow the texts.
    for found in (overlap, lost):
        assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_overlap_of_long_blank_and_missing_texts(spark):
    rows = [
        ("pymupdf", "Law", "a", "the the cat. " * 50_000),
        ("marker", "Law", "a", "the cat." * 2 + " The the"),
        ("marker", "Law", "b", " \n"),
        ("mineru", "Law", "b", "\t"),
        ("mineru", "Law", "c", "alone"),
    ]
    found = text_comparison.text_overlap(spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted(map(tuple, found)) == [
        ("a", "Law", "pymupdf", "marker", 150_000, 5, 3, 6 / 150_005),
        ("b", "Law", "marker", "mineru", 0, 0, 0, None),
    ]


def test_selection_is_written_with_its_pages_and_summary(spark, scratch_dir):
    tables = data_dir("sf0.01")
    out = os.path.join(scratch_dir, "selection")
    selected = result_jobs.export_selection(spark, tables, lo=0.6, min_words=10, out_dir=out)
    documents = {r["filename"] for r in selected.collect()}
    assert documents
    written = {name.split("_2")[0]: os.path.join(out, name) for name in os.listdir(out)}
    assert written.keys() == {"documents", "filtered_results", "filtered_page_results", "summary"}
    read = spark.read.options(header=True, escape='"', multiLine=True)
    assert {r["Filename"] for r in read.csv(written["filtered_results"]).collect()} == documents
    enriched = result_jobs.enrich_pages(spark, tables).where("discipline = 'History'")
    assert read.csv(written["filtered_page_results"]).count() == enriched.where(F.col("filename").isin(documents)).count()
    summary = json.loads(spark.read.text(written["summary"]).first()["value"])
    mean = selected.agg(F.avg("overall_score_pymupdf")).first()[0]
    assert summary == {"documents": len(documents), "average_score": pytest.approx(mean), "disciplines": 1}


def test_job_parameters_take_the_type_of_their_default():
    job = jobs()["export_selection"]
    found = parameters(job, ["discipline=Law", "lo=0", "min_words=12.5", "name=a=b"])
    assert found == {"discipline": "Law", "lo": 0.0, "min_words": 12.5, "name": "a=b"}
    with pytest.raises(SystemExit):
        parameters(job, ["unheard=1"])
