"""Sampling, sketches, resampling and models, checked against brute force or known answers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.operators import statistics, tools
from folio.operators.keys import page_key
from folio.plans import analysis_jobs
from folio.plans.tables import Tables
from oracle import data_dir


@pytest.fixture(scope="module")
def page_results(spark):
    return analysis_jobs._pages(spark, data_dir("sf0.01"))


def test_review_sample_counts_and_eligibility(page_results):
    sample = statistics.review_sample(page_results).collect()
    eligible = page_results.where(F.col("discipline").isNotNull() & (F.col("overall_score_pymupdf") < 0.5))
    per_discipline = {r["discipline"]: r["count"] for r in eligible.groupBy("discipline").count().collect()}
    got = {}
    for r in sample:
        got[r["discipline"]] = got.get(r["discipline"], 0) + 1
        assert r["overall_score_pymupdf"] < 0.5
    assert got == {d: min(20, n) for d, n in per_discipline.items()}
    keys = {(r["discipline"], r["filename"], r["page_num"], r["overall_score_pymupdf"]) for r in eligible.collect()}
    assert all((r["discipline"], r["filename"], r["page_num"], r["overall_score_pymupdf"]) in keys for r in sample)


def test_approx_quantiles_are_within_rank_tolerance(page_results):
    got = {(r["tool"], r["q"]): r["value"] for r in tools.approx_score_quantiles(page_results).collect()}
    long = tools.tool_rows(page_results, []).where(F.col("overall").isNotNull())
    values = {}
    for r in long.collect():
        values.setdefault(r["tool"], []).append(r["overall"])
    for tool, xs in values.items():
        xs.sort()
        n = len(xs)
        for q in (0.1, 0.25, 0.5, 0.75, 0.9):
            v = got[(tool, q)]
            first = xs.index(v) + 1
            last = n - xs[::-1].index(v)
            assert first - 0.01 * n <= q * n <= last + 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    pages = page_key(Tables(spark, data_dir("sf0.1")).page_scores())
    est = {r["discipline"]: r["files_estimate"] for r in tools.approx_distinct_documents(pages).collect()}
    exact = {
        r["discipline"]: r["n"]
        for r in pages.where(F.col("discipline").isNotNull()).groupBy("discipline").agg(F.countDistinct("filename").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_bootstrap_interval_brackets_the_mean(page_results):
    rows = statistics.bootstrap_tool_mean_ci(page_results, replicates=100).collect()
    assert len(rows) == 3
    for r in rows:
        assert r["ci_low"] < r["mean_overall"] < r["ci_high"]
        assert r["replicates"] == 100
        assert r["ci_high"] - r["ci_low"] < 0.2


def test_poisson_weights_have_mean_and_variance_one(spark):
    df = spark.range(200000).select(statistics.poisson_one_weight(statistics.uniform_hash(F.lit(3), F.col("id"))).alias("w"))
    stats = df.agg(F.avg("w").alias("m"), F.var_pop("w").alias("v")).first()
    assert stats["m"] == pytest.approx(1.0, abs=0.01)
    assert stats["v"] == pytest.approx(1.0, abs=0.02)


def test_bradley_terry_recovers_known_strengths():
    true = {"a": 4.0, "b": 1.0, "c": 0.25}
    wins = {(i, j): 10000 * true[i] / (true[i] + true[j]) for i in true for j in true if i != j}
    fitted = statistics.bradley_terry(wins, list(true))
    for t, s in true.items():
        assert fitted[t] == pytest.approx(s, rel=1e-6)


def test_tool_strengths_ignore_ties_and_tools_without_comparisons(spark):
    # pymupdf beats marker on 4 pages of 5; five ties say nothing; mineru has no score.
    scores = [(0.9, 0.5)] * 4 + [(0.2, 0.5)] + [(0.4, 0.4)] * 5
    pages = spark.createDataFrame(
        [(a, b, None) for a, b in scores],
        "overall_score_pymupdf double, overall_score_marker double, overall_score_mineru double",
    )
    ranking = statistics.tool_strength_ranking(pages)
    assert ranking.columns == ["tool", "strength", "rank"]
    found = {r["tool"]: (r["strength"], r["rank"]) for r in ranking.collect()}
    assert found == {"pymupdf": (pytest.approx(2.0), 1), "marker": (pytest.approx(0.5), 2)}


def test_equal_means_of_different_sums_name_the_earlier_tool(spark):
    docs = spark.createDataFrame(
        [("f", "History", 0.1 + 0.2, 0.3, 0.1)],
        "filename string, discipline string, overall_score_marker double, overall_score_pymupdf double, overall_score_mineru double",
    )
    row = tools.best_tool_per_document(docs).first()
    assert (row["best_tool"], row["margin"]) == ("pymupdf", 0.0)


def test_late_scores_default_lateness_runs_over_the_table(spark):
    from folio.plans import stream_jobs

    flags = stream_jobs.late_page_scores(spark, data_dir("sf0.01"))
    assert flags.count() == Tables(spark, data_dir("sf0.01")).page_scores().count()
    inconsistent = flags.where(
        F.col("is_late") != F.coalesce(F.col("scored_at") < F.col("watermark"), F.lit(False))
    ).count()
    assert inconsistent == 0
    assert flags.where(F.col("watermark").isNull()).count() == 1
