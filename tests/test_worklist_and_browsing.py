"""Adjusted tool means, pages still to judge and stored browsing order, on small made-up rows."""

import random

import numpy as np
import pytest

from folio.operators import adjusted_scores, worklist
from folio.operators.keys import page_key
from folio.plans import browsing

PAGES = "pdf_id string, discipline string, page_num int, overall_score_pymupdf double, overall_score_marker double, overall_score_mineru double"
META = "id_gotriple string, discipline string"


def test_adjusted_means_recover_tools_judged_on_different_documents(spark):
    draw = random.Random(3)
    ease = {f"d{i}": draw.uniform(0.2, 0.7) for i in range(60)}
    gain = {"pymupdf": 0.0, "marker": 0.1, "mineru": 0.2}
    rows = []
    for i, (name, easy) in enumerate(ease.items()):
        for page in range(draw.randint(1, 5)):
            # The better a tool, the harder the documents that it was judged on.
            judged = [easy < 0.7 or i % 7 == 0, i % 2 == 0, easy < 0.4]
            rows.append((name, "Law", page, *[easy + g if j else None for g, j in zip(gain.values(), judged)]))
    pages = page_key(spark.createDataFrame(rows, PAGES))
    meta = spark.createDataFrame([("d0", "Law"), ("d0", "Law"), ("d1", "History")], META)
    found = {r["tool"]: r for r in adjusted_scores.adjusted_tool_scores(pages, meta).collect()}
    for tool, more in gain.items():
        assert found[tool]["adjusted_mean"] == pytest.approx(np.mean(list(ease.values())) + more)
    assert found["mineru"]["raw_mean"] < found["marker"]["raw_mean"]
    assert found["pymupdf"]["scores"] == len(rows) + sum(r[0] == "d0" for r in rows)


def test_tools_without_common_documents_are_not_compared(spark):
    rows = [("a", None, 1, 0.5, None, None), ("b", None, 1, None, 0.7, None)]
    found = adjusted_scores.adjusted_tool_scores(page_key(spark.createDataFrame(rows, PAGES)), spark.createDataFrame([], META))
    assert sorted(map(tuple, found.collect())) == [("marker", 1, 0.7, None), ("pymupdf", 1, 0.5, None)]
    assert adjusted_scores.adjusted_tool_scores(page_key(spark.createDataFrame([], PAGES)), spark.createDataFrame([], META)).isEmpty()


def test_worklist_joins_runs_across_blocks(spark):
    rows = [(" a", "x", n, 0.5, None, float("nan")) for n in (2, 3, 9, 20)] + [("a ", "y", 4, 0.1, 0.1, None), ("a", "x", 0, 1.0, 1.0, 1.0)]
    found = worklist.judging_worklist(spark.createDataFrame(rows, PAGES), block_pages=3).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        ("marker", 1, 3, 3), ("marker", 5, 20, 16), ("mineru", 1, 20, 20),
        ("pymupdf", 1, 1, 1), ("pymupdf", 5, 8, 4), ("pymupdf", 10, 19, 10),
    ]


def test_any_result_page_equals_a_full_sort(spark, scratch_dir):
    draw = random.Random(8)
    rows = [(draw.choice(["a", "b", "ä", None]), draw.choice([1, 2, None]), i) for i in range(1000)]
    browsing.write_in_order(spark.createDataFrame(rows, "name string, page int, id int"), ["name", "page", "id"], f"{scratch_dir}/stored")
    wanted = sorted(rows, key=lambda r: (r[0] is None, (r[0] or "").encode(), r[1] is None, r[1] or 0, r[2]))
    for number in (1, 2, 17, 40, 41):
        found = browsing.read_result_page(spark, f"{scratch_dir}/stored", number)
        assert list(map(tuple, found.collect())) == wanted[25 * (number - 1) : 25 * number]
    stored = browsing.read_in_order(spark, f"{scratch_dir}/stored").orderBy("position").collect()
    assert [tuple(r) for r in stored] == [(i, i // 25 + 1, *row) for i, row in enumerate(wanted)]
