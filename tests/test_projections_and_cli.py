"""Display names, metric-role projections and the command-line runner."""

import os
import tempfile

from folio.__main__ import jobs, main
from folio.operators.filters import select_metrics
from folio.operators.projections import display_names, python_title
from oracle import data_dir


def test_display_names_follow_python_title_case(spark):
    assert python_title("overall_score_gpt4o") == "Overall Score Gpt4O"
    df = spark.createDataFrame([(1, 2)], "overall_score_marker int, id_openalex int")
    assert display_names(df).columns == ["Overall Score Marker", "Id Openalex"]


def test_select_metrics_by_role(spark):
    df = spark.createDataFrame(
        [("f", "d", 1, 0.5, float("nan"), 10, "x")],
        "filename string, discipline string, page_num int, overall_score_a double, line_score_a double, word_count_a bigint, scored_at string",
    )
    assert select_metrics(df, "score").columns == ["filename", "discipline", "page_num", "overall_score_a", "line_score_a"]
    assert select_metrics(df, "score").first()["line_score_a"] is None
    assert select_metrics(df, "overall").columns == ["filename", "discipline", "page_num", "overall_score_a"]
    assert select_metrics(df, "word_count").columns == ["filename", "discipline", "page_num", "word_count_a"]


def test_runner_lists_and_writes_a_job(spark, capsys):
    assert "document_results" in jobs() and "incremental_score_ingest" in jobs()
    main(["list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) and all(": " in line for line in listed)
    out = os.path.join(tempfile.mkdtemp(prefix="folio-cli-"), "by_discipline")
    main(["run", "score_by_discipline", "--tables", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["discipline", "average_score", "count"]
    assert written.count() > 0


def test_default_columns_fill_to_eight_without_capping(spark):
    from folio.operators.projections import document_columns, page_columns

    small = spark.createDataFrame([(1, 2, 3, 4, 5, 6, 7, 8, 9, 10)], "a int, filename int, b int, overall_score_x int, c int, d int, e int, f int, g int, h int")
    assert document_columns(small).columns == ["filename", "overall_score_x", "a", "b", "c", "d", "e", "f"]
    wide = spark.createDataFrame([(1,) * 10], ", ".join(f"overall_score_{i} int" for i in range(10)))
    assert len(document_columns(wide).columns) == 10
    pages = spark.createDataFrame([(1, 2, 3)], "page_num int, discipline int, filename int")
    assert page_columns(pages).columns == ["filename", "page_num", "discipline"]


def test_random_page_sizes_cover_the_table_once(spark):
    import random

    from pyspark.sql import functions as F

    from folio.operators.paging import paginate, pagination_info

    df = spark.range(0, 57).select(F.format_string("f%02d", "id").alias("filename"), (F.col("id") % 3).cast("string").alias("discipline"))
    rng = random.Random(9)
    for _ in range(3):
        size = rng.randint(1, 30)
        pages = pagination_info(df, 1, size).first()["total_pages"]
        seen = []
        for page in range(1, pages + 1):
            seen += [(r["filename"], r["discipline"]) for r in paginate(df, page, size).collect()]
        assert seen == sorted((r["filename"], r["discipline"]) for r in df.collect())
