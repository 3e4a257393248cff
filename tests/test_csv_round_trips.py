"""Headed CSV page-score files and CSV exports, written to a fresh folder and read back."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from folio.functions.csv_records import csv_records
from folio.plans import export, result_jobs
from folio.plans.tables import Tables
from folio.sources.csv_tables import page_scores_from_csv, scan_page_scores_csv
from oracle import data_dir

# Made-up score rows for the test, with quoted commas, a quoted line break,
# padded text and missing-value tokens.
CSV_TEXT = (
    "pdf_id,discipline,page_num,overall_score_pymupdf,word_count_pymupdf,note\n"
    '12,"Arts, Media",1,0.5,10,"line one\nline two"\n'
    " a ,History,N/A,NaN,#N/A,\n"
    'b,History,2,0.25,NA,"say ""hi"""\n'
)


def test_scan_page_scores_csv_types_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="folio-csv-")
    with open(os.path.join(folder, "scores.csv"), "w", encoding="utf-8") as f:
        f.write(CSV_TEXT)
    rows = {r["pdf_id"]: r for r in scan_page_scores_csv(spark, folder).collect()}
    assert set(rows) == {"12", " a ", "b"}
    assert rows["12"]["discipline"] == "Arts, Media" and rows["12"]["note"] == "line one\nline two"
    assert rows[" a "]["page_num"] is None and rows[" a "]["overall_score_pymupdf"] is None
    assert rows[" a "]["word_count_pymupdf"] is None
    assert rows["b"]["note"] == 'say "hi"' and rows["b"]["overall_score_pymupdf"] == 0.25
    assert rows["b"]["overall_score_marker"] is None


def test_export_names_and_round_trip(spark):
    out = tempfile.mkdtemp(prefix="folio-export-")
    t = Tables(spark, data_dir("sf0.001"))
    from folio.plans import results

    docs = results.document_results(t.page_scores(), t.metadata())
    path = export.export_documents_csv(docs, out, now=dt.datetime(2025, 1, 2, 3, 4, 5))
    assert path.endswith("filtered_results_20250102_030405.csv")
    back = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)
    assert back.count() == docs.count()
    assert "Overall Score Pymupdf" in back.columns and "Id Gotriple" in back.columns
    titles = {r["Filename"]: r["Title"] for r in back.collect()}
    for r in docs.select("filename", "title").collect():
        assert titles[r["filename"]] == r["title"]
    authors = back.where(F.col("Authors").isNotNull()).first()["Authors"]
    assert authors.startswith("[")


def test_page_export_job_reads_back_every_row(spark):
    tables = data_dir("sf0.001")
    back = result_jobs.export_pages_csv(spark, tables, tempfile.mkdtemp(prefix="folio-export-"))
    assert back.count() == result_jobs.page_results(spark, tables).count()


def test_rule_counts_are_appended_per_load(spark):
    from folio.plans import analysis_jobs

    out = os.path.join(tempfile.mkdtemp(prefix="folio-checks-"), "checks")
    tables = data_dir("sf0.001")
    analysis_jobs.publish_rule_counts(spark, tables, out, "load-1")
    analysis_jobs.publish_rule_counts(spark, tables, out, "load-2")
    published = spark.read.parquet(out)
    assert published.count() == 14
    assert {r["load_id"] for r in published.select("load_id").distinct().collect()} == {"load-1", "load-2"}


def test_csv_types_are_inferred_without_letting_tokens_turn_numbers_into_text(spark):
    folder = tempfile.mkdtemp(prefix="folio-csv-")
    with open(os.path.join(folder, "scores.csv"), "w", encoding="utf-8") as f:
        f.write(CSV_TEXT)
    df = scan_page_scores_csv(spark, folder, schema=None)
    types = dict(df.dtypes)
    assert types["pdf_id"] == "string" and types["discipline"] == "string"
    assert types["page_num"] == "bigint" and types["word_count_pymupdf"] == "bigint"
    assert types["overall_score_pymupdf"] == "double"
    assert types["note"] == "string"
    assert {r["pdf_id"]: r["overall_score_pymupdf"] for r in df.collect()} == {"12": 0.5, " a ": None, "b": 0.25}


def test_fields_may_be_longer_than_the_csv_default():
    # Made-up file: a one-megabyte comment, then a quote that is never closed.
    content = 'id,note\n1,"' + "x" * 1_000_000 + '"\n2,"open ' + "y" * 300_000
    records = list(csv_records(content))
    assert [len(fields[1]) for _, _, fields in records[1:]] == [1_000_000, 300_005]


def test_each_csv_file_is_read_by_its_own_header(spark):
    # Made-up files for the test: swapped, missing and extra columns.
    folder = tempfile.mkdtemp(prefix="folio-csv-")
    texts = [
        "pdf_id,overall_score_pymupdf,overall_score_marker,page_num\na,0.1,0.2,3.0\n",
        "overall_score_marker,pdf_id,overall_score_pymupdf,note\r\n0.4,b,0.3,N/A\r\n\r\n0.6,c\r\n",
    ]
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"{i}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    rows = scan_page_scores_csv(spark, folder).select("pdf_id", "page_num", "overall_score_pymupdf", "overall_score_marker", "note")
    assert sorted(map(tuple, rows.collect())) == [("a", 3, 0.1, 0.2, None), ("b", None, 0.3, 0.4, None), ("c", None, None, 0.6, None)]


def test_csv_headers_may_differ_in_case(spark):
    # Made-up files for the test; one header holds a name in two spellings.
    texts = ["PDF_ID,Discipline,Note\na,Law,x\n", "discipline,pdf_id,NOTE\nArt,b,y\n", "Discipline,pdf_id,discipline\nno,c,yes\n"]
    files = spark.createDataFrame([(str(i), dt.datetime(2025, 1, 1), t) for i, t in enumerate(texts)], "path string, modification_time timestamp, content string")
    rows = page_scores_from_csv(files).select("pdf_id", "discipline", "note").collect()
    assert sorted(map(tuple, rows), key=str) == [("a", "Law", "x"), ("b", "Art", "y"), ("c", "yes", None)]
    assert page_scores_from_csv(files, schema=None).count() == 3


def test_large_exports_are_written_in_several_files(spark, scratch_dir):
    rows = spark.range(50_000).selectExpr("id", "concat('line\n', id) AS note").coalesce(1)
    path = export.export_pages_csv(rows, scratch_dir)
    back = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in per_file) == [10_000, 20_000, 20_000]
    assert back.where("Note = concat('line\n', Id)").select("Id").distinct().count() == 50_000
