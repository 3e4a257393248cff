"""Score releases, the score cube and documents judged to date."""

import csv
import datetime as dt
import io

import pytest

from folio.operators.cube import score_cube
from folio.operators.keys import page_key
from folio.plans import analysis_jobs, ingest_jobs, judged_documents, score_release
from folio.sources.csv_tables import PANDAS_NULL_TOKENS
from folio.sources.tables import METADATA_SCHEMA
from oracle import data_dir, duckdb_rows

TIME = dt.datetime(2024, 5, 1)


def made_up_file(path, header, *lines):
    return (path, TIME, "\n".join([header, *lines]) + "\n")


def release(spark, files, root):
    files = spark.createDataFrame(files, "path string, modification_time timestamp, content string")
    account = score_release.write_release(files, spark.createDataFrame([], METADATA_SCHEMA), root)
    return {r["path"]: tuple(r)[1:] for r in account.collect()}


def test_release_accounts_for_every_record(spark, scratch_dir):
    header = "pdf_id,discipline,page_num,overall_score_pymupdf,scored_at"
    files = [
        made_up_file("a", header, "x,Law,1,0.5,2024-01-01", "x,Law,2,0.5,2024-01-03", "x,Law,0,0.5,2024-01-01", "x,,1,0.5,2024-01-01"),
        # Another column order, a field named like the file's path, and a tie won by the greater path.
        made_up_file("b", "path,scored_at,page_num,discipline,pdf_id,overall_score_pymupdf", "z,2024-01-01,1,Law,x,0.9", "z,2024-01-02,2,Law,x,0.9", "z,2024-01-02,3,Law,x,1.5"),
        made_up_file("c", header, "x,law,1,,2024-01-01", "x,law,1,,2024-01-01", "x,Law,7,NaN,"),
        made_up_file("empty", header),
    ]
    found = release(spark, files, f"{scratch_dir}/release")
    assert found == {"a": (4, 2, 1, 1), "b": (3, 1, 1, 1), "c": (3, 1, 1, 1), "empty": (0, 0, 0, 0)}
    pages = spark.read.parquet(f"{scratch_dir}/release/page_scores").collect()
    assert sorted((r["discipline"], r["page_num"], r["overall_score_pymupdf"], r["path"]) for r in pages) == [
        ("Law", 1, 0.9, "b"), ("Law", 2, 0.5, "a"), ("law", 1, None, "c"),
    ]
    documents = spark.read.parquet(f"{scratch_dir}/release/documents").collect()
    assert [(r["filename"], r["discipline"], r["overall_score_pymupdf"]) for r in documents] == [("extracted_x", "Law", pytest.approx(0.7))]
    assert spark.read.parquet(f"{scratch_dir}/release/invalid_records").count() == 4


def test_release_without_files_is_empty(spark, scratch_dir):
    assert release(spark, [], f"{scratch_dir}/release") == {}


def plain_account(files):
    """The account of headed CSV files by plain loops, each record a dictionary."""

    def number(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return None

    account, latest = {}, {}
    csv.field_size_limit(1 << 30)
    for path, text in files:
        counts = account.setdefault(path, {"records": 0, "invalid": 0, "superseded": 0, "published": 0})
        for row in csv.DictReader(io.StringIO(text, newline="")):
            row = {name.lower(): None if value in ("", *PANDAS_NULL_TOKENS) else value for name, value in row.items() if name}
            page, scores = number(row.get("page_num")), [number(v) for c, v in row.items() if "_score_" in c]
            key = (row["pdf_id"], row["discipline"], page)
            counts["records"] += 1
            if None in (*key, row.get("scored_at")) or page < 1 or any(s is not None and not 0 <= s <= 1 for s in scores):
                counts["invalid"] += 1
            else:
                counts["superseded"] += 1
                latest[key] = max(latest.get(key, ("",)), (row["scored_at"], path))
    for _, path in latest.values():
        account[path]["superseded"] -= 1
        account[path]["published"] += 1
    return {path: tuple(counts.values()) for path, counts in account.items()}


def test_release_of_the_stored_files(spark):
    tables = data_dir("sf0.001")
    _, files = duckdb_rows(f"SELECT path, content FROM read_parquet('{tables}/page_scores_csv.parquet')", tables)
    found = ingest_jobs.publish_score_release(spark, tables).collect()
    assert {r["path"]: tuple(r)[1:] for r in found} == plain_account(files)


def test_cube_tells_null_values_from_subtotals(spark):
    pages = page_key(spark.createDataFrame(
        [("a", "Law", 0.2, None, None), ("a", "Law", 0.4, None, None), ("b", None, float("nan"), 0.5, None)],
        "pdf_id string, discipline string, overall_score_pymupdf double, overall_score_marker double, overall_score_mineru double",
    ))
    meta = spark.createDataFrame(
        [("a", "Law", "en", 1999), ("a", "Law", None, 2000), ("b", None, "en", None)],
        "id_gotriple string, discipline string, language string, year int",
    )
    found = {tuple(r)[:6]: tuple(r)[6:] for r in score_cube(pages, meta).collect()}
    assert found[False, False, False, None, None, None] == (5, pytest.approx(0.3), 0.5, None)
    assert found[True, False, False, None, None, None] == (1, None, 0.5, None)
    assert found[False, True, False, None, "en", None] == (3, pytest.approx(0.3), 0.5, None)
    assert found[True, True, True, "Law", "en", 1990] == (2, pytest.approx(0.3), None, None)
    for grouping in {key[:3] for key in found}:
        assert sum(row[0] for key, row in found.items() if key[:3] == grouping) == 5


def test_judged_documents_are_near_the_exact_numbers(spark):
    tables = data_dir("sf0.01")
    _, exact = duckdb_rows(analysis_jobs.DOCUMENTS_JUDGED_TO_DATE_SQL, tables)
    found = {(r[0], r[1]): r[2:] for r in map(tuple, analysis_jobs.documents_judged_to_date(spark, tables).collect())}
    assert found == {(r[0], r[1]): pytest.approx(r[2:], rel=0.05) for r in exact}


def test_days_can_be_added_in_any_portions(spark, scratch_dir):
    # Late on day 3 a file of day 1 is judged again; one row has no id.
    rows = [(f"d{i % 40}", "Law", TIME + dt.timedelta(hours=i)) for i in range(72)] + [(None, "Art", TIME), ("x", None, TIME), ("x", "Art", None)]
    pages = page_key(spark.createDataFrame(rows, "pdf_id string, discipline string, scored_at timestamp"))
    judged_documents.add_judged_days(pages, f"{scratch_dir}/once")
    for low, high in ((48, 72), (0, 30), (20, 48), (72, 75)):
        portion = spark.createDataFrame(rows[low:high], "pdf_id string, discipline string, scored_at timestamp")
        judged_documents.add_judged_days(page_key(portion), f"{scratch_dir}/portions")
    once, portions = [sorted(map(tuple, judged_documents.read_judged_days(spark, f"{scratch_dir}/{n}").collect())) for n in ("once", "portions")]
    first = TIME.date()
    assert once == portions == [
        ("Art", first, 0.0, 0.0), ("Law", first, 24.0, 24.0),
        ("Law", first + dt.timedelta(1), 24.0, 40.0), ("Law", first + dt.timedelta(2), 24.0, 40.0),
    ]


def test_a_later_run_adds_only_later_rows(spark, scratch_dir):
    tables, root = data_dir("sf0.001"), f"{scratch_dir}/days"
    whole = sorted(map(tuple, analysis_jobs.documents_judged_to_date(spark, tables, root).collect()))
    late = str(max(row[1] for row in whole))
    assert sorted(map(tuple, analysis_jobs.documents_judged_to_date(spark, tables, root, late).collect())) == whole
    alone = analysis_jobs.documents_judged_to_date(spark, tables, f"{scratch_dir}/late", late).collect()
    assert {str(r["day"]) for r in alone} == {late}
