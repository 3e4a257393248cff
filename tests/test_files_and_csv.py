"""Markdown and PDF trees, and raw score CSV files, built in the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.operators import corpus
from folio.operators.ingest import ingest_score_batches
from folio.sources.files import scan_markdown, scan_pdfs
from folio.functions.csv_records import csv_records
from folio.sources.score_files import quarantine_rows, scan_page_score_files

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
T0 = dt.datetime(2025, 3, 1, 0, 0, 0)

# Made-up extracted texts for the test; one holds a deliberately invalid UTF-8 byte.
MARKDOWN = [
    ("/corpus/markdown/pymupdf/History/extracted_a_pymupdf.md", "a b\n".encode()),
    ("/corpus/markdown/marker/History/extracted_a_marker.md", "a\r\nb".encode()),
    ("/corpus/markdown/mineru/History/extracted_a_mineru.md", "a b".encode()),
    ("/corpus/markdown/pymupdf/Fine Arts/extracted_b+c%20_pymupdf.md", "\U0001F600".encode()),
    ("/corpus/markdown/marker/Fine Arts/extracted_b+c%20_marker.md", b" "),
    ("/corpus/markdown/mineru/Fine Arts/extracted_b+c%20_mineru.md", b""),
    ("/corpus/markdown/marker/Law/extracted_x_marker_marker.md", b"bad \xff utf8"),
    ("/corpus/markdown/marker/Law/_hidden_marker.md", b"hidden"),
    ("/corpus/markdown/marker/Law/extracted_y_marker_meta.json", b"{}"),
    ("/corpus/markdown/marker/Law/extracted_z_mineru.md", b"wrong tool folder"),
    ("/corpus/markdown/marker/Law/Deep/extracted_q_marker.md", b"too deep"),
]


@pytest.fixture()
def markdown_files(spark):
    rows = [(p, T0, len(c), bytearray(c)) for p, c in MARKDOWN]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_scan_markdown_keys_and_decoding(markdown_files):
    rows = {r["path"]: r for r in scan_markdown(markdown_files).collect()}
    assert len(rows) == 7
    crlf = rows["/corpus/markdown/marker/History/extracted_a_marker.md"]
    assert (crlf["tool"], crlf["discipline"], crlf["filename"], crlf["content"]) == ("marker", "History", "extracted_a", "a\nb")
    spaced = rows["/corpus/markdown/pymupdf/Fine Arts/extracted_b+c%20_pymupdf.md"]
    assert (spaced["discipline"], spaced["filename"]) == ("Fine Arts", "extracted_b+c%20")
    assert rows["/corpus/markdown/marker/Law/extracted_x_marker_marker.md"]["filename"] == "extracted_x_marker"
    assert rows["/corpus/markdown/marker/Law/extracted_x_marker_marker.md"]["content"] is None
    assert rows["/corpus/markdown/mineru/Fine Arts/extracted_b+c%20_mineru.md"]["content"] == ""


def test_markdown_stats_cases(markdown_files):
    stats = {(r["tool"], r["filename"]): (r["lines"], r["words"], r["chars"]) for r in corpus.markdown_stats(scan_markdown(markdown_files)).collect()}
    assert stats[("pymupdf", "extracted_a")] == (2, 2, 4)
    assert stats[("marker", "extracted_a")] == (2, 2, 3)
    assert stats[("mineru", "extracted_a")] == (1, 2, 3)
    assert stats[("pymupdf", "extracted_b+c%20")] == (1, 1, 1)
    assert stats[("marker", "extracted_b+c%20")] == (1, 0, 1)
    assert stats[("mineru", "extracted_b+c%20")] == (None, None, None)
    assert stats[("marker", "extracted_x_marker")] == (None, None, None)


def test_words_split_on_every_unicode_space(spark):
    spaces = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
    text = "x" + "x".join(spaces) + "x"
    expected = len(text.split())
    df = spark.createDataFrame([("/corpus/markdown/marker/D/f_marker.md", T0, 1, bytearray(text.encode()))], FILE_SCHEMA)
    words = corpus.markdown_stats(scan_markdown(df)).first()["words"]
    assert words == expected == len(spaces) + 1


def test_attach_markdown_and_coverage(spark, markdown_files):
    docs = spark.createDataFrame([("extracted_a", "History"), ("extracted_b+c%20", "Fine Arts")], "filename string, discipline string")
    texts = scan_markdown(markdown_files)
    from folio.operators.joins import attach_markdown

    flags = {(r["filename"], r["tool"]): r["has_markdown"] for r in attach_markdown(docs, texts).collect()}
    assert flags[("extracted_a", "mineru")] is True
    assert flags[("extracted_b+c%20", "marker")] is True
    assert flags[("extracted_b+c%20", "mineru")] is False
    export = {(r["tool"], r["filename"]): r["file_name"] for r in corpus.markdown_export_table(texts).collect()}
    assert export[("marker", "extracted_b+c%20")] == "extracted_b+c%20_marker.md"
    assert ("mineru", "extracted_b+c%20") not in export


def test_scan_pdfs_paths(spark):
    rows = [
        ("/corpus/pdfs/History/extracted_a.pdf", T0, 3, bytearray(b"pdf")),
        ("/corpus/pdfs/History/extracted_b.PDF", T0, 3, bytearray(b"pdf")),
        ("/corpus/pdfs/History/empty.pdf", T0, 0, bytearray(b"")),
        ("/corpus/pdfs/History/deeper/extracted_c.pdf", T0, 3, bytearray(b"pdf")),
    ]
    pdfs = scan_pdfs(spark.createDataFrame(rows, FILE_SCHEMA)).collect()
    assert {(r["discipline"], r["filename"], r["length"]) for r in pdfs} == {("History", "extracted_a", 3), ("History", "empty", 0)}


def test_paths_may_name_a_host(spark):
    rows = [("hdfs://host:8020/corpus/pdfs/Law/extracted_a.pdf", T0, 3, bytearray(b"pdf"))]
    assert scan_pdfs(spark.createDataFrame(rows, FILE_SCHEMA)).first()["filename"] == "extracted_a"


# -- raw score files -----------------------------------------------------------

HEADER = "pdf_id,discipline,page_num,overall_score_pymupdf,word_count_pymupdf,scored_at,judge_comment"
# Made-up judge-run files for the test, with deliberately broken rows.
FILE_A = (
    "\ufeff" + HEADER + "\r\n"
    'oai:a.org/1,History,1,0.5,100,2025-04-01T10:00:00Z,"said ""fine"", mostly"\r\n'
    'oai:a.org/1,History,2,0.75,NA,2025-04-01 10:00:00,"two\nlines"\r\n'
    "oai:a.org/1,History,3,\"0,75\",10,2025-04-01T10:00:00Z,x\r\n"
    "oai:a.org/1,History,0,0.5,10,2025-04-01T10:00:00Z,x\r\n"
    ",History,4,0.5,10,2025-04-01T10:00:00Z,x\r\n"
    "oai:a.org/1,,4,0.5,10,2025-04-01T10:00:00Z,x\r\n"
    "oai:a.org/1,History,5,0.5,10,01/04/2025,x\r\n"
    "oai:a.org/1,History,6,1.5,10,2025-04-01T10:00:00Z,x\r\n"
    "oai:a.org/1,History,7,0.5\r\n"
)
FILE_B = "filename,discipline,page_number,overall_score_pymupdf,scored_at\nextracted_b,Law,1,null,2025-04-02T00:00:00Z\n"
FILE_C = HEADER + "\n"


@pytest.fixture()
def batches(spark):
    rows = [
        ("/incoming/scores/run-000-00000.csv", T0, FILE_A),
        ("/incoming/scores/run-000-00001.csv", T0 + dt.timedelta(hours=1), FILE_B),
        ("/incoming/scores/run-000-00002.csv", T0 + dt.timedelta(hours=2), FILE_C),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, content string")


def test_csv_records_track_lines_and_raw_text():
    records = list(csv_records(FILE_A))
    assert records[0][0] == 1 and records[0][2][0] == "pdf_id"
    assert records[2][0] == 3 and records[2][2][6] == "two\nlines"
    assert records[3][0] == 5 and records[3][1].startswith("oai:a.org/1,History,3,")
    assert records[1][2][6] == 'said "fine", mostly'


def test_scan_types_fields_by_header_name(batches):
    rows = {(r["path"][-9:], r["line_no"]): r for r in scan_page_score_files(batches).collect()}
    first = rows[("00000.csv", 2)]
    assert first["pdf_id"] == "oai:a.org/1" and first["filename"] is None
    assert first["overall_score_pymupdf"] == 0.5 and first["word_count_pymupdf"] == 100
    assert first["scored_at"] == dt.datetime(2025, 4, 1, 10, 0, 0)
    assert first["judge_comment"] == 'said "fine", mostly'
    assert rows[("00000.csv", 3)]["word_count_pymupdf"] is None
    assert rows[("00000.csv", 3)]["scored_at"] == dt.datetime(2025, 4, 1, 10, 0, 0)
    assert rows[("00000.csv", 5)]["overall_score_pymupdf"] is None
    short = rows[("00000.csv", 11)]
    assert short["overall_score_pymupdf"] == 0.5 and short["scored_at"] is None
    b = rows[("00001.csv", 2)]
    assert (b["filename"], b["pdf_id"], b["page_num"], b["overall_score_pymupdf"]) == ("extracted_b", None, 1, None)
    assert not any(k[0] == "00002.csv" for k in rows)


def test_quarantine_gives_first_failed_rule(batches):
    got = {(r["path"][-9:], r["line_no"]): r["reason"] for r in quarantine_rows(batches).collect()}
    assert got == {
        ("00000.csv", 5): "bad_score",
        ("00000.csv", 6): "bad_page",
        ("00000.csv", 7): "missing_key",
        ("00000.csv", 8): "missing_discipline",
        ("00000.csv", 9): "bad_time",
        ("00000.csv", 10): "bad_score",
        ("00000.csv", 11): "malformed",
    }


def test_ingest_keeps_latest_valid_score_and_prefers_batch_on_ties(spark, batches):
    pages = spark.createDataFrame(
        [
            ("oai:a.org/1", "History", 1, 0.9, T0 + dt.timedelta(days=40)),
            ("oai:a.org/1", "History", 2, 0.1, dt.datetime(2025, 4, 1, 10, 0, 0)),
            ("oai:a.org/1", "History", 9, 0.2, T0),
            ("oai:a.org/1", "History", 8, 7.0, T0),
        ],
        "pdf_id string, discipline string, page_num int, overall_score_pymupdf double, scored_at timestamp",
    )
    curated = {(r["filename"], r["page_num"]): r for r in ingest_score_batches(pages, batches).collect()}
    assert curated[("extracted_oai_a_org_1", 1)]["source"] == "page_scores"
    assert curated[("extracted_oai_a_org_1", 2)]["source"].endswith("00000.csv")
    assert curated[("extracted_oai_a_org_1", 2)]["overall_score_pymupdf"] == 0.75
    assert curated[("extracted_oai_a_org_1", 9)]["overall_score_pymupdf"] == 0.2
    assert ("extracted_oai_a_org_1", 8) not in curated
    assert curated[("extracted_b", 1)]["pdf_id"] is None
    again = ingest_score_batches(pages, batches.unionByName(batches))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, ingest_score_batches(pages, batches).collect()))


def test_header_only_file_gives_no_rows(spark):
    df = spark.createDataFrame([("/incoming/scores/h.csv", T0, FILE_C)], "path string, modification_time timestamp, content string")
    assert scan_page_score_files(df).count() == 0
    assert quarantine_rows(df).where(F.col("path").isNotNull()).count() == 0
