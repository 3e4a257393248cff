"""File trees and landing folders written to a fresh folder and read back through Spark's file sources."""

import os
import tempfile

from folio.operators import corpus
from folio.operators.ingest import ingest_score_batches
from folio.sources.files import read_markdown_tree, read_pdf_tree, scan_markdown, scan_pdfs
from folio.sources.score_files import quarantine_rows, read_landing_folder, scan_page_score_files
from folio.sources.tables import read_file_tree
from folio.streaming import ingest_stream


def write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_markdown_and_pdf_trees_from_disk(spark):
    # Made-up extracted texts and PDF stand-ins for the test.
    root = tempfile.mkdtemp(prefix="folio-tree-")
    md, pdf = os.path.join(root, "markdown"), os.path.join(root, "pdfs")
    write(f"{md}/marker/Arts, Media & Design/extracted_a_marker.md", "one two\r\nthree".encode())
    write(f"{md}/pymupdf/Arts, Media & Design/extracted_a_pymupdf.md", b"")
    write(f"{md}/marker/Law/_draft_marker.md", b"hidden")
    write(f"{md}/marker/Law/extracted_b_marker_meta.json", b"{}")
    write(f"{pdf}/Law/extracted_b.pdf", b"%PDF-1.4")
    write(f"{pdf}/Law/extracted_c.PDF", b"%PDF-1.4")

    texts = scan_markdown(read_file_tree(spark, md), root=md)
    rows = {(r["tool"], r["discipline"], r["filename"]): r["content"] for r in texts.collect()}
    # Spark's binaryFile source skips empty files and names starting with '_'.
    assert rows == {("marker", "Arts, Media & Design", "extracted_a"): "one two\nthree"}
    stats = corpus.markdown_stats(texts).first()
    assert (stats["lines"], stats["words"], stats["chars"]) == (2, 3, 13)

    pdfs = scan_pdfs(read_file_tree(spark, pdf, glob="*.pdf"), root=pdf).collect()
    assert [(r["discipline"], r["filename"], r["length"]) for r in pdfs] == [("Law", "extracted_b", 8)]
    assert read_pdf_tree(spark, pdf).count() == 1
    narrowed = read_markdown_tree(spark, md, tools=["marker"]).collect()
    assert [(r["tool"], r["filename"]) for r in narrowed] == [("marker", "extracted_a")]


# Made-up judge-run files for the test.
RUN_1 = "pdf_id,discipline,page_num,overall_score_pymupdf,scored_at\noai:z.org/1,Law,1,0.5,2025-04-01T00:00:00Z\noai:z.org/1,Law,2,2.0,2025-04-01T00:00:00Z\n"
RUN_2 = "pdf_id,discipline,page_num,overall_score_pymupdf,scored_at\r\noai:z.org/1,Law,1,0.75,2025-04-02 00:00:00\r\n"


def test_landing_folder_batch_and_stream_agree(spark):
    landing = tempfile.mkdtemp(prefix="folio-landing-")
    state = tempfile.mkdtemp(prefix="folio-state-")
    write(os.path.join(landing, "run-1.csv"), RUN_1.encode())
    os.utime(os.path.join(landing, "run-1.csv"), (1_700_000_000, 1_700_000_000))
    write(os.path.join(landing, "run-2.csv"), RUN_2.encode())
    os.utime(os.path.join(landing, "run-2.csv"), (1_700_000_100, 1_700_000_100))

    files = read_landing_folder(spark, landing)
    assert scan_page_score_files(files).count() == 3
    assert [r["reason"] for r in quarantine_rows(files).collect()] == ["bad_score"]

    pages = spark.createDataFrame([], "pdf_id string, discipline string, page_num int, overall_score_pymupdf double, scored_at timestamp")
    batch = {r["page_num"]: r["overall_score_pymupdf"] for r in ingest_score_batches(pages, files).collect()}
    assert batch == {1: 0.75}

    stream = ingest_stream.landing_folder_stream(spark, landing, max_files_per_trigger=1)
    ingest_stream.start_incremental_ingest(
        stream,
        pages,
        curated_root=os.path.join(state, "curated"),
        quarantine_path=os.path.join(state, "quarantine"),
        checkpoint=os.path.join(state, "checkpoint"),
    )
    streamed = {r["page_num"]: r["overall_score_pymupdf"] for r in ingest_stream.read_curated(spark, os.path.join(state, "curated")).collect()}
    assert streamed == batch
