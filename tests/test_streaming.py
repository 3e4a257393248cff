"""Streams stopped and restarted between files end equal to the batch answer."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from folio.functions.columns import nan_to_null
from folio.operators import ingest, quality
from folio.operators.tools import tool_rows
from folio.plans import ingest_jobs, stream_jobs
from folio.sources.score_files import quarantine_rows
from folio.sources.tables import PAGE_SCORES_SCHEMA, SCORE_BATCHES_SCHEMA
from folio.streaming import document_refresh, ingest_stream
from folio.streaming import page_streams as ps
from folio.streaming.batch_parts import read_batches, write_batch
from oracle import data_dir

PAGE_COLUMNS = [f.name for f in PAGE_SCORES_SCHEMA.fields]


def split_file(source: str, parts: int) -> tuple[str, list[str]]:
    """Write ``source`` as ``parts`` consecutive Parquet files (oldest first) in a staging folder."""
    table = pq.read_table(source)
    staging = tempfile.mkdtemp(prefix="folio-split-")
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return staging, names


def land(files, folder):
    for f in files:
        shutil.copy2(f, folder)


@pytest.fixture()
def pages_path():
    return os.path.join(data_dir("sf0.001"), "page_scores.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_scores_resume_after_stop(spark, pages_path):
    _, files = split_file(pages_path, 4)
    landing, state = tempfile.mkdtemp(prefix="folio-land-"), tempfile.mkdtemp(prefix="folio-state-")
    out, checkpoint = os.path.join(state, "out"), os.path.join(state, "checkpoint")
    land(files[:2], landing)
    ps.start_latest_scores(ps.page_score_stream(spark, landing, max_files_per_trigger=1), out, checkpoint)
    land(files[2:], landing)
    ps.start_latest_scores(ps.page_score_stream(spark, landing, max_files_per_trigger=1), out, checkpoint)
    streamed = ps.read_latest_scores(spark, out)
    batch = quality.latest_page_scores(spark.read.parquet(pages_path))
    assert streamed.count() == batch.count()
    got = {(r["pdf_id"], r["discipline"], r["page_num"]): r["scored_at"] for r in streamed.collect()}
    want = {(r["pdf_id"], r["discipline"], r["page_num"]): r["scored_at"] for r in batch.collect()}
    assert got == want


def test_discipline_means_resume_and_match_batch(spark, pages_path):
    _, files = split_file(pages_path, 3)
    landing, state = tempfile.mkdtemp(prefix="folio-land-"), tempfile.mkdtemp(prefix="folio-state-")
    out, checkpoint = os.path.join(state, "out"), os.path.join(state, "checkpoint")
    for f in files:
        land([f], landing)
        ps.start_discipline_means(ps.page_score_stream(spark, landing), out, checkpoint)
    streamed = {(r["discipline"], r["tool"]): (r["pages"], r["mean_overall"]) for r in ps.read_discipline_means(spark, out).collect()}
    long = tool_rows(spark.read.parquet(pages_path).where(F.col("discipline").isNotNull()), ["discipline"])
    batch = long.groupBy("discipline", "tool").agg(F.count("overall").alias("n"), F.avg("overall").alias("m")).where("n > 0")
    want = {(r["discipline"], r["tool"]): (r["n"], r["m"]) for r in batch.collect()}
    assert streamed.keys() == want.keys()
    for key, (n, m) in want.items():
        assert streamed[key][0] == n and streamed[key][1] == pytest.approx(m)


def test_dedup_emits_each_distinct_row_once(spark, pages_path):
    _, files = split_file(pages_path, 3)
    landing, state = tempfile.mkdtemp(prefix="folio-land-"), tempfile.mkdtemp(prefix="folio-state-")
    out, checkpoint = os.path.join(state, "out"), os.path.join(state, "checkpoint")
    land(files[:1], landing)
    ps.start_dedup(ps.page_score_stream(spark, landing), out, checkpoint)
    land(files[1:], landing)
    ps.start_dedup(ps.page_score_stream(spark, landing), out, checkpoint)
    ps.start_dedup(ps.page_score_stream(spark, landing), out, checkpoint)
    streamed = spark.read.parquet(out).select(*PAGE_COLUMNS)
    distinct = spark.read.parquet(pages_path).distinct()
    assert streamed.count() == distinct.count()
    assert streamed.exceptAll(distinct).count() == 0 and distinct.exceptAll(streamed).count() == 0


def test_hourly_volume_matches_batch_counts(spark, pages_path):
    _, files = split_file(pages_path, 2)
    landing, state = tempfile.mkdtemp(prefix="folio-land-"), tempfile.mkdtemp(prefix="folio-state-")
    out, checkpoint = os.path.join(state, "out"), os.path.join(state, "checkpoint")
    for f in files:
        land([f], landing)
        ps.start_hourly_volume(ps.page_score_stream(spark, landing), out, checkpoint)
    streamed = {r["window_start"]: r["pages"] for r in ps.read_hourly_volume(spark, out).collect()}
    pages = spark.read.parquet(pages_path)
    batch = pages.groupBy(F.date_trunc("hour", "scored_at").alias("h")).count()
    want = {r["h"]: r["count"] for r in batch.collect()}
    assert streamed == want


def test_incremental_ingest_equals_batch_ingest_across_restarts(spark):
    tables = data_dir("sf0.01")
    table = pq.read_table(os.path.join(tables, "score_batches.parquet"))
    order = pc.sort_indices(table, sort_keys=[("modification_time", "ascending"), ("path", "ascending")])
    landing, state = tempfile.mkdtemp(prefix="folio-land-"), tempfile.mkdtemp(prefix="folio-state-")
    staging = tempfile.mkdtemp(prefix="folio-split-")
    files = []
    for i, idx in enumerate(order.to_pylist()):
        name = os.path.join(staging, f"batch-{i:03d}.parquet")
        pq.write_table(table.take([idx]), name)
        files.append(name)
    pages = spark.read.parquet(os.path.join(tables, "page_scores.parquet"))
    roots = dict(
        curated_root=os.path.join(state, "curated"),
        quarantine_path=os.path.join(state, "quarantine"),
        checkpoint=os.path.join(state, "checkpoint"),
    )
    for f in files:
        land([f], landing)
        stream = ingest_stream.score_file_stream(spark, landing, max_files_per_trigger=1)
        ingest_stream.start_incremental_ingest(stream, pages, **roots)
    ingest_stream.start_incremental_ingest(ingest_stream.score_file_stream(spark, landing), pages, **roots)
    streamed = ingest_stream.read_curated(spark, roots["curated_root"])
    all_files = spark.read.schema(SCORE_BATCHES_SCHEMA).parquet(os.path.join(tables, "score_batches.parquet"))
    batch = ingest.ingest_score_batches(pages, all_files)
    assert _rows(streamed) == _rows(batch)
    quarantined = ingest_stream.read_quarantine(spark, roots["quarantine_path"])
    assert _rows(quarantined) == _rows(quarantine_rows(all_files))


def test_a_replayed_batch_has_one_effect(spark, scratch_dir):
    for batch_id, rows in [(0, 3), (0, 5), (1, 7), (1, 7)]:
        write_batch(spark.range(rows), scratch_dir, batch_id)
    counts = read_batches(spark, scratch_dir).groupBy("batch").count().collect()
    assert {r["batch"]: r["count"] for r in counts} == {0: 5, 1: 7}


def test_late_flags_match_a_sequential_scan(spark):
    base = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    offsets_hours = [0, 5, 2, 100, 20, 30, 101, 10, 200, 120, 129, 128]
    rows = [(f"d{i}", "x", i + 1, base + dt.timedelta(hours=h)) for i, h in enumerate(offsets_hours)]
    folder = tempfile.mkdtemp(prefix="folio-late-")
    schema = pa.schema([("pdf_id", pa.string()), ("discipline", pa.string()), ("page_num", pa.int32()), ("scored_at", pa.timestamp("us", tz="UTC"))])
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), os.path.join(folder, "p.parquet"), row_group_size=3)
    pages = spark.read.schema("pdf_id string, discipline string, page_num int, scored_at timestamp").parquet(folder)
    flags = {r["pdf_id"]: r["is_late"] for r in ps.late_page_scores(pages, "72 hours", block_rows=4).collect()}
    seen, want = None, {}
    for pdf_id, _, _, ts in rows:
        want[pdf_id] = seen is not None and ts < seen - dt.timedelta(hours=72)
        seen = ts if seen is None else max(seen, ts)
    assert flags == want
    assert sum(want.values()) == 3


def test_nan_scores_count_as_missing_in_latest(spark):
    df = spark.createDataFrame(
        [("a", "x", 1, float("nan"), dt.datetime(2025, 1, 1))],
        "pdf_id string, discipline string, page_num int, overall_score_pymupdf double, scored_at timestamp",
    )
    assert quality.latest_page_scores(df).first()["overall_score_pymupdf"] is None
    assert nan_to_null(df).first()["overall_score_pymupdf"] is None


def test_long_running_stream_picks_up_new_files(spark, pages_path):
    _, files = split_file(pages_path, 2)
    landing, state = tempfile.mkdtemp(prefix="folio-land-"), tempfile.mkdtemp(prefix="folio-state-")
    out, checkpoint = os.path.join(state, "out"), os.path.join(state, "checkpoint")
    land(files[:1], landing)
    query = ps.start_latest_scores(ps.page_score_stream(spark, landing), out, checkpoint, processing_time="1 second")
    try:
        query.processAllAvailable()
        land(files[1:], landing)
        query.processAllAvailable()
    finally:
        query.stop()
    streamed = ps.read_latest_scores(spark, out)
    assert streamed.count() == quality.latest_page_scores(spark.read.parquet(pages_path)).count()


def test_hourly_volume_counts_rows_however_late(spark):
    schema = pa.schema([("pdf_id", pa.string()), ("discipline", pa.string()), ("page_num", pa.int32()), ("scored_at", pa.timestamp("us", tz="UTC"))])
    t = dt.datetime(2025, 6, 10, 12, 30, tzinfo=dt.timezone.utc)
    batches = [
        [("a", "x", 1, t)],
        [("b", "x", 1, t - dt.timedelta(hours=10)), ("c", "x", 1, t - dt.timedelta(hours=100))],
        [("d", "x", 1, t - dt.timedelta(days=20)), ("e", "x", 1, t)],
    ]
    landing, state = tempfile.mkdtemp(prefix="folio-land-"), tempfile.mkdtemp(prefix="folio-state-")
    out, checkpoint = os.path.join(state, "out"), os.path.join(state, "checkpoint")
    for i, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), os.path.join(landing, f"p{i}.parquet"))
        ps.start_hourly_volume(ps.page_score_stream(spark, landing), out, checkpoint)
    got = {r["window_start"].replace(tzinfo=None): r["pages"] for r in ps.read_hourly_volume(spark, out).collect()}
    hour = t.replace(minute=0, tzinfo=None)
    late = [dt.timedelta(hours=10), dt.timedelta(hours=100), dt.timedelta(days=20)]
    assert got == {hour: 2, **{hour - lateness: 1 for lateness in late}}


def test_dedup_judges_a_backlog_by_landing_time(spark, scratch_dir):
    """Repeats within an hour of each other are dropped although the stream stood still for days between them."""
    schema = pa.schema([("pdf_id", pa.string()), ("perplexity_marker", pa.float64())])
    landing = tempfile.mkdtemp(prefix="folio-land-")
    rows = [("a", None), ("a", float("nan")), ("b", 1.0)]
    for i, minute in enumerate([0, 30, 59]):
        name = os.path.join(landing, f"p{i}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in [*rows, (f"new {i}", 0.0)]], schema=schema), name)
        os.utime(name, (1_700_000_000 + 60 * minute,) * 2)
        stream = ps.page_score_stream(spark, landing, max_files_per_trigger=1)
        ps.start_dedup(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    found = [r["pdf_id"] for r in spark.read.parquet(f"{scratch_dir}/out").collect()]
    assert sorted(found) == ["a", "a", "b", "new 0", "new 1", "new 2"]


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    source = data_dir("sf0.001")
    for name in ("page_scores", "score_batches", "doc_metadata"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (stream_jobs.streaming_discipline_means, stream_jobs.streaming_dedup_page_scores, ingest_jobs.incremental_score_ingest):
        assert job(spark, scratch_dir).count() == job(spark, source).count() > 0
    with pytest.raises(AnalysisException):
        stream_jobs.streaming_discipline_means(spark, f"{scratch_dir}/missing")


@pytest.mark.parametrize("files_per_batch", [2, None])
def test_document_refresh_recomputes_only_changed_documents(spark, scratch_dir, files_per_batch):
    tables = data_dir("sf0.01")
    table = pq.read_table(os.path.join(tables, "score_batches.parquet")).slice(0, 6)
    pages = spark.read.parquet(os.path.join(tables, "page_scores.parquet"))
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "root")
    os.mkdir(landing)

    def apply(numbers):
        for i in numbers:
            pq.write_table(table.slice(i % 6, 1), os.path.join(landing, f"file-{i}.parquet"))
        stream = ingest_stream.score_file_stream(spark, landing, max_files_per_trigger=files_per_batch)
        document_refresh.start_document_refresh(stream, pages, root)
        return _rows(document_refresh.read_documents(spark, root))

    def recomputed():
        written = read_batches(spark, f"{root}/documents")
        return {r["batch"]: r["count"] for r in written.groupBy("batch").count().collect()}

    apply([0])
    published = len(document_refresh.read_documents(spark, root).collect())
    found = apply([3, 1, 5, 4, 2])
    files = spark.createDataFrame(table.to_pandas(), SCORE_BATCHES_SCHEMA)
    curated = ingest.ingest_score_batches(pages, files)
    tools = ("pymupdf", "marker", "mineru")
    want = curated.groupBy("filename", "discipline").agg(
        F.count("*"), *[F.avg(f"{m}_{t}") for m in ("overall_score", "word_count") for t in tools], F.max("scored_at")
    )
    for got, expected in zip(found, _rows(want), strict=True):
        assert got[:3] + got[-1:] == expected[:3] + expected[-1:]
        assert [v is None for v in got] == [v is None for v in expected]
        assert [v or 0 for v in got[3:-1]] == pytest.approx([v or 0 for v in expected[3:-1]])
    counts = recomputed()
    assert counts.pop(0) == published
    assert 0 < max(counts.values()) < published / 2
    # The same files again, under other names, change nothing.
    assert apply(range(6, 12)) == found
    assert recomputed() == {0: published, **counts}
