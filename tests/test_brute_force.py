"""Round trips and brute-force checks for the CSV record splitter, the file key and text counts."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folio.functions.csv_records import csv_records
from folio.functions.keys import file_key
from folio.functions.text import WHITESPACE
from folio.operators.corpus import markdown_stats
from folio.sources.files import scan_markdown

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r;:/.é')), max_size=8)
ROWS = st.lists(st.lists(FIELD, min_size=3, max_size=3), min_size=1, max_size=6)


@settings(max_examples=200, deadline=None)
@given(rows=ROWS, line_end=st.sampled_from(["\n", "\r\n"]), bom=st.booleans())
def test_records_round_trip_through_csv_writer(rows, line_end, bom):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
    writer.writerow(["x", "y", "z"])
    writer.writerows(rows)
    text = ("\ufeff" if bom else "") + buffer.getvalue()
    records = list(csv_records(text))
    assert [fields for _, _, fields in records] == [["x", "y", "z"], *rows]
    line = 1
    for start, raw, fields in records:
        assert start == line
        line += raw.count("\n") + raw.count("\r") - raw.count("\r\n") + 1


@settings(max_examples=50, deadline=None)
@given(ids=st.lists(st.text(alphabet=st.sampled_from(list("ab1/:._ -é")), max_size=10), min_size=1, max_size=20))
def test_file_key_matches_its_definition(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r[0] for r in df.select(file_key(F.col("id"))).collect()]
    assert got == ["extracted_" + i.translate(str.maketrans("/:.", "___")) for i in ids]


TEXT = st.text(alphabet=st.sampled_from(["a", "é", "\U0001F600", "\r", "\n", *WHITESPACE]), max_size=40)


@settings(max_examples=30, deadline=None)
@given(texts=st.lists(TEXT, min_size=1, max_size=25))
def test_text_counts_match_python_definitions(spark, texts):
    rows = [(f"/corpus/markdown/marker/D/f{i}_marker.md", bytearray(t.encode())) for i, t in enumerate(texts)]
    files = spark.createDataFrame(rows, "path string, content binary")
    got = {r["filename"]: (r["lines"], r["words"], r["chars"]) for r in markdown_stats(scan_markdown(files)).collect()}
    for i, t in enumerate(texts):
        text = t.replace("\r\n", "\n").replace("\r", "\n")
        want = (text.count("\n") + 1, len(text.split()), len(text)) if text else (None, None, None)
        assert got[f"f{i}"] == want
