"""Splitting CSV text into records, run inside Spark tasks.

This module uses only the standard library and pandas, and is shipped to the
Python workers by value, so executors need no copy of the package to run it.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _strip_line_end(text: str) -> str:
    if text.endswith("\r\n"):
        return text[:-2]
    if text.endswith("\n") or text.endswith("\r"):
        return text[:-1]
    return text


def csv_records(content: str) -> Iterator[tuple[int, str, list[str]]]:
    """``(line_no, raw, fields)`` for every record of one CSV text, header first.

    A leading byte-order mark is dropped; LF, CRLF and CR all end a line;
    quoted fields may hold doubled quotes and line breaks. ``line_no`` is the
    file line where the record starts and ``raw`` the record's text without
    its final line end. Blank lines are skipped.
    """
    if content.startswith("\ufeff"):
        content = content[1:]
    lines: list[str] = []

    def source():
        for line in io.StringIO(content, newline=""):
            lines.append(line)
            yield line

    csv.field_size_limit(2**31 - 1)  # a comment may be longer than the module's default allows
    reader = csv.reader(source(), strict=False)
    consumed = 0
    for fields in reader:
        start = consumed + 1
        raw = _strip_line_end("".join(lines[consumed : reader.line_num]))
        consumed = reader.line_num
        if not fields:
            continue
        yield start, raw, fields


def header_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: the distinct header names of a batch of files (content), with a position."""
    for files in batches:
        found = {}
        for content in files["content"]:
            _, _, header = next(csv_records(content or ""), (0, "", []))
            for i, name in enumerate(header):
                found.setdefault(name.strip(), i)
        yield pd.DataFrame({"position": list(found.values()), "name": list(found)})


# A batch of files is handed on in frames of this many records, which bounds memory.
RECORDS_PER_FRAME = 5000


def split_files(batches: Iterator[pd.DataFrame], lookups: dict[str, list[str]]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: files (path, modification_time, content) in, one row per record out.

    Each output row has the file's path and time, the record's starting line,
    its raw text, its field count, the header's field count, whether the
    header has a ``filename`` column, and for every entry of ``lookups`` the
    text of the first listed header column present (None when the file lacks
    the column or the record is too short).
    """
    fixed = ["path", "modification_time", "line_no", "raw", "field_count", "header_count", "has_filename"]
    names = [*fixed, *lookups]
    for files in batches:
        out = {name: [] for name in names}
        for path, mtime, content in zip(files["path"], files["modification_time"], files["content"]):
            positions = None
            for line_no, raw, fields in csv_records(content or ""):
                if positions is None:
                    header = [name.strip() for name in fields]
                    index = {}
                    for i, name in enumerate(header):
                        index.setdefault(name, i)
                    positions = {key: next((index[n] for n in names if n in index), None) for key, names in lookups.items()}
                    header_count = len(header)
                    has_filename = "filename" in index
                    continue
                out["path"].append(path)
                out["modification_time"].append(mtime)
                out["line_no"].append(line_no)
                out["raw"].append(raw)
                out["field_count"].append(len(fields))
                out["header_count"].append(header_count)
                out["has_filename"].append(has_filename)
                for key, pos in positions.items():
                    out[key].append(fields[pos] if pos is not None and pos < len(fields) else None)
                if len(out["path"]) >= RECORDS_PER_FRAME:
                    yield pd.DataFrame(out, columns=names)
                    out = {name: [] for name in names}
        if out["path"]:
            yield pd.DataFrame(out, columns=names)
