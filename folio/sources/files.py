"""Extracted-Markdown and source-PDF trees as DataFrames.

Both trees are addressed by path: ``<root>/<tool>/<discipline>/<filename>_<tool>.md``
for text and ``<root>/<discipline>/<filename>.pdf`` for PDFs. The input is any
DataFrame shaped like Spark's binaryFile source (``path``, ``length``,
``content``), whether listed live with :func:`folio.sources.tables.read_file_tree`
or captured earlier as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import TOOLS
from folio.functions.text import decode_utf8
from folio.sources.tables import read_file_tree

MARKDOWN_ROOT = "/corpus/markdown"
PDF_ROOT = "/corpus/pdfs"

# An optional URI scheme and host, such as 'file:' or 'hdfs://host:8020', that
# the binaryFile source puts in front.
_SCHEME = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?"


def markdown_path_pattern(root: str = MARKDOWN_ROOT) -> str:
    """Groups: tool, discipline, filename. The name must end in ``_<tool>.md``
    and must not start with ``_``."""
    return _SCHEME + r"\Q" + root.rstrip("/") + r"\E/([^/]+)/([^/]+)/([^/_][^/]*)_\1\.md$"


def pdf_path_pattern(root: str = PDF_ROOT) -> str:
    """Groups: discipline, filename. Exactly two levels, lower-case ``.pdf``."""
    return _SCHEME + r"\Q" + root.rstrip("/") + r"\E/([^/]+)/([^/]+)\.pdf$"


def _matches(path: Column, pattern: str) -> Column:
    return path.rlike(pattern)


def scan_markdown(files: DataFrame, root: str = MARKDOWN_ROOT, tools=None) -> DataFrame:
    """Every extracted Markdown file with its tool, discipline, file key and text.

    ``content`` is the bytes decoded as UTF-8 with CRLF and lone CR as LF; null
    when the bytes are not valid UTF-8 and ``''`` when the file is empty.
    Hidden names and paths of any other form give no row. ``tools`` narrows
    the tool folders read.
    """
    pattern = markdown_path_pattern(root)
    path = F.col("path")
    out = files.where(_matches(path, pattern)).select(
        F.regexp_extract(path, pattern, 1).alias("tool"),
        F.regexp_extract(path, pattern, 2).alias("discipline"),
        F.regexp_extract(path, pattern, 3).alias("filename"),
        path.alias("path"),
        decode_utf8(F.col("content")).alias("content"),
    )
    if tools is not None:
        out = out.where(F.col("tool").isin(list(tools)))
    return out


def scan_pdfs(files: DataFrame, root: str = PDF_ROOT, with_content: bool = False) -> DataFrame:
    """Every source PDF with its discipline, file key, path and size in bytes.

    Empty files are kept here (length 0). Bytes are only returned on request,
    so that the scan prunes the content column.
    """
    pattern = pdf_path_pattern(root)
    path = F.col("path")
    cols = [
        F.regexp_extract(path, pattern, 1).alias("discipline"),
        F.regexp_extract(path, pattern, 2).alias("filename"),
        path.alias("path"),
        F.col("length").cast("long").alias("length"),
    ]
    if with_content:
        cols.append(F.col("content"))
    return files.where(_matches(path, pattern)).select(*cols)


def read_markdown_tree(spark, root: str = MARKDOWN_ROOT, tools=TOOLS) -> DataFrame:
    """The Markdown files of the given tools, listing only their folders and ``*.md`` names."""
    folders = [f"{root.rstrip('/')}/{t}" for t in tools]
    files = None
    for folder in folders:
        part = read_file_tree(spark, folder, glob="*.md")
        files = part if files is None else files.unionByName(part)
    return scan_markdown(files, root=root, tools=tools)


def read_pdf_tree(spark, root: str = PDF_ROOT, with_content: bool = False) -> DataFrame:
    """The PDFs under ``root``, listing only ``*.pdf`` names."""
    return scan_pdfs(read_file_tree(spark, root, glob="*.pdf"), root=root, with_content=with_content)
