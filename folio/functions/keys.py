"""The extracted-file key shared by scores, metadata, Markdown and PDF trees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of every extracted file name; '/', ':' and '.' in the id become '_'.
KEY_PREFIX = "extracted_"
KEY_REPLACED = "/:."
KEY_REPLACEMENT = "___"


def file_key(id_column: Column) -> Column:
    """``extracted_`` plus the id as a string with ``/``, ``:`` and ``.`` as ``_``.

    A null id gives a null key. Nothing is trimmed or case-folded, so ids that
    differ only in those three characters share a key.
    """
    return F.concat(F.lit(KEY_PREFIX), F.translate(id_column.cast("string"), KEY_REPLACED, KEY_REPLACEMENT))
