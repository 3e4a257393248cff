"""Add the extracted-file key to metadata and page-score rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from folio.functions.columns import q
from folio.functions.keys import file_key


def metadata_key(meta: DataFrame, id_col: str = "id_gotriple") -> DataFrame:
    """Set ``filename`` from the metadata id, overwriting any existing value.

    Distinct ids may collapse into one key ('a/1' and 'a.1'); both rows keep it.
    """
    if id_col not in meta.columns:
        raise ValueError(f"metadata has no {id_col!r} column")
    return meta.withColumn("filename", file_key(q(id_col)))


def page_key(pages: DataFrame, id_col: str = "pdf_id") -> DataFrame:
    """Keep an existing ``filename``; otherwise derive it from ``pdf_id``.

    Raises when the pages have neither column, since no key can be built.
    """
    if "filename" in pages.columns:
        return pages
    if id_col not in pages.columns:
        raise ValueError(f"page scores have neither 'filename' nor {id_col!r}")
    return pages.withColumn("filename", file_key(q(id_col)))
