"""Paging through a result table in a stable order.

A page is a top-k: Spark sorts each partition, keeps ``offset + n`` rows per
partition and merges them, so no full sort of the table is needed. Cost grows
with the offset, not with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.columns import page_column, q

DOCUMENT_ORDER = ("filename", "discipline")


def _order(df: DataFrame, order_by):
    """``order_by``, or filename, discipline and (on page tables) the page number."""
    if order_by is not None:
        names = list(order_by)
    else:
        names = [c for c in DOCUMENT_ORDER if c in df.columns]
        page = page_column(df)
        if page is not None:
            names.append(page)
    return [q(c).asc_nulls_last() for c in names]


def paginate(df: DataFrame, page: int = 1, rows_per_page: int = 25, order_by=None, with_position: bool = True) -> DataFrame:
    """Rows at 0-based positions ``(page - 1) * n`` to ``page * n - 1``; empty past the end.

    With ``with_position`` a ``position`` column gives each row's 0-based
    position in the whole table. The numbering runs over the slice only, which
    holds at most ``rows_per_page`` rows.
    """
    if page < 1 or rows_per_page < 1:
        raise ValueError("page and rows_per_page start at 1")
    start = (page - 1) * rows_per_page
    order = _order(df, order_by)
    sliced = df.orderBy(*order).offset(start).limit(rows_per_page)
    if not with_position:
        return sliced
    position = (F.lit(start) + F.row_number().over(Window.orderBy(*order)) - 1).cast("long")
    return sliced.select(position.alias("position"), *[q(c) for c in df.columns])


def select_row(df: DataFrame, page: int = 1, rows_per_page: int = 25, index: int = 0, order_by=None) -> DataFrame:
    """The full row at position ``(page - 1) * rows_per_page + index``, or no row."""
    position = (page - 1) * rows_per_page + index
    return df.orderBy(*_order(df, order_by)).offset(position).limit(1)


def pagination_info(df: DataFrame, page: int = 1, rows_per_page: int = 25) -> DataFrame:
    """Total rows, total pages (0 for no rows), first and last row number shown."""
    start = (page - 1) * rows_per_page
    total = F.count(F.lit(1))
    return df.agg(total.alias("total_rows")).select(
        F.col("total_rows"),
        F.ceil(F.col("total_rows") / F.lit(rows_per_page)).cast("long").alias("total_pages"),
        F.lit(start + 1).cast("long").alias("first_row"),
        F.least(F.lit(page * rows_per_page).cast("long"), F.col("total_rows")).alias("last_row"),
    )
