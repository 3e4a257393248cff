"""A folder of input tables, one ``<name>.parquet`` per table, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.sources.tables import scan_file_table, scan_metadata, scan_page_scores, scan_score_batches


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A table's path in the form that a file stream reads, be it one file or a folder of part files.

    A stream's source must be a folder or a pattern, so the last letter of the
    name becomes a pattern that matches only itself. Raises if there is no table.
    """
    spark.read.parquet(table_path(root, name))
    return table_path(root, f"{name[:-1]}[{name[-1]}]")


class Tables:
    """Readers for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def page_scores(self) -> DataFrame:
        return scan_page_scores(self.spark, self.path("page_scores"))

    def metadata(self) -> DataFrame:
        return scan_metadata(self.spark, self.path("doc_metadata"))

    def markdown_files(self) -> DataFrame:
        return scan_file_table(self.spark, self.path("markdown_files"))

    def pdf_files(self) -> DataFrame:
        return scan_file_table(self.spark, self.path("pdf_files"))

    def score_batches(self) -> DataFrame:
        return scan_score_batches(self.spark, self.path("score_batches"))

    def page_scores_csv(self) -> DataFrame:
        return scan_score_batches(self.spark, self.path("page_scores_csv"))
