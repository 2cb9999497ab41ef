"""Parquet table sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file or folder holding table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; ``columns`` narrows the scan's ReadSchema."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def shop_events(spark: SparkSession, folder: str) -> DataFrame:
    """The landed bronze events."""
    return read_table(spark, folder, "shop_events")


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export-file lines: file_name, line_no, line."""
    return read_table(spark, folder, "event_lines")


def event_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered append batches, every attempt."""
    return read_table(spark, folder, "event_batches")


def category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The category dimension."""
    return read_table(spark, folder, "category_tree")
