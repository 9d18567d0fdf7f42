"""Landed tables: one Parquet file or folder per table inside a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed table: `<dir>/<name>.parquet`, else `<dir>/<name>`."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
