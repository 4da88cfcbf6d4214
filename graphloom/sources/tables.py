"""Stored input tables: one Parquet dataset per table below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_pattern(base_dir: str, name: str) -> str:
    """Path pattern for streams that matches the table ``name`` alone, be it one file or a folder of part files."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"
