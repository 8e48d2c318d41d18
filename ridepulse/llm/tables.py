"""Text tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.sources.tables import table_path


def read_texts(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A text table (``documents``, ``pages``, ``benchmark``) of a folder."""
    return spark.read.parquet(table_path(tables_dir, name))
