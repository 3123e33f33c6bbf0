"""Loading the stored tables.

Every input is a Parquet table named after its content (``wind_lines``,
``wind_docs``, ``region_conf``, ``vital_rows``, ``arff_lines``) inside one
folder. Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan, so a job reads only what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("wind_lines", "wind_docs", "region_conf", "vital_rows", "arff_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
