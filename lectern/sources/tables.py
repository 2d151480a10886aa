"""Reading the platform's tables from a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Every read declares its schema, so
column pruning and filter pushdown reach the Parquet scan and a type drift
fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: str | None = None) -> DataFrame:
    """Read one table with its declared column types."""
    ddl = schema or TABLES[name]
    return spark.read.schema(ddl).parquet(table_path(data_dir, name))
