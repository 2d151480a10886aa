"""Readers for delimited text and plain-text files, and small literal tables.

These cover the ways the platform receives data outside Parquet: headerless
CSV exports with positional columns, CSV files named by a header, text files
read one line per row, and globbed folders of export files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A null marker that never occurs in text: with it, an empty unquoted field
# reads as NULL while a quoted empty field ("") reads as the empty string.
_NO_NULL_TEXT = "\u0001"


def scan_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line of the text files at ``path``, in column ``value``.

    Lines are split at LF with an optional CR, so Windows line ends vanish.
    Works for local paths and any Hadoop-compatible URI (hdfs://, s3a://).
    """
    return spark.read.text(path)


def scan_csv_header(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV named by its header line; every column is read as text.

    Spaces around values are kept, an empty unquoted field is NULL and a
    quoted empty field is the empty string.
    """
    return (spark.read.option("header", True)
            .option("nullValue", _NO_NULL_TEXT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .csv(path))


def scan_csv_infer(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV named by its header with inferred types.

    Inference costs a full extra pass over the files, so prefer
    :func:`scan_csv_typed` for large inputs.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def scan_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: str | StructType,
                   header: bool = False, columns: Iterable[str] | None = None) -> DataFrame:
    """CSV with declared, positional column types.

    Quoted fields keep their commas and surrounding spaces are kept, so a
    title such as ``"Spark, the basics "`` survives intact.  A value that does
    not fit its declared type fails the read (``FAILFAST``) instead of turning
    into NULL.  Fields beyond the declared ones are ignored.  ``columns``
    keeps only the named columns, which the CSV reader then skips parsing.
    """
    reader = (spark.read.schema(schema)
              .option("header", header)
              .option("mode", "FAILFAST")
              .option("nullValue", _NO_NULL_TEXT)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("quote", '"')
              .option("escape", '"'))
    df = reader.csv(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_csv_glob(spark: SparkSession, folder: str, pattern: str, schema: str | StructType,
                  columns: Iterable[str] | None = None) -> DataFrame:
    """All files in ``folder`` whose names match ``pattern``, as one typed table."""
    reader = (spark.read.schema(schema)
              .option("mode", "FAILFAST")
              .option("nullValue", _NO_NULL_TEXT)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("escape", '"')
              .option("pathGlobFilter", pattern))
    df = reader.csv(folder)
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_parquet_glob(spark: SparkSession, folder: str, pattern: str, schema: str | StructType,
                      columns: Iterable[str] | None = None) -> DataFrame:
    """Every Parquet file or folder in ``folder`` matching ``pattern``, as one table.

    The pattern is a path glob, so a match may be a single file or a folder
    of part files.
    """
    df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{pattern}")
    if columns is not None:
        df = df.select(*columns)
    return df


def inline_table(spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType) -> DataFrame:
    """A small literal table, for lookups and examples.

    Only for data whose size is fixed by the code (a handful of rows); it is
    built on the driver.
    """
    return spark.createDataFrame(list(rows), schema)


def write_csv(df: DataFrame, path: str, header: bool = False, files: int | None = None,
              mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV that the readers here read back unchanged.

    Values keep their surrounding spaces and quotes are escaped by doubling.
    ``files`` fixes the number of output files.
    """
    out = df.repartition(files) if files else df
    (out.write.mode(mode).option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(path))
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
