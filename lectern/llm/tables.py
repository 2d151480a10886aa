"""The corpus tables, and writing intermediate results between jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.session import fresh_folder
from lectern.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared column types."""
    return read_table(spark, data_dir, name, SCHEMAS[name])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The copy is computed once, survives the loss of executors, cuts the
    lineage and tells the planner its true size.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of learning: one in five, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0
