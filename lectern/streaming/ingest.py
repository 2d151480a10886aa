"""The viewing topic as a clean table: every record once, matched to its course.

A topic may deliver a record again at any time, and no record may be left out for
being late, so no watermark can bound what has to be remembered.  The tables
themselves are the memory instead: they have a folder for each block of offsets,
and a micro-batch compares its records with those of the blocks it touches.  The
job holds no state of its own, and its work does not grow with its age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lectern.session import fresh_folder
from lectern.sources.schemas import VIEW_RECORDS
from lectern.sources.streams import table_stream
from lectern.sources.tables import read_table
from lectern.streaming.runner import (BATCH_COLUMN, read_appended, read_folders, run_to_end, start_each_batch,
                                      write_by_folder)

KEY = ["topic", "partition", "offset"]
BLOCK_OFFSETS = 1_000_000
RECORDS = ("topic STRING, partition INT, offset BIGINT, course_id INT, event_time TIMESTAMP, block BIGINT, "
           "batch_id BIGINT")
QUARANTINE = ("topic STRING, partition INT, offset BIGINT, value BINARY, event_time TIMESTAMP, block BIGINT, "
              "batch_id BIGINT")


def matched_records_of(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct topic records with the course whose title they name exactly, or NULL."""
    courses = titles.groupBy(F.col("title").cast("binary").alias("value")).agg(F.min("course_id").alias("course_id"))
    return (records.dropDuplicates(KEY).join(courses, "value", "left")
            .select(*KEY, "value", "course_id", F.col("timestamp").alias("event_time")))


def start_view_ingest(records: DataFrame, titles: DataFrame, folder: str, processing_time: str | None = "1 minute",
                      available_now: bool = False, block_offsets: int = BLOCK_OFFSETS) -> StreamingQuery:
    """Write matched records to ``folder/records`` and all others to ``folder/quarantine``.

    Runs until stopped; started again with the same folder, it goes on where it
    stopped, without a record lost or repeated.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("block", F.floor(F.col("offset") / block_offsets)).persist()
        try:
            blocks = [row.block for row in batch.select("block").distinct().collect()]
            if not blocks:
                return
            # A batch that is run again must not be taken for a repetition of itself.
            known = [read_folders(spark, f"{folder}/{name}", schema, "block", blocks)
                     .where(F.col(BATCH_COLUMN) < batch_id).select(KEY)
                     for name, schema in (("records", RECORDS), ("quarantine", QUARANTINE))]
            fresh = batch.join(known[0].unionAll(known[1]), KEY, "left_anti")
            placed = matched_records_of(fresh, titles).withColumn("block", F.floor(F.col("offset") / block_offsets))
            is_matched = F.col("course_id").isNotNull()
            write_by_folder(placed.where(is_matched).drop("value"), f"{folder}/records", batch_id, "block")
            write_by_folder(placed.where(~is_matched).drop("course_id"), f"{folder}/quarantine", batch_id, "block")
        finally:
            batch.unpersist()

    return start_each_batch(records, handle, f"{folder}/checkpoint", available_now, processing_time,
                            output_mode="append")


def ingested_records(spark: SparkSession, folder: str) -> DataFrame:
    """All matched records so far: topic, partition, offset, course_id, event_time."""
    schema = spark.createDataFrame([], RECORDS).schema
    return read_appended(spark, f"{folder}/records", schema).select(*KEY, "course_id", "event_time")


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records so far that name no course: topic, partition, offset, value, event_time."""
    schema = spark.createDataFrame([], QUARANTINE).schema
    return read_appended(spark, f"{folder}/quarantine", schema).select(*KEY, "value", "event_time")


def live_view_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewing topic's records, each once, with the course that it belongs to."""
    folder = fresh_folder(spark, "live_view_ingest")
    run_to_end(start_view_ingest(table_stream(spark, data_dir, "view_records", VIEW_RECORDS),
                                 read_table(spark, data_dir, "course_titles"), folder,
                                 processing_time=None, available_now=True))
    return ingested_records(spark, folder)


LIVE_VIEW_INGEST_SQL = """
WITH t AS (SELECT encode(title) AS value, min(course_id) AS course_id FROM course_titles GROUP BY title),
r AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM view_records)
SELECT topic, "partition", "offset", course_id, "timestamp" AS event_time FROM r JOIN t USING (value)
"""
