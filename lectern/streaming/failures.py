"""Do viewers leave when a server fails?  Viewing around every FATAL log line.

Two streams are joined: log lines timed by their arrival, and view records timed
by their event time.  Both carry a watermark, so a record is kept only while a
failure near it may still be read, and a failure only while records near it may.
Every micro-batch writes the seconds it found as one row per failure and course,
in a folder of its own that a repeated batch replaces; a report adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lectern.session import fresh_folder
from lectern.sources.schemas import LOG_LINES, VIEW_RECORDS
from lectern.sources.streams import table_stream
from lectern.streaming.logs import log_levels_of
from lectern.streaming.runner import (read_appended, run_to_end, start_each_batch, state_partitions_for,
                                      write_update)
from lectern.streaming.viewing import MINUTE_US, SECONDS_PER_RECORD, decode_view_records

FAILURE = "FATAL"
DELAY = "30 minutes"
IMPACT = ("line_id BIGINT, failed_at TIMESTAMP, course_name STRING, seconds_before BIGINT, "
          "seconds_after BIGINT")


def _minute(time: str):
    return F.floor(F.unix_micros(time) / MINUTE_US)


def views_near_failures(lines: DataFrame, records: DataFrame) -> DataFrame:
    """(line_id, failed_at, course_name, event_time) of every view less than a minute from a failure.

    A view exactly a minute before a failure counts, one exactly a minute after
    does not.  Works on tables and, with watermarks set, on streams.
    """
    failures = (log_levels_of(lines).where(F.col("level") == FAILURE)
                .select("line_id", F.col("received_at").alias("failed_at"))
                # A stream join needs equal keys: a failure meets the minutes that it touches.
                .withColumn("minute", F.explode(F.sequence(_minute("failed_at") - 1, _minute("failed_at") + 1))))
    views = decode_view_records(records).select("course_name", "event_time", _minute("event_time").alias("minute"))
    a_minute = F.expr("INTERVAL 1 MINUTE")
    near = ((F.col("event_time") >= F.col("failed_at") - a_minute)
            & (F.col("event_time") < F.col("failed_at") + a_minute))
    return failures.join(views, (failures.minute == views.minute) & near).select(
        "line_id", "failed_at", "course_name", "event_time")


def impact_of(near: DataFrame) -> DataFrame:
    """(line_id, failed_at, course_name, seconds_before, seconds_after) from views near failures."""
    after = F.col("event_time") >= F.col("failed_at")
    return near.groupBy("line_id", "failed_at", "course_name").agg(
        (F.count_if(~after) * SECONDS_PER_RECORD).alias("seconds_before"),
        (F.count_if(after) * SECONDS_PER_RECORD).alias("seconds_after"))


def start_failure_impact(lines: DataFrame, records: DataFrame, folder: str, delay: str = DELAY,
                         processing_time: str | None = "1 minute", available_now: bool = False,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Record in ``folder`` what is watched around failures, until stopped.

    Started again with the same folder, it goes on where it stopped.  A row read
    after one of its own stream that is more than ``delay`` newer may be missed.
    """
    near = views_near_failures(lines.withWatermark("received_at", delay),
                               records.withWatermark("timestamp", delay))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_update(impact_of(batch), f"{folder}/impact", batch_id)

    return start_each_batch(near, handle, f"{folder}/checkpoint", available_now, processing_time,
                            state_partitions=state_partitions, output_mode="append")


def failure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What was watched around every failure so far, by course."""
    found = read_appended(spark, f"{folder}/impact", spark.createDataFrame([], IMPACT).schema)
    return found.groupBy("line_id", "failed_at", "course_name").agg(
        F.sum("seconds_before").alias("seconds_before"), F.sum("seconds_after").alias("seconds_after"))


def live_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds watched per course in the minute before and after each FATAL log line."""
    folder = fresh_folder(spark, "live_failure_impact")
    run_to_end(start_failure_impact(table_stream(spark, data_dir, "log_lines", LOG_LINES),
                                    table_stream(spark, data_dir, "view_records", VIEW_RECORDS), folder,
                                    processing_time=None, available_now=True,
                                    state_partitions=state_partitions_for(spark)))
    return failure_impact(spark, folder)
