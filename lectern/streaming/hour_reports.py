"""Trailing-hour viewing totals, sent out once each while the stream runs.

A window is final when a record at least ``delay`` newer than its end has been
read.  The job then writes the window's totals and never changes them.  Between
micro-batches it carries only the minute totals that open windows still need, as
a small table in shared storage.  Everything a micro-batch writes lies in folders
named by its number: a batch that is run again after a failure replaces its own
output, so no total is lost or sent twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lectern.streaming.runner import BATCH_COLUMN, read_appended, start_each_batch, write_update
from lectern.streaming.viewing import (HOUR_PANES, MINUTE_US, SECONDS_PER_RECORD,
                                       decode_view_records, minute_totals_of, sliding_from_minutes)

FINAL_AFTER_MINUTES = 30
REPORTS = "window_start TIMESTAMP, window_end TIMESTAMP, course_name STRING, seconds_watched BIGINT"
PROGRESS = "newest BIGINT, final_until BIGINT, late_records BIGINT, batch_id BIGINT"


class Progress(NamedTuple):
    """The newest record read and the end of the last final window, in microseconds."""

    newest: int | None
    final_until: int | None


def start_hour_reports(records: DataFrame, folder: str, delay_minutes: int = FINAL_AFTER_MINUTES,
                       processing_time: str | None = "1 minute",
                       available_now: bool = False) -> StreamingQuery:
    """Send each course's trailing-hour totals to ``folder`` as windows become final.

    Runs until stopped, looking for new records every ``processing_time``, or
    with ``available_now`` until all present records are read.  Started again
    with the same folder, it goes on where it stopped.  A record that comes
    after its window was sent is missing there, counts in its later windows and
    is reported by :func:`late_records`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = minute_totals_of(batch)
        before, carried = Progress(None, None), None
        if batch_id > 0:
            row = spark.read.schema(PROGRESS).parquet(f"{folder}/progress/batch={batch_id - 1}").first()
            before = Progress(row.newest, row.final_until)
            carried = spark.read.schema(REPORTS).parquet(f"{folder}/open/batch={batch_id - 1}")
        end = F.unix_micros("window_end")
        too_late = F.when(end <= F.lit(before.final_until), F.col("seconds_watched"))
        batch.persist()
        try:
            newest = batch.agg(F.max(F.unix_micros("event_time"))).first()[0]
            late = fresh.agg(F.sum(too_late)).first()[0] or 0
            newest = max((t for t in (before.newest, newest) if t is not None), default=None)
            until = None if newest is None else (newest // MINUTE_US - delay_minutes) * MINUTE_US
            minutes = fresh if carried is None else fresh.unionByName(carried)
            minutes = minutes.groupBy("window_start", "window_end", "course_name").agg(
                F.sum("seconds_watched").alias("seconds_watched"))
            final = sliding_from_minutes(minutes).where(end <= F.lit(until))
            if before.final_until is not None:
                final = final.where(end > F.lit(before.final_until))
            write_update(final, f"{folder}/reports", batch_id)
            # the last window with a minute in it ends an hour after the minute began
            needed = F.unix_micros("window_start") + HOUR_PANES * MINUTE_US
            write_update(minutes.where(needed > F.lit(until)), f"{folder}/open", batch_id)
            write_update(spark.createDataFrame([(newest, until, late // SECONDS_PER_RECORD)],
                                               PROGRESS.rsplit(",", 1)[0]),
                         f"{folder}/progress", batch_id)
        finally:
            batch.unpersist()

    return start_each_batch(decode_view_records(records), handle, f"{folder}/checkpoint",
                            available_now, processing_time)


def sent_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All totals sent so far: window_start, window_end, course_name, seconds_watched."""
    schema = spark.createDataFrame([], REPORTS).schema
    return read_appended(spark, f"{folder}/reports", schema).select(schema.names)


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """(batch_id, late_records): records that missed a window already sent, by micro-batch."""
    schema = spark.createDataFrame([], PROGRESS).schema
    return read_appended(spark, f"{folder}/progress", schema).select(BATCH_COLUMN, "late_records")
