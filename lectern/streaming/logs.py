"""Live server logs: levels as lines arrive, and counts in sliding windows.

Lines are timed by their arrival (``received_at``).  Sliding counts are kept
as five-second pane counts in the stream's state; each micro-batch re-totals
only the two-minute windows its changed panes belong to, so a line is counted
once rather than expanded into 24 windows.  The transformations are
plain DataFrame functions, so the same code runs on a file replay, a socket
feed or a batch table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lectern.functions.text import drop_trailing_cr
from lectern.plans.logs import HEADER_PREFIX
from lectern.session import fresh_folder
from lectern.sources.schemas import LOG_LINES
from lectern.sources.streams import table_stream
from lectern.streaming.panes import sliding_from_panes, window_starts_of_pane
from lectern.streaming.runner import (latest_per_key, latest_rows, read_appended, read_folders, run_to_end,
                                      start_append, start_each_batch, state_partitions_for,
                                      write_by_folder, write_update)

WINDOW = "2 minutes"
SLIDE = "5 seconds"
PANE_US = 5 * 1_000_000
PANES_PER_WINDOW = 24
HOUR_US = 3_600 * 1_000_000
WINDOW_COUNTS = StructType([StructField("window_start", TimestampType()),
                            StructField("window_end", TimestampType()),
                            StructField("level", StringType()),
                            StructField("messages", LongType())])
PANES = ("window_start TIMESTAMP, window_end TIMESTAMP, level STRING, messages BIGINT, "
         "hour INT, batch_id BIGINT")


def log_levels_of(lines: DataFrame, separator: str = ",") -> DataFrame:
    """(line_id, level, received_at) of every non-header line.

    level is the text before the first ``separator``, or the whole line
    without one, after removing one trailing carriage return.  Stateless,
    append-only.
    """
    text = drop_trailing_cr("line")
    staged = lines.select("line_id", text.alias("text"), "received_at")
    staged = staged.where(~F.startswith(F.col("text"), F.lit(HEADER_PREFIX)))
    return staged.select("line_id",
                         F.substring_index(F.col("text"), separator, 1).alias("level"),
                         "received_at")


def level_window_counts_of(levels: DataFrame, size: str = WINDOW, slide: str = SLIDE,
                           watermark: str | None = None) -> DataFrame:
    """(window_start, window_end, level, messages) over sliding arrival windows.

    Without a watermark (the default) late lines always update their window.
    """
    if watermark:
        levels = levels.withWatermark("received_at", watermark)
    counts = levels.groupBy(F.window("received_at", size, slide).alias("w"), "level") \
        .agg(F.count(F.lit(1)).alias("messages"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "level", "messages")


def run_log_levels(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Run the level stream over ``lines`` into ``folder``; return all rows so far.

    Restarting with the same folder resumes from its checkpoint.
    """
    levels = log_levels_of(lines)
    run_to_end(start_append(levels, f"{folder}/sink", f"{folder}/checkpoint"))
    return read_appended(spark, f"{folder}/sink", levels.schema)


def level_pane_counts_of(levels: DataFrame, pane: str = SLIDE,
                         watermark: str | None = None) -> DataFrame:
    """(window_start, window_end, level, messages) per slide-long pane."""
    return level_window_counts_of(levels, pane, pane, watermark)


def log_panes(panes: DataFrame, pane_log: str, batch_id: int) -> None:
    """Add a micro-batch's panes to the log, which has a folder for each hour."""
    write_by_folder(panes.withColumn("hour", hour_number(F.unix_micros("window_start"))), pane_log, batch_id, "hour")


def hour_number(micros: Column) -> Column:
    """Whole hours since 1970 of a time in microseconds."""
    return F.floor(micros / HOUR_US).cast("int")


def panes_near(pane_log: str, updated: DataFrame, reach_us: int) -> DataFrame | None:
    """Logged panes of the hours that lie within ``reach_us`` of an updated pane; None without one.

    Only the folders of these hours are listed, so the work does not grow with
    the age of the job.  Only the numbers of the hours reach the driver.
    """
    start = F.unix_micros("window_start")
    hours = updated.select(F.explode(F.array(
        hour_number(start - reach_us), hour_number(start), hour_number(start + reach_us)))
        .alias("hour")).distinct().collect()
    return read_folders(updated.sparkSession, pane_log, PANES, "hour", [row.hour for row in hours]) if hours else None


def window_updates_of(nearby: DataFrame, updated: DataFrame,
                      panes_per_window: int = PANES_PER_WINDOW,
                      pane_us: int = PANE_US) -> DataFrame:
    """Current counts of every window that contains an updated pane.

    ``nearby`` holds all logged panes that share a window with one of ``updated``,
    the panes this batch changed.
    """
    current = latest_rows(nearby, ["window_start", "level"], ["messages"])
    windows = sliding_from_panes(current, panes_per_window, pane_us, "level", "messages")
    touched = updated.select("level", F.explode(window_starts_of_pane(
        F.col("window_start"), panes_per_window, pane_us)).alias("window_start")).distinct()
    return windows.join(touched, ["window_start", "level"], "left_semi")


def run_log_level_counts(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Run the windowed level counts over ``lines`` into ``folder``.

    The stream keeps one count per five-second pane and level.  Each
    micro-batch logs the panes it changed, then re-totals the windows that
    contain them and logs those updated window counts.  The returned result
    is the latest count of every window and level.
    """
    panes = level_pane_counts_of(log_levels_of(lines))
    pane_log, window_log = f"{folder}/panes", f"{folder}/windows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            log_panes(batch, pane_log, batch_id)
            nearby = panes_near(pane_log, batch, (PANES_PER_WINDOW - 1) * PANE_US)
            if nearby is not None:
                write_update(window_updates_of(nearby, batch), window_log, batch_id)
        finally:
            batch.unpersist()

    run_to_end(start_each_batch(panes, handle, f"{folder}/checkpoint",
                                state_partitions=state_partitions_for(spark)))
    return latest_per_key(spark, window_log, ["window_start", "level"],
                          ["window_end", "messages"], WINDOW_COUNTS) \
        .select("window_start", "window_end", "level", "messages")


def live_log_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log lines and emit each message's level with its arrival time."""
    stream = table_stream(spark, data_dir, "log_lines", LOG_LINES)
    return run_log_levels(spark, stream, fresh_folder(spark, "live_log_levels"))


def live_log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per level in two-minute arrival windows sliding every five seconds."""
    stream = table_stream(spark, data_dir, "log_lines", LOG_LINES)
    return run_log_level_counts(spark, stream, fresh_folder(spark, "live_log_level_counts"))


# ---------------------------------------------------------------- reference SQL

_LEVELS_SQL = r"""
SELECT line_id,
       split_part(regexp_replace(line, '\r$', ''), ',', 1) AS level,
       received_at AT TIME ZONE 'UTC' AS received_at
FROM log_lines
WHERE NOT starts_with(regexp_replace(line, '\r$', ''), 'level,datetime')
"""

LIVE_LOG_LEVELS_SQL = _LEVELS_SQL

LIVE_LOG_LEVEL_COUNTS_SQL = f"""
WITH l AS ({_LEVELS_SQL}),
w AS (SELECT level, (epoch_us(received_at) // 5000000) * 5000000 - i * 5000000 AS ws
      FROM l, range(24) t(i))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 120000000) AS window_end,
       level, count(*)::BIGINT AS messages
FROM w GROUP BY ws, level
"""
