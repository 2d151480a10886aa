"""How much warning the logs gave of each failure.

Every failure is matched with the last warning of its file, by logged time.  One
file may hold a large part of all lines, so lines are put in order for each file
and day; the last warning of earlier days comes from one row per file and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.dates import utc_date
from lectern.plans.logs import parsed_logs_of
from lectern.sources.tables import read_table

WARNING = "WARN"
FAILURES = ("ERROR", "FATAL")


def failure_warnings_of(lines: DataFrame) -> DataFrame:
    """(line_id, source_file, level, logged_at, warning_line_id, lead_seconds) of every failure.

    A warning of the same second counts as earlier; of several at one time, the
    highest ``line_id`` does.  Failures without a warning before them have NULL.
    """
    is_warning = F.col("level") == WARNING
    warning = F.when(is_warning, F.struct("logged_at", "line_id"))
    events = (parsed_logs_of(lines, ("line_id", "source_file")).where(F.col("level").isin(WARNING, *FAILURES))
              .withColumn("day", utc_date("logged_at")))
    in_day = Window.partitionBy("source_file", "day").orderBy("logged_at", ~is_warning, "line_id")
    failures = events.withColumn("same_day", F.last(warning, ignorenulls=True).over(in_day)).where(~is_warning)
    earlier = Window.partitionBy("source_file").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("source_file", "day").agg(F.max(warning).alias("latest")).select(
        F.col("source_file").alias("file"), F.col("day").alias("on_day"),
        F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    found = F.coalesce("same_day", "before")
    return failures.join(days, F.col("source_file").eqNullSafe(F.col("file"))
                         & (F.col("day") == F.col("on_day"))).select(
        "line_id", "source_file", "level", "logged_at", found["line_id"].alias("warning_line_id"),
        (F.unix_seconds("logged_at") - F.unix_seconds(found["logged_at"])).alias("lead_seconds"))


def failure_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last WARN line before every ERROR or FATAL line of the same file."""
    return failure_warnings_of(read_table(spark, data_dir, "log_lines"))


FAILURE_WARNINGS_SQL = r"""
WITH t AS (SELECT line_id, source_file, regexp_replace(line, '\r$', '') AS text FROM log_lines),
p AS (SELECT line_id, source_file, split_part(text, ',', 1) AS level,
             CASE WHEN regexp_full_match(trim(substr(text, instr(text, ',') + 1)),
                                         '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(trim(substr(text, instr(text, ',') + 1)), '%Y-%m-%d %H:%M:%S') END AS logged_at
      FROM t WHERE instr(text, ',') > 0 AND text NOT LIKE 'level,datetime%'),
w AS (SELECT source_file, logged_at, max(line_id) AS line_id FROM p
      WHERE level = 'WARN' AND logged_at IS NOT NULL GROUP BY ALL)
SELECT f.line_id, f.source_file, f.level, timezone('UTC', f.logged_at) AS logged_at, w.line_id AS warning_line_id,
       date_diff('second', w.logged_at, f.logged_at) AS lead_seconds
FROM p f ASOF LEFT JOIN w ON f.source_file = w.source_file AND f.logged_at >= w.logged_at
WHERE f.level IN ('ERROR', 'FATAL') AND f.logged_at IS NOT NULL
"""
