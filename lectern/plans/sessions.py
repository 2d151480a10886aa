"""Viewing sessions: when, and for how long at a stretch, each viewer studies.

A session has no greatest length, and one shared account may hold a large part of
all views.  So views are first put in order for each viewer and day, which makes
stretches without a pause, each with the set of its chapters.  What is then put in
order for each viewer, to join stretches across midnight, is at most 48 stretches
a day, however much was watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lectern.functions.dates import utc_date
from lectern.sources.tables import read_table

PAUSE_US = 30 * 60 * 1_000_000  # a pause of this length ends a session


def _with_start(rows: DataFrame, in_order: WindowSpec, first: str, last: str, pause_us: int) -> DataFrame:
    """Add ``started_at``: the ``first`` of the row with which the present run without a pause began."""
    pause = F.unix_micros(first) - F.unix_micros(F.lag(last).over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("start", F.when(F.coalesce(pause >= pause_us, F.lit(True)), F.col(first)))
            .withColumn("started_at", F.last("start", ignorenulls=True).over(so_far)))


def viewing_sessions_of(views: DataFrame, pause_us: int = PAUSE_US) -> DataFrame:
    """(user_id, started_at, ended_at, chapters): each viewer's sessions.

    Views without a viewer or a time are ignored; a session's unnamed chapters
    are not counted.
    """
    timed = views.where(F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull()).select(
        "user_id", "chapter_id", "viewed_at", utc_date("viewed_at").alias("day"))
    of_day = Window.partitionBy("user_id", "day").orderBy("viewed_at")
    stretches = (_with_start(timed, of_day, "viewed_at", "viewed_at", pause_us)
                 .groupBy("user_id", "day", "started_at")
                 .agg(F.max("viewed_at").alias("ended_at"), F.collect_set("chapter_id").alias("seen")))
    of_viewer = Window.partitionBy("user_id").orderBy("started_at")
    # The size of a set, as count_distinct takes several times the memory for this many short sessions.
    return (_with_start(stretches, of_viewer, "started_at", "ended_at", pause_us)
            .select("user_id", "started_at", "ended_at", F.explode_outer("seen").alias("chapter_id"))
            .groupBy("user_id", "started_at")
            .agg(F.max("ended_at").alias("ended_at"),
                 F.size(F.collect_set("chapter_id")).cast("bigint").alias("chapters")))


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewer's sessions, parted by pauses of half an hour, with the chapters seen in each."""
    return viewing_sessions_of(read_table(spark, data_dir, "chapter_views"))


VIEWING_SESSIONS_SQL = """
WITH v AS (SELECT user_id, chapter_id, viewed_at,
                  coalesce(viewed_at - lag(viewed_at) OVER w >= INTERVAL 30 MINUTE, true) AS starts
           FROM chapter_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY viewed_at)),
s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY viewed_at) AS session FROM v)
SELECT user_id, min(viewed_at) AS started_at, max(viewed_at) AS ended_at,
       count(DISTINCT chapter_id)::BIGINT AS chapters
FROM s GROUP BY user_id, session
"""
