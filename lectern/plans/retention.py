"""Whether courses hold their viewers: by week, by chapter, and by starting week.

Each job first reduces views to distinct pairs on the map side, so that repeated
views and heavy accounts cost nothing after the first shuffle.  Weeks begin on
Monday 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.dates import utc_week_start
from lectern.functions.numbers import safe_ratio
from lectern.functions.rules import SCORE_BANDS, score_band
from lectern.plans.engagement import (catalogue_with_totals, chapter_catalogue,
                                      distinct_chapter_views_of, scorable_views)
from lectern.sources.tables import read_table


# ---------------------------------------------------------------- DataFrame layer

def engagement_by_week_of(views: DataFrame, chapters: DataFrame, bands=SCORE_BANDS) -> DataFrame:
    """(course_id, week_start, viewers, points): each week scored from its own views."""
    seen = (scorable_views(views).where(F.col("viewed_at").isNotNull())
            .select("user_id", "chapter_id", utc_week_start("viewed_at").alias("week_start"))
            .distinct())
    ratios = (seen.join(catalogue_with_totals(chapters), "chapter_id")
              .groupBy("user_id", "course_id", "week_start")
              .agg(safe_ratio(F.count("*"), F.max("chapters_total")).alias("ratio")))
    return ratios.groupBy("course_id", "week_start").agg(
        F.count("*").alias("viewers"), F.sum(score_band("ratio", bands)).cast("bigint").alias("points"))


def chapter_drop_off_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, chapter_id, chapter_no, viewers, stopped) of every listed chapter.

    ``stopped`` counts viewers who saw no later chapter of the course, whatever
    order they watched in.
    """
    numbered = chapter_catalogue(chapters).withColumn("chapter_no", F.row_number().over(
        Window.partitionBy("course_id").orderBy("chapter_id")))
    # one row per viewer and chapter, so a window never exceeds a course's chapters
    of_viewer = Window.partitionBy("user_id", "course_id")
    # Chapters are numbered by id, so ids tell the last one and no number is shuffled with each pair.
    counts = (distinct_chapter_views_of(views).join(numbered, "chapter_id")
              .withColumn("last", F.max("chapter_id").over(of_viewer))
              .groupBy("chapter_id").agg(F.count("*").alias("viewers"),
                                         F.count_if(F.col("chapter_id") == F.col("last")).alias("stopped")))
    return numbered.join(counts, "chapter_id", "left").select(
        "course_id", "chapter_id", "chapter_no", F.coalesce("viewers", F.lit(0)).alias("viewers"),
        F.coalesce("stopped", F.lit(0)).alias("stopped"))


def viewer_retention_of(views: DataFrame) -> DataFrame:
    """(cohort_week, weeks_later, viewers, share) of viewers by their first week."""
    active = (views.where(F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull())
              .select("user_id", utc_week_start("viewed_at").alias("week")).distinct())
    first = F.min("week").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("cohort_week", first)
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count("*").alias("viewers")))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("viewers"))).over(
        Window.partitionBy("cohort_week"))
    return counts.withColumn("share", safe_ratio("viewers", size))


def finish_times_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(user_id, course_id, taken_us): how long each viewer took to finish each course.

    A course is finished with the view by which over nine tenths of its chapters
    have been seen; ``taken_us`` counts from the first view and is NULL for those
    who have not finished.
    """
    first_seen = (scorable_views(views).where(F.col("viewed_at").isNotNull())
                  .groupBy("user_id", "chapter_id").agg(F.min(F.unix_micros("viewed_at")).alias("at")))
    # one row per viewer and chapter, so a window never exceeds a course's chapters
    in_order = Window.partitionBy("user_id", "course_id").orderBy("at")
    counted = first_seen.join(catalogue_with_totals(chapters), "chapter_id").withColumn(
        "seen", F.row_number().over(in_order))
    finished = F.min(F.when(F.col("seen") * 10 > F.col("chapters_total") * 9, F.col("at")))
    return counted.groupBy("user_id", "course_id").agg((finished - F.min("at")).alias("taken_us"))


def course_finish_times_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, viewers, finishers, median_seconds, p90_seconds) of every course with a viewer.

    Times are counted by the hour first.  That tells in which hour a quantile
    lies, so only times of one course and hour are ever put in order together.
    """
    each = finish_times_of(views, chapters)
    counts = each.groupBy("course_id").agg(F.count("*").alias("viewers"), F.count("taken_us").alias("finishers"))
    taken = each.where(F.col("taken_us").isNotNull()).select(
        "course_id", "taken_us", F.floor(F.col("taken_us") / 3_600_000_000).alias("hour"))
    hours = Window.partitionBy("course_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = taken.groupBy("course_id", "hour").agg(F.count("*").alias("n")).withColumn(
        "earlier", F.coalesce(F.sum("n").over(hours), F.lit(0)))
    place = F.col("earlier") + F.row_number().over(Window.partitionBy("course_id", "hour").orderBy("taken_us"))
    placed = taken.join(earlier, ["course_id", "hour"]).withColumn("place", place).join(counts, "course_id")
    half, nine_tenths = (F.ceil(F.col("finishers") * n / 10) for n in (5, 9))
    seconds = F.col("taken_us") / 1_000_000
    times = placed.groupBy("course_id").agg(
        F.max(F.when(F.col("place") == half, seconds)).alias("median_seconds"),
        F.max(F.when(F.col("place") == nine_tenths, seconds)).alias("p90_seconds"))
    return counts.join(times, "course_id", "left")


# ---------------------------------------------------------------- table layer

def course_engagement_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers and engagement points of every course in each week."""
    return engagement_by_week_of(read_table(spark, data_dir, "chapter_views"),
                                 read_table(spark, data_dir, "chapters"))


def chapter_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many viewers saw each chapter, and for how many it was the furthest."""
    return chapter_drop_off_of(read_table(spark, data_dir, "chapter_views"),
                               read_table(spark, data_dir, "chapters"))


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many viewers of each starting week still watch in later weeks."""
    return viewer_retention_of(read_table(spark, data_dir, "chapter_views"))


def course_finish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many viewers finish each course, and how long they take."""
    return course_finish_times_of(read_table(spark, data_dir, "chapter_views"),
                                  read_table(spark, data_dir, "chapters"))


# ---------------------------------------------------------------- reference SQL

ENGAGEMENT_BY_WEEK_SQL = """
WITH v AS (SELECT DISTINCT user_id, chapter_id, date_trunc('week', viewed_at AT TIME ZONE 'UTC')::DATE AS week_start
           FROM chapter_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL),
c AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
t AS (SELECT course_id, count(*) AS total FROM c GROUP BY course_id),
r AS (SELECT user_id, course_id, week_start, count(*)::DOUBLE / any_value(total) AS ratio
      FROM v JOIN c USING (chapter_id) JOIN t USING (course_id) GROUP BY ALL)
SELECT course_id, week_start, count(*)::BIGINT AS viewers,
       sum(CASE WHEN ratio > 0.9 THEN 10 WHEN ratio > 0.5 THEN 4 WHEN ratio > 0.25 THEN 2 ELSE 0 END)::BIGINT AS points
FROM r GROUP BY ALL
"""

CHAPTER_DROP_OFF_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY chapter_id)::INTEGER AS chapter_no
           FROM (SELECT DISTINCT course_id, chapter_id FROM chapters)),
v AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE user_id IS NOT NULL),
s AS (SELECT user_id, course_id, max(chapter_no) AS chapter_no FROM v JOIN c USING (chapter_id) GROUP BY ALL)
SELECT course_id, chapter_id, chapter_no,
       (SELECT count(*) FROM v WHERE v.chapter_id = c.chapter_id)::BIGINT AS viewers,
       (SELECT count(*) FROM s WHERE s.course_id = c.course_id AND s.chapter_no = c.chapter_no)::BIGINT AS stopped
FROM c
"""

VIEWER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('week', viewed_at AT TIME ZONE 'UTC')::DATE AS week
           FROM chapter_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS size FROM f GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*)::BIGINT AS viewers,
       count(*)::DOUBLE / any_value(size) AS share
FROM a JOIN f USING (user_id) JOIN n USING (cohort_week) GROUP BY ALL
"""

COURSE_FINISH_TIMES_SQL = """
WITH c AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
t AS (SELECT course_id, count(*) AS total FROM c GROUP BY course_id),
f AS (SELECT user_id, course_id, chapter_id, min(epoch_us(viewed_at)) AS seen_at
      FROM chapter_views JOIN c USING (chapter_id)
      WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, course_id ORDER BY seen_at) AS seen FROM f JOIN t USING (course_id)),
u AS (SELECT user_id, course_id, min(seen_at) FILTER (WHERE seen * 10 > total * 9) - min(seen_at) AS taken FROM n GROUP BY ALL)
SELECT course_id, count(*)::BIGINT AS viewers, count(taken)::BIGINT AS finishers,
       quantile_disc(taken, 0.5) / 1e6 AS median_seconds, quantile_disc(taken, 0.9) / 1e6 AS p90_seconds
FROM u GROUP BY course_id
"""
