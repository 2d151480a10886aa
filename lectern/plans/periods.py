"""Reports per day, week and month from small daily summaries.

The number of different viewers, or the delay that most views stay below, cannot
be added up from day to day.  So each day is kept as a sketch: a summary of fixed
size that merges with others.  Weeks and months read only the saved sketches, and
a new day is added without reading earlier ones.  Periods are in UTC; weeks
begin on Monday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.dates import utc_date
from lectern.plans.engagement import chapter_catalogue, scorable_views
from lectern.session import fresh_folder
from lectern.sources.tables import read_table

DISTINCT_LOG_SIZE = 12  # 4,096 registers: a standard error of about 2%
QUANTILE_SIZE = 2_000  # a rank error of about 0.2%
SHARES = (0.5, 0.9, 0.99)
REACH = "course_id INT, viewers BINARY, day DATE"
DELAYS = "views BIGINT, delays BINARY, day DATE"


def daily_reach_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, viewers, day): a sketch of the different viewers of each course and day."""
    return (scorable_views(views).where(F.col("viewed_at").isNotNull()).join(chapter_catalogue(chapters), "chapter_id")
            .groupBy("course_id", utc_date("viewed_at").alias("day"))
            .agg(F.hll_sketch_agg("user_id", DISTINCT_LOG_SIZE).alias("viewers"))
            .select("course_id", "viewers", "day"))


def daily_delays_of(arrivals: DataFrame) -> DataFrame:
    """(views, delays, day): the views received each day, and a sketch of how long they took."""
    delay = (F.unix_micros("received_at") - F.unix_micros("viewed_at")) / 1_000_000
    return (arrivals.where(F.col("viewed_at").isNotNull()).groupBy(utc_date("received_at").alias("day"))
            .agg(F.count("*").alias("views"), F.kll_sketch_agg_double(delay, QUANTILE_SIZE).alias("delays"))
            .select("views", "delays", "day"))


def save_days(summaries: DataFrame, folder: str) -> None:
    """Save daily summaries; days saved before are replaced, all others stay."""
    (summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(folder))


def saved_days(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All daily summaries saved in ``folder``."""
    return spark.read.schema(schema).parquet(folder)


def with_periods(daily: DataFrame) -> DataFrame:
    """Every summary once for its day, week and month, as ``period, period_start``."""
    week = F.date_sub("day", F.weekday("day"))
    starts = {"day": F.col("day"), "week": week, "month": F.trunc("day", "month")}
    each = F.array(*[F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
                     for name, start in starts.items()])
    return daily.select("*", F.inline(each))


def reach_by_period_of(daily: DataFrame) -> DataFrame:
    """(course_id, period, period_start, viewers) from saved daily sketches."""
    return with_periods(daily).groupBy("course_id", "period", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("viewers"))


def delays_by_period_of(daily: DataFrame, shares: tuple[float, ...] = SHARES) -> DataFrame:
    """(period, period_start, share, views, delay_seconds) from saved daily sketches."""
    merged = with_periods(daily).groupBy("period", "period_start").agg(
        F.sum("views").alias("views"), F.kll_merge_agg_double("delays", QUANTILE_SIZE).alias("delays"))
    each = F.array(*[F.struct(F.lit(share).alias("share"), F.kll_sketch_get_quantile_double(
        "delays", F.lit(share)).alias("delay_seconds")) for share in shares])
    return merged.select("period", "period_start", "views", F.inline(each)).select(
        "period", "period_start", "share", "views", "delay_seconds")


def add_reach_days(views: DataFrame, chapters: DataFrame, folder: str, first: dt.date | None = None) -> None:
    """Summarise the days from ``first`` on (all without it) into ``folder``."""
    if first is not None:
        midnight = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
        views = views.where(F.col("viewed_at") >= F.lit(midnight))
    save_days(daily_reach_of(views, chapters), folder)


def course_reach_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different people watch each course per day, week and month."""
    folder = fresh_folder(spark, "daily_reach")
    add_reach_days(read_table(spark, data_dir, "chapter_views"), read_table(spark, data_dir, "chapters"), folder)
    return reach_by_period_of(saved_days(spark, folder, REACH))


def arrival_delays_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long views take to reach the collector, per day, week and month."""
    folder = fresh_folder(spark, "daily_delays")
    save_days(daily_delays_of(read_table(spark, data_dir, "view_arrivals")), folder)
    return delays_by_period_of(saved_days(spark, folder, DELAYS))
