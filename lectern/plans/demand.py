"""How many views each course will have per day, from the same weekdays of recent weeks.

The same forecast is made for the last two weeks from what was known before them,
so a report shows beside each forecast of theirs what really happened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.dates import utc_date
from lectern.plans.engagement import chapter_catalogue
from lectern.session import fresh_folder
from lectern.sources.tables import read_table

DEMAND = "course_id INT, day DATE, views BIGINT"
HORIZON = 14  # days
WEEKS = 4  # whose mean makes a forecast; fewer if the data begin later


def daily_demand_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, day, views) of every course and date with a view; repeated views count."""
    dated = views.where(F.col("viewed_at").isNotNull()).groupBy(
        "chapter_id", utc_date("viewed_at").alias("day")).agg(F.count("*").alias("views"))
    return dated.join(chapter_catalogue(chapters), "chapter_id").groupBy("course_id", "day").agg(
        F.sum("views").alias("views"))


def forecast_from(demand: DataFrame, first: dt.date, start: dt.date) -> DataFrame:
    """(course_id, day, forecast) for the days from ``start`` on, from the views before it.

    ``first`` is the date on which the data begin.
    """
    weeks = min(WEEKS, max(1, (start - first).days // 7))
    ahead = F.datediff("day", F.lit(start))
    before = demand.where(ahead < 0)
    weekdays = before.where(ahead >= -7 * weeks).groupBy(
        "course_id", F.pmod(ahead, F.lit(7)).alias("weekday")).agg((F.sum("views") / weeks).alias("mean"))
    days = before.select("course_id").distinct().select(
        "course_id", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("ahead")).withColumn(
        "weekday", F.col("ahead") % 7)
    return days.join(weekdays, ["course_id", "weekday"], "left").select(
        "course_id", F.date_add(F.lit(start), F.col("ahead")).alias("day"),
        F.coalesce("mean", F.lit(0.0)).alias("forecast"))


def demand_forecast_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, day, forecast, views) for the last two weeks and the next two.

    ``views`` is NULL for days to come.  Courses without a view before the last
    two weeks are left out: nothing could be forecast for them.
    """
    # One row per course and day, written once for the passes below.
    folder = fresh_folder(views.sparkSession, "daily_demand")
    daily_demand_of(views, chapters).write.parquet(folder)
    demand = views.sparkSession.read.schema(DEMAND).parquet(folder)
    first, last = demand.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return demand.select("course_id", "day", F.col("views").cast("double").alias("forecast"), "views")
    since = last - dt.timedelta(days=HORIZON - 1)
    tested = forecast_from(demand, first, since).join(demand, ["course_id", "day"], "left").select(
        "course_id", "day", "forecast", F.coalesce("views", F.lit(0)).alias("views"))
    coming = forecast_from(demand, first, last + dt.timedelta(days=1)).join(
        tested.select("course_id").distinct(), "course_id", "left_semi")
    return tested.unionByName(coming.withColumn("views", F.lit(None).cast("bigint")))


def course_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every course's expected daily views, for the last two weeks beside the real ones."""
    return demand_forecast_of(read_table(spark, data_dir, "chapter_views"), read_table(spark, data_dir, "chapters"))
