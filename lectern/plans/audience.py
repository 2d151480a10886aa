"""Courses with similar audiences, offered to SQL as a table function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.plans.engagement import views_with_courses_of
from lectern.session import fresh_folder
from lectern.sources.tables import read_table

SIMILAR_COURSES = 5
FUNCTION = "also_watched"
COLUMNS = ("rank", "other_course_id", "shared", "affinity")


def similar_courses_of(views: DataFrame, chapters: DataFrame, k: int = SIMILAR_COURSES) -> DataFrame:
    """(course_id, rank, other_course_id, shared, affinity): the ``k`` closest audiences of each course.

    Affinity is the share of viewers that two courses have in common.  Viewers
    with the same courses are counted first, so pairs of courses are formed once
    for each set of courses, never for each viewer or view.
    """
    tastes = (views_with_courses_of(views, chapters).select("user_id", "course_id").distinct()
              .groupBy("user_id").agg(F.array_sort(F.collect_list("course_id")).alias("courses"))
              .groupBy("courses").agg(F.count("*").alias("n")))
    each = tastes.select("n", "courses", F.explode("courses").alias("course_id"))
    sizes = each.groupBy("course_id").agg(F.sum("n").alias("viewers"))
    pairs = (each.select("n", "course_id", F.explode("courses").alias("other_course_id"))
             .where("course_id <> other_course_id")
             .groupBy("course_id", "other_course_id").agg(F.sum("n").alias("shared")))
    either = F.col("viewers") + F.col("other_viewers") - F.col("shared")
    ranked = (pairs.join(sizes, "course_id")
              .join(sizes.toDF("other_course_id", "other_viewers"), "other_course_id")
              .withColumn("affinity", F.col("shared") / either)
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("course_id").orderBy(F.desc("affinity"), "other_course_id"))))
    return ranked.where(F.col("rank") <= k).select("course_id", *COLUMNS)


def register_also_watched(similar: DataFrame, name: str = FUNCTION) -> None:
    """Make ``similar`` callable from SQL as the table function ``name(course_id)``.

    For one course: ``SELECT * FROM also_watched(17)``.  For many: ``SELECT * FROM
    picks, LATERAL also_watched(picks.course_id)``, which Spark plans as one join.
    """
    spark, table = similar.sparkSession, f"{name}_courses"
    similar.createOrReplaceTempView(table)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(course INT)
        RETURNS TABLE(rank INT, other_course_id INT, shared BIGINT, affinity DOUBLE)
        RETURN SELECT {", ".join(COLUMNS)} FROM {table} WHERE course_id = {name}.course""")


def also_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five courses with the most similar audience to each course's."""
    chapters = read_table(spark, data_dir, "chapters")
    folder = fresh_folder(spark, FUNCTION)
    similar_courses_of(read_table(spark, data_dir, "chapter_views"), chapters).write.parquet(folder)
    register_also_watched(spark.read.parquet(folder))
    courses = chapters.select("course_id").distinct()
    return spark.sql(
        f"SELECT c.course_id, s.* FROM {{courses}} c, LATERAL {FUNCTION}(c.course_id) s", courses=courses)


ALSO_WATCHED_SQL = """
WITH v AS (SELECT DISTINCT user_id, course_id FROM chapter_views JOIN chapters USING (chapter_id)
           WHERE user_id IS NOT NULL),
n AS (SELECT course_id, count(*) AS viewers FROM v GROUP BY course_id),
p AS (SELECT a.course_id, b.course_id AS other_course_id, count(*) AS shared
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.course_id <> b.course_id GROUP BY ALL),
r AS (SELECT p.*, shared / (a.viewers + b.viewers - shared) AS affinity
      FROM p JOIN n a USING (course_id) JOIN n b ON b.course_id = p.other_course_id)
SELECT course_id, (row_number() OVER (PARTITION BY course_id ORDER BY affinity DESC, other_course_id))::INT AS rank,
       other_course_id, shared::BIGINT AS shared, affinity
FROM r QUALIFY rank <= 5
"""
