"""Course engagement: how far viewers get through each course.

The flow, for chapter views V, the chapter catalogue C and course titles T:

1. keep views with both a viewer and a chapter, and collapse repeat views of a
   chapter by a viewer (a map-side de-duplication, then one shuffle on the
   viewer-chapter pair, which spreads even the heaviest account evenly);
2. attach each chapter's course and the course's chapter total from the
   catalogue;
3. count distinct chapters per viewer and course, giving a completion ratio;
4. turn ratios into points by fixed bands and sum them per course;
5. attach titles and rank.

Views of chapters missing from the catalogue, and views without a viewer or
chapter, are quarantined by :func:`unscorable_views` rather than scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.rules import SCORE_BANDS, score_band
from lectern.functions.numbers import safe_ratio
from lectern.operators.ordering import with_position
from lectern.sources.schemas import CHAPTER_VIEWS, COURSE_TITLES
from lectern.sources.files import scan_parquet_glob, write_table
from lectern.sources.tables import read_table


# ---------------------------------------------------------------- DataFrame layer

def scorable_views(views: DataFrame) -> DataFrame:
    """Views that name both a viewer and a chapter."""
    return views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())


def distinct_chapter_views_of(views: DataFrame) -> DataFrame:
    """Distinct (user_id, chapter_id) pairs; repeat views collapse."""
    return scorable_views(views).select("user_id", "chapter_id").distinct()


def chapter_catalogue(chapters: DataFrame) -> DataFrame:
    """One row per listed chapter with its course; repeated rows collapse."""
    return chapters.select("chapter_id", "course_id").distinct()


def chapter_counts_of(chapters: DataFrame) -> DataFrame:
    """Distinct chapters listed per course: (course_id, chapters)."""
    return (chapter_catalogue(chapters).groupBy("course_id")
            .agg(F.count("chapter_id").alias("chapters")))


def catalogue_with_totals(chapters: DataFrame) -> DataFrame:
    """(chapter_id, course_id, chapters_total): each chapter with its course's size."""
    per_course = Window.partitionBy("course_id")
    return chapter_catalogue(chapters).select(
        "chapter_id", "course_id", F.count("chapter_id").over(per_course).alias("chapters_total"))


def views_with_courses_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct viewed chapters with their course; unlisted chapters vanish."""
    return distinct_chapter_views_of(views).join(chapter_catalogue(chapters), "chapter_id").select(
        "user_id", "chapter_id", "course_id")


def course_completion_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per viewer and course: chapters viewed, chapters listed and their ratio."""
    viewed = distinct_chapter_views_of(views).join(catalogue_with_totals(chapters), "chapter_id")
    counts = (viewed.groupBy("user_id", "course_id")
              .agg(F.count("chapter_id").alias("chapters_viewed"),
                   F.max("chapters_total").alias("chapters_total")))
    return counts.select(
        "user_id", "course_id", "chapters_viewed", "chapters_total",
        safe_ratio("chapters_viewed", "chapters_total").alias("ratio"))


def completion_scores_of(views: DataFrame, chapters: DataFrame,
                         bands=SCORE_BANDS) -> DataFrame:
    """Completion ratios turned into engagement points by strict bands."""
    return course_completion_of(views, chapters).select(
        "user_id", "course_id", "ratio", score_band("ratio", bands).alias("points"))


def course_ranking_of(views: DataFrame, chapters: DataFrame, titles: DataFrame,
                      bands=SCORE_BANDS) -> DataFrame:
    """Titled, viewed courses with their summed engagement points, ranked.

    Columns: course_id, title, score, position (score descending, then
    course_id ascending).
    """
    scores = (completion_scores_of(views, chapters, bands)
              .groupBy("course_id").agg(F.sum("points").cast("bigint").alias("score")))
    titled = scores.join(titles.select("course_id", "title"), "course_id")
    ranked = with_position(titled.select("course_id", "title", "score"),
                           [F.col("score").desc(), F.col("course_id").asc()])
    return ranked.select("course_id", "title", "score", F.col("position").cast("int"))


def user_course_view_counts_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Raw views per viewer and course, repeats included."""
    listed = scorable_views(views).select("user_id", "chapter_id").join(
        chapter_catalogue(chapters), "chapter_id")
    return listed.groupBy("user_id", "course_id").agg(F.count(F.lit(1)).alias("views"))


def unscorable_views_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Views the score cannot use, with a reason.

    reason is 'null_user', else 'null_chapter', else 'unknown_chapter'.
    """
    listed = chapter_catalogue(chapters).select("chapter_id").distinct() \
        .withColumn("listed", F.lit(True))
    tagged = views.select("user_id", "chapter_id", "viewed_at").join(listed, "chapter_id", "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("null_user"))
              .when(F.col("chapter_id").isNull(), F.lit("null_chapter"))
              .when(F.col("listed").isNull(), F.lit("unknown_chapter")))
    return (tagged.select("user_id", "chapter_id", "viewed_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def write_quarantine(quarantine: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write quarantined views apart from the scored data, partitioned by reason."""
    return write_table(quarantine, path, mode=mode, partition_by=("reason",))


def course_ratings_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Recommender ratings: completion of each course as a percentage in (0, 100]."""
    return course_completion_of(views, chapters).select(
        "user_id", "course_id", (F.col("ratio") * F.lit(100.0)).alias("proportion_watched"))


def user_course_matrix_of(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """One row per viewer, one column per catalogue course, cells in percent.

    Column names are the course ids, which come from the catalogue (a bounded
    list).  A viewer's cells are gathered as a map of the courses they watched and
    spread over the columns last, so that memory holds no empty cells.  Cells
    without views stay NULL.
    """
    course_ids = [r.course_id for r in
                  chapter_catalogue(chapters).select("course_id").distinct()
                  .orderBy("course_id").collect()]
    cell = F.when(F.col("course_id").isNotNull(), F.struct("course_id", "proportion_watched"))
    watched = course_ratings_of(views, chapters).groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(cell)).alias("cells"))
    return watched.select("user_id", *[
        F.col("cells")[F.lit(course)].alias("null" if course is None else str(course)) for course in course_ids])


def course_reach_of(views: DataFrame, chapters: DataFrame, finished_above: float = 0.9
                    ) -> DataFrame:
    """Per course: viewers, their mean completion ratio, and viewers who finished.

    A viewer finished a course when their ratio is above ``finished_above``
    (the top engagement band).
    """
    completion = course_completion_of(views, chapters)
    return completion.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.avg("ratio").alias("mean_ratio"),
        F.count(F.when(F.col("ratio") > finished_above, 1)).alias("finishers"))


# ---------------------------------------------------------------- table layer

def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chapter_views")


def _chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chapters")


def course_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course titles as a typed lookup: ids as INT, titles exactly as stored."""
    return read_table(spark, data_dir, "course_titles", COURSE_TITLES).select("course_id", "title")


def view_files_as_table(spark: SparkSession, data_dir: str,
                        pattern: str = "chapter_views*.parquet") -> DataFrame:
    """Every chapter-view file in ``data_dir`` read as one typed table of
    (user_id, chapter_id); all rows kept, repeats and NULLs included."""
    return scan_parquet_glob(spark, data_dir, pattern, CHAPTER_VIEWS,
                             columns=["user_id", "chapter_id"])


def course_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titled courses by the summed engagement points of their viewers."""
    return course_ranking_of(_views(spark, data_dir), _chapters(spark, data_dir),
                             course_title_lookup(spark, data_dir))


def course_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer and course: chapters seen, chapters listed, and the ratio."""
    return course_completion_of(_views(spark, data_dir), _chapters(spark, data_dir))


def course_completion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer and course: the completion ratio and its engagement points."""
    return completion_scores_of(_views(spark, data_dir), _chapters(spark, data_dir))


def chapter_counts_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct chapters the catalogue lists per course."""
    return chapter_counts_of(_chapters(spark, data_dir))


def distinct_chapter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewer and chapter pairs."""
    return distinct_chapter_views_of(_views(spark, data_dir))


def views_with_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewed chapters with their course."""
    return views_with_courses_of(_views(spark, data_dir), _chapters(spark, data_dir))


def user_course_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw view counts per viewer and course."""
    return user_course_view_counts_of(_views(spark, data_dir), _chapters(spark, data_dir))


def unscorable_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined chapter views with their reason."""
    return unscorable_views_of(_views(spark, data_dir), _chapters(spark, data_dir))


def course_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, mean completion and finishers per course."""
    return course_reach_of(_views(spark, data_dir), _chapters(spark, data_dir))


def course_ratings_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion percentages as recommender ratings."""
    return course_ratings_of(_views(spark, data_dir), _chapters(spark, data_dir))


def user_course_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewer by course matrix of completion percentages."""
    return user_course_matrix_of(_views(spark, data_dir), _chapters(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.
# Tests run them beside the Spark jobs and compare the results.

_COMPLETION_CTES = """
WITH v AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views
           WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL),
c AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
t AS (SELECT course_id, count(*) AS chapters_total FROM c GROUP BY course_id),
u AS (SELECT v.user_id, c.course_id, count(*) AS chapters_viewed
      FROM v JOIN c ON v.chapter_id = c.chapter_id GROUP BY v.user_id, c.course_id),
r AS (SELECT u.user_id, u.course_id, u.chapters_viewed, t.chapters_total,
             u.chapters_viewed::DOUBLE / t.chapters_total AS ratio
      FROM u JOIN t ON u.course_id = t.course_id),
p AS (SELECT r.*, CASE WHEN ratio > 0.9 THEN 10 WHEN ratio > 0.5 THEN 4
                       WHEN ratio > 0.25 THEN 2 ELSE 0 END AS points FROM r)
"""

COURSE_COMPLETION_SQL = _COMPLETION_CTES + """
SELECT user_id, course_id, chapters_viewed, chapters_total, ratio FROM r
"""

COMPLETION_SCORES_SQL = _COMPLETION_CTES + """
SELECT user_id, course_id, ratio, points::INTEGER AS points FROM p
"""

COURSE_RANKING_SQL = _COMPLETION_CTES + """
SELECT p.course_id, ct.title, sum(points)::BIGINT AS score,
       (row_number() OVER (ORDER BY sum(points) DESC, p.course_id))::INTEGER AS position
FROM p JOIN course_titles ct ON p.course_id = ct.course_id
GROUP BY p.course_id, ct.title
ORDER BY position
"""

CHAPTER_COUNTS_SQL = """
SELECT course_id, count(DISTINCT chapter_id)::BIGINT AS chapters FROM chapters GROUP BY course_id
"""

DISTINCT_VIEWS_SQL = """
SELECT DISTINCT user_id, chapter_id FROM chapter_views
WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL
"""

VIEWS_WITH_COURSES_SQL = """
SELECT v.user_id, v.chapter_id, c.course_id
FROM (SELECT DISTINCT user_id, chapter_id FROM chapter_views
      WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL) v
JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c ON v.chapter_id = c.chapter_id
"""

USER_COURSE_VIEWS_SQL = """
SELECT v.user_id, c.course_id, count(*)::BIGINT AS views
FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c
  ON v.chapter_id = c.chapter_id
WHERE v.user_id IS NOT NULL
GROUP BY v.user_id, c.course_id
"""

UNSCORABLE_VIEWS_SQL = """
SELECT user_id, chapter_id, viewed_at AT TIME ZONE 'UTC' AS viewed_at,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN chapter_id IS NULL THEN 'null_chapter'
            ELSE 'unknown_chapter' END AS reason
FROM chapter_views v
WHERE user_id IS NULL OR chapter_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM chapters c WHERE c.chapter_id = v.chapter_id)
"""

COURSE_RATINGS_SQL = _COMPLETION_CTES + """
SELECT user_id, course_id, 100.0 * ratio AS proportion_watched FROM r
"""

COURSE_TITLES_SQL = "SELECT course_id, title FROM course_titles"

VIEW_FILES_SQL = "SELECT user_id, chapter_id FROM chapter_views"

COURSE_REACH_SQL = _COMPLETION_CTES + """
SELECT course_id, count(*)::BIGINT AS viewers, avg(ratio) AS mean_ratio,
       count(*) FILTER (WHERE ratio > 0.9)::BIGINT AS finishers
FROM r GROUP BY course_id
"""
