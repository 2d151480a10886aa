"""Course engagement jobs: literal cases and comparison with reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lectern.plans import engagement as eng
from tests.helpers import assert_matches_sql

VIEWS = "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP"


def _small_case(spark):
    # Course 1 has chapters 96-98, course 2 has 99, course 3 has 100-109.
    chapters = [(96, 1), (97, 1), (98, 1), (99, 2)] + [(c, 3) for c in range(100, 110)]
    chapters.append((96, 1))  # a repeated catalogue row
    views = [(14, 96), (14, 97), (13, 96), (13, 96), (13, 96), (14, 99), (13, 100),
             (None, 96), (13, None), (13, 555)]
    v = spark.createDataFrame([(u, c, None) for u, c in views], VIEWS)
    c = spark.createDataFrame(chapters, "chapter_id INT, course_id INT")
    t = spark.createDataFrame([(1, "One, with comma"), (2, "Two "), (3, "Three"), (4, "Unviewed")],
                              "course_id INT, title STRING")
    return v, c, t


def test_ranking_literal_case(spark):
    v, c, t = _small_case(spark)
    rows = [tuple(r) for r in eng.course_ranking_of(v, c, t).collect()]
    assert rows == [(2, "Two ", 10, 1), (1, "One, with comma", 6, 2), (3, "Three", 0, 3)]


def test_completion_literal_case(spark):
    v, c, _ = _small_case(spark)
    got = {(r.user_id, r.course_id): (r.chapters_viewed, r.chapters_total)
           for r in eng.course_completion_of(v, c).collect()}
    assert got == {(14, 1): (2, 3), (13, 1): (1, 3), (14, 2): (1, 1), (13, 3): (1, 10)}


@pytest.mark.parametrize("ratio,points", [(0.25, 0), (0.26, 2), (0.5, 2), (0.51, 4),
                                          (0.9, 4), (0.91, 10), (1.0, 10), (0.0, 0)])
def test_band_edges(spark, ratio, points):
    from lectern.functions.rules import score_band
    got = spark.range(1).select(score_band(F.lit(ratio)).alias("p")).first().p
    assert got == points


def test_unscorable_literal_case(spark):
    v, c, _ = _small_case(spark)
    got = {r.reason: (r.user_id, r.chapter_id) for r in eng.unscorable_views_of(v, c).collect()}
    assert got == {"null_user": (None, 96), "null_chapter": (13, None),
                   "unknown_chapter": (13, 555)}


def test_quarantine_written_apart(spark, scratch):
    v, c, _ = _small_case(spark)
    path = eng.write_quarantine(eng.unscorable_views_of(v, c), scratch + "/quarantine")
    back = spark.read.parquet(path)
    assert back.count() == 3
    assert set(back.columns) == {"user_id", "chapter_id", "viewed_at", "reason"}


def test_matrix_cells(spark):
    v, c, _ = _small_case(spark)
    rows = {r.user_id: r.asDict() for r in eng.user_course_matrix_of(v, c).collect()}
    assert rows[14]["1"] == pytest.approx(200 / 3) and rows[14]["2"] == 100.0
    assert rows[14]["3"] is None and rows[13]["2"] is None


def test_matrix_holds_no_row_of_empty_cells_while_grouping(spark):
    v, c, _ = _small_case(spark)
    assert "pivotfirst" not in eng.user_course_matrix_of(v, c)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,sql,ordered", [
    (eng.course_ranking, eng.COURSE_RANKING_SQL, True),
    (eng.course_completion, eng.COURSE_COMPLETION_SQL, False),
    (eng.course_completion_scores, eng.COMPLETION_SCORES_SQL, False),
    (eng.chapter_counts_per_course, eng.CHAPTER_COUNTS_SQL, False),
    (eng.distinct_chapter_views, eng.DISTINCT_VIEWS_SQL, False),
    (eng.views_with_courses, eng.VIEWS_WITH_COURSES_SQL, False),
    (eng.user_course_view_counts, eng.USER_COURSE_VIEWS_SQL, False),
    (eng.unscorable_views, eng.UNSCORABLE_VIEWS_SQL, False),
    (eng.course_ratings_built, eng.COURSE_RATINGS_SQL, False),
    (eng.course_reach, eng.COURSE_REACH_SQL, False),
    (eng.course_title_lookup, eng.COURSE_TITLES_SQL, False),
    (eng.view_files_as_table, eng.VIEW_FILES_SQL, False),
])
def test_matches_reference_sql(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), small_dir, sql, ordered=ordered)


def test_ranking_on_odd_rows(spark, data_root):
    import os
    odd = os.path.join(data_root, "odd")
    assert_matches_sql(eng.course_ranking(spark, odd), odd, eng.COURSE_RANKING_SQL, ordered=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_and_scored_views_partition_the_table(spark, data_root, scale):
    import os
    d = os.path.join(data_root, scale)
    views = eng._views(spark, d)
    scored = eng.user_course_view_counts(spark, d).agg(F.sum("views")).first()[0]
    quarantined = eng.unscorable_views(spark, d).count()
    assert scored + quarantined == views.count()


def test_matrix_matches_ratings(spark, small_dir):
    ratings = eng.course_ratings_built(spark, small_dir).toPandas()
    wide = eng.user_course_matrix(spark, small_dir).toPandas().set_index("user_id")
    expect = ratings.pivot(index="user_id", columns="course_id", values="proportion_watched")
    assert set(wide.index) == set(expect.index)
    for course in expect.columns:
        got = wide[str(course)].reindex(expect.index)
        both = got.notna() == expect[course].notna()
        assert both.all()
        assert ((got - expect[course]).abs().fillna(0) < 1e-9).all()
    catalogue = {str(c) for c in spark.read.parquet(f"{small_dir}/chapters.parquet")
                 .select("course_id").distinct().toPandas().course_id}
    assert set(wide.columns) == catalogue
