"""Viewer retention, chapter drop-off, weekly engagement and arrival lateness."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from lectern.plans import keywords, lateness, retention
from lectern.sources.schemas import VIEW_ARRIVALS
from tests.helpers import assert_matches_sql

MONDAY = dt.datetime(2026, 1, 5)
VIEWS = "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (retention.course_engagement_by_week, retention.ENGAGEMENT_BY_WEEK_SQL),
    (retention.chapter_drop_off, retention.CHAPTER_DROP_OFF_SQL),
    (retention.viewer_retention, retention.VIEWER_RETENTION_SQL),
    (retention.course_finish_times, retention.COURSE_FINISH_TIMES_SQL),
    (lateness.view_lateness, lateness.VIEW_LATENESS_SQL),
    (keywords.course_keywords, keywords.COURSE_KEYWORDS_SQL),
])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_viewer_stops_at_the_furthest_chapter(spark):
    views = spark.createDataFrame([(7, c, None) for c in (1, 5, 2, 5)], VIEWS)
    chapters = spark.createDataFrame([(c, 1) for c in range(1, 7)], "chapter_id INT, course_id INT")
    found = {r.chapter_id: (r.viewers, r.stopped)
             for r in retention.chapter_drop_off_of(views, chapters).collect()}
    assert found == {1: (1, 0), 2: (1, 0), 3: (0, 0), 4: (0, 0), 5: (1, 1), 6: (0, 0)}


def test_drop_off_ignores_repeats_and_views_of_nothing_known(spark):
    views = spark.createDataFrame([(u, c, None) for u, c in (
        (1, 10), (1, 10), (1, 30), (2, 10), (None, 30), (2, None), (2, 99), (3, 20), (3, 40))], VIEWS)
    chapters = spark.createDataFrame([(40, 2), (30, 1), (10, 1), (10, 1), (20, None)], "chapter_id INT, course_id INT")
    found = sorted(tuple(r)[1:] for r in retention.chapter_drop_off_of(views, chapters).collect())
    assert found == [(10, 1, 2, 1), (20, 1, 1, 1), (30, 2, 1, 1), (40, 1, 1, 1)]


def test_drop_off_shuffles_ids_only(spark):
    views = spark.createDataFrame([(1, 1, None)], VIEWS)
    chapters = spark.createDataFrame([(1, 1)], "chapter_id INT, course_id INT")
    plan = retention.chapter_drop_off_of(views, chapters)._jdf.queryExecution().executedPlan().toString()
    shuffled = re.findall(r"Exchange hashpartitioning\(user_id#\d+L, course_id#\d+,.*\n.*Project \[(.*)\]", plan)
    assert [sorted(re.findall(r"(\w+)#", columns)) for columns in shuffled] == [["chapter_id", "course_id", "user_id"]]


def test_weeks_begin_on_monday(spark):
    moments = [(1, MONDAY - dt.timedelta(microseconds=1)), (1, MONDAY), (2, MONDAY + dt.timedelta(days=6)),
               (2, MONDAY + dt.timedelta(days=14)), (None, MONDAY), (3, None)]
    views = spark.createDataFrame([(user, None, at) for user, at in moments], VIEWS)
    found = sorted(tuple(r) for r in retention.viewer_retention_of(views).collect())
    before = MONDAY.date() - dt.timedelta(days=7)
    assert found == [(before, 0, 1, 1.0), (before, 1, 1, 1.0),
                     (MONDAY.date(), 0, 1, 1.0), (MONDAY.date(), 2, 1, 1.0)]


def test_lags_do_not_depend_on_blocks(spark):
    rng = random.Random(3)
    rows = [(i, None, None, MONDAY + dt.timedelta(microseconds=rng.randrange(10**9)),
             MONDAY + dt.timedelta(seconds=rng.randrange(20))) for i in range(200)]
    arrivals = spark.createDataFrame(rows, VIEW_ARRIVALS)
    expected, newest = {}, dt.datetime.min
    for i, _, _, viewed, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        lag = newest - viewed if newest > viewed else dt.timedelta()
        expected[i], newest = lag // dt.timedelta(microseconds=1), max(newest, viewed)
    for block in (1, 7, 1000):
        lags = lateness.view_lags_of(arrivals, block_rows=block)
        assert {r.arrival_id: r.lag_us for r in lags.collect()} == expected


def test_no_arrivals_give_no_delays(spark):
    assert lateness.delays_of(lateness.view_lags_of(spark.createDataFrame([], VIEW_ARRIVALS))).isEmpty()
