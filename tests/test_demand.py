"""The demand forecast against real demand and a guess from the week before."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lectern.plans import demand
from tests.helpers import duck_rows

DEMAND_SQL = """
SELECT course_id, (viewed_at AT TIME ZONE 'UTC')::DATE AS day, count(*)
FROM chapter_views JOIN (SELECT DISTINCT * FROM chapters) USING (chapter_id) WHERE viewed_at IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_last_week(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    real = {(course, day): n for course, day, n in duck_rows(data, DEMAND_SQL)}
    last = max(day for _, day in real)
    since = last - dt.timedelta(days=13)
    rows = demand.course_demand_forecast(spark, data).collect()
    courses = {course for course, day in real if day < since}
    assert {(r.course_id, r.day) for r in rows} == {
        (c, since + dt.timedelta(days=n)) for c in courses for n in range(28)} and len(rows) == 28 * len(courses)
    past, coming = [r for r in rows if r.day <= last], [r for r in rows if r.day > last]
    assert all(r.views == real.get((r.course_id, r.day), 0) for r in past) and all(r.views is None for r in coming)

    def week_before(r):
        return real.get((r.course_id, since - dt.timedelta(days=7 - (r.day - since).days % 7)), 0)

    assert sum((r.forecast - r.views) ** 2 for r in past) < sum((week_before(r) - r.views) ** 2 for r in past)
    total = sum(r.views for r in past)
    assert total / 2 <= sum(r.forecast for r in coming) <= total * 2 and min(r.forecast for r in rows) >= 0


def test_no_views(spark):
    views = spark.createDataFrame([], "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP")
    assert demand.demand_forecast_of(views, spark.createDataFrame([], "chapter_id INT, course_id INT")).count() == 0
