"""Sessions, warnings, similar audiences, breakdowns, back-fills and daily sketches."""

from __future__ import annotations

import bisect
import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from lectern.plans import audience, failure_warnings, lateness, periods, sessions, subscribers
from lectern.sources.tables import read_table
from tests.helpers import assert_matches_sql, duck_rows

VIEWS = "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP"
LINES = "line_id BIGINT, source_file STRING, line STRING, received_at TIMESTAMP"
MIDNIGHT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (sessions.viewing_sessions, sessions.VIEWING_SESSIONS_SQL),
    (failure_warnings.failure_warnings, failure_warnings.FAILURE_WARNINGS_SQL),
    (audience.also_watched, audience.ALSO_WATCHED_SQL),
    (subscribers.inactivity_breakdown, subscribers.INACTIVITY_BREAKDOWN_SQL),
    (lateness.views_to_backfill, lateness.VIEWS_TO_BACKFILL_SQL),
])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def _at(minutes):
    return MIDNIGHT + dt.timedelta(minutes=minutes)


def test_sessions_part_after_half_an_hour(spark):
    views = [(1, 5, _at(m)) for m in (600, 629, 658, 688)] + [(1, None, _at(658)), (2, None, _at(29)), (2, 3, _at(31))]
    found = sessions.viewing_sessions_of(spark.createDataFrame(views[::-1], VIEWS)).collect()
    assert sorted((r.user_id, r.started_at.minute, (r.ended_at - r.started_at).seconds // 60, r.chapters)
                  for r in found) == [(1, 0, 58, 1), (1, 28, 0, 1), (2, 29, 2, 1)]


def test_a_late_view_joins_two_sessions(spark):
    views = [(1, 5, _at(0)), (1, 6, _at(40))]
    count = lambda rows: sessions.viewing_sessions_of(spark.createDataFrame(rows, VIEWS)).count()
    assert count(views) == 2 and count([*views, (1, 5, _at(20))]) == 1


def test_a_session_lasts_over_midnights(spark):
    day = 24 * 60
    views = [(1, minute // 600, _at(minute)) for minute in range(day - 25, 3 * day + 10, 25)]
    views += [(2, None, _at(day - 15)), (2, 4, _at(day + 15)), (2, 4, _at(day + 15)), (2, None, _at(day + 44)),
              (None, 4, _at(day + 20)), (2, 5, None)]
    found = sessions.viewing_sessions_of(spark.createDataFrame(views, VIEWS)).collect()
    minutes = lambda r: (r.ended_at - r.started_at) // dt.timedelta(minutes=1)
    assert sorted((r.user_id, minutes(r), r.chapters) for r in found) == [
        (1, 2900, 6), (2, 0, 0), (2, 29, 1)]


def test_sessions_move_each_view_once(spark):
    views = spark.createDataFrame([(1, 5, _at(0))], VIEWS)
    plan = sessions.viewing_sessions_of(views)._jdf.queryExecution().executedPlan().toString()
    # views by viewer and day, which spreads a heavy account, then one row per stretch without a pause
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", plan)
    assert [re.sub(r"#\d+L?", "", k) for k in keys] == ["user_id", "user_id, day"]


def test_warnings_of_earlier_days_and_the_same_second(spark):
    lines = ["WARN,2015-1-1 9:00:00", "WARN,2015-1-1 9:00:00", "ERROR,2015-1-3 9:00:00", "DEBUG,2015-1-3 9:00:00",
             "FATAL,2015-1-4 0:00:05", "WARN,2015-1-4 0:00:05", "ERROR,2014-1-1 1:00:00", "warn,2015-1-4 0:00:05"]
    rows = [(k, "a.log", line, None) for k, line in enumerate(lines)] + [(90, "b.log", lines[4], None)]
    found = failure_warnings.failure_warnings_of(spark.createDataFrame(rows, LINES)).collect()
    assert {r.line_id: (r.warning_line_id, r.lead_seconds) for r in found} == {
        2: (1, 172_800), 4: (5, 0), 6: (None, None), 90: (None, None)}


def test_also_watched_from_sql(spark, small_dir):
    every = audience.also_watched(spark, small_dir).collect()
    one = every[0].course_id
    found = spark.sql(f"SELECT * FROM also_watched({one})").collect()
    assert sorted(tuple(r) for r in found) == sorted(tuple(r)[1:] for r in every if r.course_id == one)


def test_reach_is_close_to_exact_counts(spark, small_dir):
    exact = {tuple(r[:3]): r[3] for r in duck_rows(small_dir, """
        WITH v AS (SELECT DISTINCT user_id, course_id, (viewed_at AT TIME ZONE 'UTC')::DATE AS day
                   FROM chapter_views JOIN chapters USING (chapter_id)
                   WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL),
        p AS (SELECT *, unnest(['day', 'week', 'month']) AS period FROM v)
        SELECT course_id, period, date_trunc(period, day)::DATE, count(DISTINCT user_id) FROM p GROUP BY ALL""")}
    found = {tuple(r)[:3]: r.viewers for r in periods.course_reach_by_period(spark, small_dir).collect()}
    assert found.keys() == exact.keys() and max(exact.values()) > 50
    assert all(abs(found[k] - n) <= max(2, 0.1 * n) for k, n in exact.items())


def test_new_days_leave_earlier_ones_alone(spark, scratch):
    views = [(user, 1, MIDNIGHT + dt.timedelta(days=day)) for day in range(3) for user in range(10 + day)]
    chapters = spark.createDataFrame([(1, 7)], "chapter_id INT, course_id INT")
    table = lambda rows: spark.createDataFrame(rows, VIEWS)
    periods.add_reach_days(table(views[:21]), chapters, scratch)
    # Only the last day is read again; views of earlier days are not at hand any more.
    periods.add_reach_days(table(views[21:] + [(99, 1, _at(5))]), chapters, scratch, dt.date(2026, 3, 4))
    found = periods.reach_by_period_of(periods.saved_days(spark, scratch, periods.REACH)).collect()
    assert {(r.period, r.period_start.day): r.viewers for r in found} == {
        ("day", 2): 10, ("day", 3): 11, ("day", 4): 12, ("week", 2): 12, ("month", 1): 12}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_delays_are_within_their_rank_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    delays = defaultdict(list)
    for r in read_table(spark, folder, "view_arrivals").where("viewed_at is not null").selectExpr(
            "to_date(received_at) as day", "(unix_micros(received_at) - unix_micros(viewed_at)) / 1000000 as delay").collect():
        for period, start in (("day", r.day), ("week", r.day - dt.timedelta(days=r.day.weekday())),
                              ("month", r.day.replace(day=1))):
            delays[period, start].append(r.delay)
    found = periods.arrival_delays_by_period(spark, folder).collect()
    assert len(found) == 3 * len(delays)
    for r in found:
        exact = sorted(delays[r.period, r.period_start])
        assert r.views == len(exact)
        low = bisect.bisect_left(exact, r.delay_seconds) / len(exact)
        high = bisect.bisect_right(exact, r.delay_seconds) / len(exact)
        assert low <= r.share + 0.005 and high >= r.share - 0.005, (r, low, high)
