"""Server-log ingest and reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lectern.plans import logs
from tests.helpers import assert_matches_sql

LINES = "line_id BIGINT, source_file STRING, line STRING, received_at TIMESTAMP"


def _lines(spark, texts):
    now = dt.datetime(2026, 3, 2, 8, 0, 0)
    return spark.createDataFrame([(i, "f", t, now) for i, t in enumerate(texts)], LINES)


def test_ingest_cases(spark):
    # made-up log lines, several malformed on purpose
    df = _lines(spark, ["level,datetime", "DEBUG,2015-2-6 16:24:07", "WARN,2015-2-30 16:24:07",
                        "INFO,2016-13-1 1:00:00", "ERROR,2016-12-1 1:00:00\r", "junk line",
                        "FATAL, 2017-4-9 23:59:59 ", "debug,2018-1-1 0:00:00", "WARN;2015-1-1 1:00:00",
                        "level,datetime\r", "INFO,2015-02-06 16:24:7"])
    parsed = {r.line_id: (r.level, r.logged_at) for r in logs.parsed_logs_of(df).collect()}
    assert parsed == {1: ("DEBUG", dt.datetime(2015, 2, 6, 16, 24, 7)),
                      4: ("ERROR", dt.datetime(2016, 12, 1, 1, 0, 0)),
                      6: ("FATAL", dt.datetime(2017, 4, 9, 23, 59, 59)),
                      7: ("debug", dt.datetime(2018, 1, 1, 0, 0, 0))}
    bad = {r.line_id: r.reason for r in logs.quarantined_logs_of(df).collect()}
    assert bad == {2: "bad_time", 3: "bad_time", 5: "no_comma", 8: "no_comma", 10: "bad_time"}
    counts = {r.level: r.messages for r in logs.level_counts_of(df).collect()}
    assert counts == {"DEBUG": 1, "WARN": 1, "INFO": 2, "ERROR": 1, "FATAL": 1, "debug": 1}


def test_month_order_and_pivot(spark):
    df = _lines(spark, ["WARN,2015-10-1 1:00:00", "WARN,2016-2-1 1:00:00", "ERROR,2016-2-3 1:00:00",
                        "WARN,2019-10-9 1:00:00"])
    parsed = logs.parsed_logs_of(df)
    rows = [tuple(r) for r in logs.monthly_counts_of(parsed).collect()]
    assert rows == [("ERROR", "February", 2, 1, 1), ("WARN", "February", 2, 1, 2),
                    ("WARN", "October", 10, 2, 3)]
    pivot = {r.level: r.asDict() for r in logs.month_pivot_of(parsed).collect()}
    assert pivot["WARN"]["October"] == 2 and pivot["WARN"]["January"] == 0
    assert pivot["ERROR"]["February"] == 1


def test_write_parsed_and_quarantine(spark, scratch):
    df = _lines(spark, ["level,datetime", "DEBUG,2015-2-6 16:24:07", "oops"])
    p, q = logs.write_ingested_logs(df, scratch + "/parsed", scratch + "/quarantine")
    assert spark.read.parquet(p).count() == 1
    assert [r.reason for r in spark.read.parquet(q).collect()] == ["no_comma"]


@pytest.mark.parametrize("job,sql,ordered", [
    (logs.log_file_ingest, logs.LOG_FILE_INGEST_SQL, False),
    (logs.log_level_counts, logs.LOG_LEVEL_COUNTS_SQL, False),
    (logs.log_monthly_counts, logs.LOG_MONTHLY_COUNTS_SQL, True),
    (logs.log_month_pivot, logs.LOG_MONTH_PIVOT_SQL, False),
    (logs.log_quarantine, logs.LOG_QUARANTINE_SQL, False),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, ordered, scale):
    d = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, d), d, sql, ordered=ordered)


def test_colon_separator(spark):
    # made-up log lines in the "LEVEL: time" layout
    df = _lines(spark, ["WARN: 2016-12-31 04:19:32", "ERROR: 2015-4-21 14:32:21", "no separator"])
    rec = {r.line_id: (r.level, r.time_text, r.has_separator)
           for r in logs.log_records_of(df, separator=": ").collect()}
    assert rec[0] == ("WARN", "2016-12-31 04:19:32", True)
    assert rec[2] == ("no separator", None, False)
