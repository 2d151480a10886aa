"""Trailing-hour totals of a job that is stopped, restarted and given late records."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from lectern.sources.schemas import VIEW_RECORDS
from lectern.streaming.hour_reports import late_records, sent_reports

START = dt.datetime(2026, 3, 2, 8, 0)


def _arrive(spark, folder, records):
    """Write made-up (minute, course) records as one arriving file."""
    rows = [(None, name.encode(), "views", 0, i, START + dt.timedelta(minutes=minute), 0)
            for i, (minute, name) in enumerate(records)]
    spark.createDataFrame(rows, VIEW_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def _expected(batches, delay=30):
    """Windows by the definition: sent when final, from the records read by then."""
    sent, read, newest = {}, [], -1
    until = None
    for batch in batches:
        read += batch
        newest = max([newest, *(minute for minute, _ in batch)])
        before, until = until, int(newest // 1) - delay
        totals = Counter((start, name) for minute, name in read
                         for start in range(int(minute) - 59, int(minute) + 1)
                         if start + 60 <= until and (before is None or start + 60 > before))
        sent |= {key: 5 * n for key, n in totals.items()}
    return sent


def _found(spark, job):
    rows = sent_reports(spark, job).collect()
    keys = [((r.window_start - START).total_seconds() // 60, r.course_name) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r.window_end - r.window_start == dt.timedelta(hours=1) for r in rows)
    return {key: r.seconds_watched for key, r in zip(keys, rows)}


@pytest.mark.parametrize("read", [sent_reports, late_records])
def test_nothing_sent_yet(spark, scratch, read):
    assert read(spark, os.path.join(scratch, "job")).count() == 0
