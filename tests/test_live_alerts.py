"""Failure impact and quiet-course alerts of jobs that are stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from lectern.sources.tables import read_table
from lectern.streaming import failures

START = dt.datetime(2026, 3, 2, 8, 0)


def _write(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _records(minutes, courses):
    """Made-up view records."""
    return [(None, name.encode(), "views", 0, i, START + dt.timedelta(minutes=m), 0)
            for i, (m, name) in enumerate(zip(minutes, courses))]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failure_impact_matches_batch(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    near = failures.views_near_failures(read_table(spark, data, "log_lines"), read_table(spark, data, "view_records"))
    expected = failures.impact_of(near)
    assert sorted(failures.live_failure_impact(spark, data).collect()) == sorted(expected.collect())
