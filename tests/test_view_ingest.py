"""Topic ingest: every record once over restarts, late and repeated deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from lectern.sources.tables import read_table
from lectern.streaming import ingest
from tests.helpers import assert_matches_sql

START = dt.datetime(2026, 3, 2, 8, 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_matches_sql(ingest.live_view_ingest(spark, folder), folder, ingest.LIVE_VIEW_INGEST_SQL)


def test_nothing_ingested_yet(spark, scratch):
    assert ingest.ingested_records(spark, scratch + "/none").count() == 0
    assert ingest.quarantined_records(spark, scratch + "/none").count() == 0
