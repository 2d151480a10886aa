"""Viewer segments: exact measures, compact groups and a model that can be saved."""

from __future__ import annotations

import numpy as np
import pytest

from lectern.plans import segments
from lectern.sources.tables import read_table
from tests.helpers import duck_rows

MEASURES_SQL = """
SELECT user_id, count(*), count(DISTINCT chapter_id), count(DISTINCT (viewed_at AT TIME ZONE 'UTC')::DATE),
       (SELECT max((viewed_at AT TIME ZONE 'UTC')::DATE) FROM chapter_views WHERE user_id IS NOT NULL)
       - max((viewed_at AT TIME ZONE 'UTC')::DATE)
FROM chapter_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY user_id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_compact(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = [tuple(r) for r in segments.viewer_segments(spark, data).collect()]
    assert sorted(r[:5] for r in rows) == sorted(duck_rows(data, MEASURES_SQL))
    points = np.log1p(np.array([r[1:5] for r in rows], float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment = np.array([r[5] for r in rows])
    names = np.unique(segment)
    centres = np.stack([points[segment == n].mean(axis=0) for n in names])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = distances[np.arange(len(points)), np.searchsorted(names, segment)]
    assert len(names) <= 5 and (own <= distances.min(axis=1) + 1e-9).mean() >= 0.9
    assert own.sum() <= 0.35 * (points ** 2).sum()


def test_profile(spark, small_dir):
    measures = segments.viewer_measures_of(read_table(spark, small_dir, "chapter_views"))
    profile = segments.fit_segments(measures).profile.collect()
    assert sum(r.viewers for r in profile) == measures.count()
    assert all(r.mean_views >= r.mean_active_days >= 1 for r in profile)


def test_measures_do_not_copy_views_for_each_count(spark, tiny_dir):
    measures = segments.viewer_measures_of(read_table(spark, tiny_dir, "chapter_views"))
    assert "Expand" not in measures._jdf.queryExecution().executedPlan().toString()
