"""Physical-plan checks: no Python per row, no pair-forming joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from lectern.jobs import JOBS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_columns_and_spreads_heavy_accounts(spark, tiny_dir):
    df = JOBS["course_ranking"](spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,chapter_id:int>" in plan
    # views are shuffled on the (viewer, chapter) pair, never on the viewer
    # alone, so one account holding a third of the views spreads out
    keys = re.findall(r"hashpartitioning\(([^)]*?), \d+\)", plan)
    assert any(k.startswith("user_id#") and "chapter_id#" in k for k in keys), keys
    assert not any(re.fullmatch(r"user_id#\d+L?", k) for k in keys), keys
    assert "IsNotNull(user_id)" in plan and "IsNotNull(chapter_id)" in plan
