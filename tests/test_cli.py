"""Command-line entry point."""

from __future__ import annotations

import os

from lectern.__main__ import main
from lectern.jobs import JOBS
from lectern.streaming.hour_reports import sent_reports


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "course_ranking" in out and len(out.splitlines()) == len(JOBS)


def test_run_flagship_writes_output(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "ranking")
    assert main(["run", "course_ranking", tiny_dir, "--show", "0", "--output", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["course_id", "title", "score", "position"] and back.count() > 0


def test_ingest_logs(spark, tiny_dir, scratch):
    p, q = os.path.join(scratch, "parsed"), os.path.join(scratch, "quarantine")
    assert main(["ingest-logs", tiny_dir, p, q]) == 0
    assert spark.read.parquet(p).count() > 0
    assert set(spark.read.parquet(q).columns) == {"line_id", "line", "reason"}


def test_report_hours(spark, tiny_dir, scratch):
    records = os.path.join(scratch, "records")
    spark.read.parquet(f"{tiny_dir}/view_records.parquet").write.parquet(records)
    assert main(["report-hours", records, os.path.join(scratch, "hours"), "--once"]) == 0
    sent = sent_reports(spark, os.path.join(scratch, "hours"))
    assert sent.count() > 0 and sent.where("seconds_watched % 5 != 0").isEmpty()


def test_quarantine_views(spark, tiny_dir, scratch):
    path = os.path.join(scratch, "unscorable")
    assert main(["quarantine-views", tiny_dir, path]) == 0
    back = spark.read.parquet(path)
    assert set(back.columns) == {"user_id", "chapter_id", "viewed_at", "reason"}
    assert {r.reason for r in back.select("reason").distinct().collect()} <= {
        "null_user", "null_chapter", "unknown_chapter"}
