"""File readers: typed CSV, header CSV, globbed files, text lines, declared Parquet types."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from lectern.sources import files
from lectern.sources.schemas import COURSE_TITLES
from lectern.sources.tables import read_table


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, newline="") as fh:
        fh.write(text)


def test_typed_csv_keeps_commas_and_spaces(spark, scratch):
    _write(f"{scratch}/t/titles.csv",
           '1,"Spark, the basics "\r\n2,Plain title \r\n3,"Café ""quoted"""\r\n')
    rows = [tuple(r) for r in files.scan_csv_typed(spark, f"{scratch}/t", COURSE_TITLES).collect()]
    assert rows == [(1, "Spark, the basics "), (2, "Plain title "), (3, 'Café "quoted"')]


def test_typed_csv_fails_on_malformed_id(spark, scratch):
    _write(f"{scratch}/bad/titles.csv", "1,One\nx2,Two\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        files.scan_csv_typed(spark, f"{scratch}/bad", COURSE_TITLES).collect()


def test_typed_csv_ignores_extra_fields(spark, scratch):
    _write(f"{scratch}/views/views-1.csv", "14,96,2026-01-05 10:00:00,extra\n")
    _write(f"{scratch}/views/views-2.csv", "13,100,2026-01-06 10:00:00\n")
    _write(f"{scratch}/views/other.txt", "not,a,view\n")
    df = files.scan_csv_glob(spark, f"{scratch}/views", "views-*.csv",
                             "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP",
                             columns=["user_id", "chapter_id"])
    assert sorted(tuple(r) for r in df.collect()) == [(13, 100), (14, 96)]


def test_header_csv_is_all_text(spark, scratch):
    _write(f"{scratch}/e/exams.csv", 'subject,score\nMath, 73\nArt,""\nBio,\n')
    df = files.scan_csv_header(spark, f"{scratch}/e")
    assert dict(df.dtypes) == {"subject": "string", "score": "string"}
    assert [tuple(r) for r in df.collect()] == [("Math", " 73"), ("Art", ""), ("Bio", None)]


def test_infer_csv_types(spark, scratch):
    _write(f"{scratch}/g/gym.csv", "CompetitorID,Gender,Age\n1,M,23\n2,F,31\n")
    df = files.scan_csv_infer(spark, f"{scratch}/g")
    assert dict(df.dtypes) == {"CompetitorID": "int", "Gender": "string", "Age": "int"}


def test_text_lines(spark, scratch):
    _write(f"{scratch}/x/log.txt", "level,datetime\r\nWARN,2016-12-31 04:19:32\r\nFATAL,x\n")
    rows = [r.value for r in files.scan_text(spark, f"{scratch}/x").collect()]
    assert rows == ["level,datetime", "WARN,2016-12-31 04:19:32", "FATAL,x"]


def test_parquet_declared_type_mismatch_fails(spark, scratch):
    spark.createDataFrame([("7", "Seven")], "course_id STRING, title STRING") \
        .write.parquet(f"{scratch}/d/course_titles.parquet")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_table(spark, f"{scratch}/d", "course_titles").collect()


def test_inline_lookup(spark):
    df = files.inline_table(spark, [(1, "One"), (2, "Two")], COURSE_TITLES)
    assert df.count() == 2 and df.dtypes == [("course_id", "int"), ("title", "string")]


def test_tables_as_folders_of_parts(spark, scratch, small_dir):
    """A table stored as a folder of part files reads like a single file."""
    from lectern.plans import engagement
    from lectern.streaming import logs as live_logs
    for name in ("chapter_views", "log_lines"):
        src = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        src.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    views = engagement.view_files_as_table(spark, scratch)
    assert views.count() == spark.read.parquet(os.path.join(small_dir, "chapter_views.parquet")).count()
    levels = live_logs.live_log_levels(spark, scratch)
    assert levels.count() == live_logs.live_log_levels(spark, small_dir).count()
