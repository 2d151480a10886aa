"""Column expressions: strict parsing, hash buckets, text cleaning, month names."""

from __future__ import annotations

import datetime as dt
import hashlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lectern.functions import dates, hashing, numbers, text


def _one(spark, col):
    return spark.range(1).select(col.alias("x")).first().x


@pytest.mark.parametrize("raw,expect", [
    ("2015-2-6 16:24:07", dt.datetime(2015, 2, 6, 16, 24, 7)),
    ("2015-02-06 06:04:07", dt.datetime(2015, 2, 6, 6, 4, 7)),
    ("2016-2-29 0:00:00", dt.datetime(2016, 2, 29, 0, 0, 0)),
    ("2015-2-29 0:00:00", None),
    ("2015-2-30 16:24:07", None),
    ("2015-13-1 1:00:00", None),
    ("2015-1-1 24:00:00", None),
    ("2015-1-1 23:59:60", None),
    ("2015-1-1 1:0:00", None),
    ("15-1-1 1:00:00", None),
    ("20150-1-1 1:00:00", None),
    ("2015-1-1T1:00:00", None),
    ("", None),
])
def test_parse_log_time(spark, raw, expect):
    assert _one(spark, dates.parse_log_time(F.lit(raw))) == expect


def test_parse_log_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(
            F.unix_seconds(dates.parse_log_time(F.lit("2015-2-6 16:24:07"))).alias("s"),
            dates.utc_month_number(dates.parse_log_time(F.lit("2015-3-1 1:00:00"))).alias("m"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got.s == int(dt.datetime(2015, 2, 6, 16, 24, 7, tzinfo=dt.timezone.utc).timestamp())
    assert got.m == 3


def test_month_names(spark):
    names = spark.range(1, 13).select(dates.month_name("id").alias("n"),
                                      dates.month_number_of_name(
                                          dates.month_name("id")).alias("back")).collect()
    assert [r.n for r in names] == dates.MONTH_NAMES
    assert [r.back for r in names] == list(range(1, 13))
    assert _one(spark, dates.month_number_of_name(F.lit("Oktober"))) is None


@pytest.mark.parametrize("raw,expect", [
    ("73", 73), (" 73", 73), ("73 ", 73), ("+5", 5), ("-12", -12), ("2147483647", 2147483647),
    ("2147483648", None), ("73.5", None), ("absent", None), ("", None), ("\t73", None),
    ("1e3", None), ("٣", None), ("73\n", None), ("73\r", None),
])
def test_strict_int(spark, raw, expect):
    assert _one(spark, numbers.strict_int(F.lit(raw))) == expect


def test_safe_ratio(spark):
    assert _one(spark, numbers.safe_ratio(F.lit(1), F.lit(0))) is None
    assert _one(spark, numbers.safe_ratio(F.lit(1), F.lit(4))) == 0.25


def test_md5_bucket_matches_python(spark):
    ids = [1, 7, 42, 12345, 9_876_543_210]
    got = [r.b for r in spark.createDataFrame([(i,) for i in ids], "id BIGINT").select(
        hashing.md5_bucket(F.col("id").cast("string")).alias("b")).collect()]
    expect = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == expect


def test_text_cleaning(spark):
    assert _one(spark, text.clean_text(F.lit("Don't  re-run 42 cafés\tOK"))) == "dont  rerun  cafs\tok"
    assert _one(spark, text.split_lines(F.lit("a\r\nb\nc\rd"))) == ["a", "b", "c\rd"]
    assert _one(spark, text.has_visible(F.lit(" \t\x0b\x0c"))) is False
    assert _one(spark, text.drop_trailing_cr(F.lit("x\r\r"))) == "x\r"
    assert _one(spark, text.strip_ascii_whitespace(F.lit("\t 2015-1-1 1:00:00 \r"))) == \
        "2015-1-1 1:00:00"


def test_vectorized_registration_matches_native_rule(spark):
    from lectern.functions.rules import (EUROPEAN_COUNTRIES, TOP_COUNTRIES, country_group,
                                         register_vectorized)

    def group(codes: pd.Series) -> pd.Series:
        return codes.map(lambda c: c if c in TOP_COUNTRIES else
                         ("EUROPE" if c in EUROPEAN_COUNTRIES else "OTHER"))

    name = register_vectorized(spark, "country_group_py", group, "string")
    df = spark.createDataFrame([("GB",), ("EL",), ("GR",), ("gb",), (None,)], "country STRING")
    native = [r.g for r in df.select(country_group("country").alias("g")).collect()]
    by_name = [r.g for r in df.select(F.call_function(name, F.col("country")).alias("g")).collect()]
    df.createOrReplaceTempView("countries_literal")
    in_sql = [r.g for r in spark.sql(f"SELECT {name}(country) AS g FROM countries_literal").collect()]
    assert native == by_name == in_sql == ["GB", "EUROPE", "OTHER", "OTHER", "OTHER"]


def test_country_lists_are_parameters(spark):
    from lectern.functions.rules import country_group
    got = _one(spark, country_group(F.lit("GR"), europe=["GR"]))
    assert got == "EUROPE"
