"""Property checks against plain-Python statements of the rules, on random input."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lectern.functions.numbers import strict_int
from lectern.plans import keywords as kw

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

NUMBERISH = st.text(alphabet=" +-0123456789.aé\t\n\r", max_size=12)
TEXTISH = st.text(alphabet=st.sampled_from(list("ab Zé'9-\t\r\n.\x0b\x0cÇ ")), max_size=40)


def _strict_int(text):
    if text is None:
        return None
    body = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", body):
        return None
    value = int(body)
    return value if -2**31 <= value < 2**31 else None


def _tokens(text):
    out = []
    for piece in re.split(r"\r?\n", text):
        clean = re.sub(r"[^a-zA-Z \t\n\x0b\x0c\r]", "", piece).lower()
        if not re.search(r"[^ \t\n\x0b\x0c\r]", clean):
            continue
        out += [t for t in clean.split(" ") if re.search(r"[^ \t\n\x0b\x0c\r]", t)]
    return out


@SETTINGS
@given(st.lists(st.one_of(NUMBERISH, st.none()), min_size=1, max_size=30))
def test_strict_int_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r.i: r.v for r in df.select("i", strict_int("t").alias("v")).collect()}
    assert got == {i: _strict_int(t) for i, t in enumerate(texts)}


@SETTINGS
@given(st.lists(TEXTISH, min_size=1, max_size=20))
def test_tokens_match_rule(spark, texts):
    rows = [(i, 1, i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_id BIGINT, course_id INT, line_no INT, text STRING")
    got = {}
    for r in kw.tokens_of(df).collect():
        got.setdefault(r.line_id, []).append(r.token)
    expect = {i: _tokens(t) for i, t in enumerate(texts) if _tokens(t)}
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expect.items()}


FIELDS = st.tuples(st.integers(1999, 2021), st.integers(0, 13), st.integers(0, 32),
                   st.integers(0, 24), st.integers(0, 60), st.integers(0, 60),
                   st.booleans(), st.booleans())


def _stamp(year, month, day, hour, minute, second, pad_date, pad_hour):
    text = (f"{year}-{month:02d}-{day:02d}" if pad_date else f"{year}-{month}-{day}")
    text += f" {hour:02d}" if pad_hour else f" {hour}"
    return text + f":{minute:02d}:{second:02d}"


def _python_parse(year, month, day, hour, minute, second):
    import datetime as dt
    try:
        return dt.datetime(year, month, day, hour, minute, second)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(FIELDS, min_size=1, max_size=40))
def test_log_time_matches_calendar(spark, fields):
    from lectern.functions.dates import parse_log_time
    texts = [_stamp(*f) for f in fields]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r.i: r.v for r in df.select("i", parse_log_time("t").alias("v")).collect()}
    assert got == {i: _python_parse(*f[:6]) for i, f in enumerate(fields)}
