"""Building blocks: word-list joins and ordering."""

from __future__ import annotations

from pyspark.sql import functions as F

from lectern.operators import ordering, relational


def test_semi_and_anti_words(spark):
    words = spark.createDataFrame([("the",), ("The",), ("cat",), ("the",)], "word STRING")
    stop = spark.createDataFrame([("the",), ("the",)], "word STRING")
    assert sorted(r.word for r in relational.anti_join_words(words, stop).collect()) == ["The", "cat"]
    assert [r.word for r in relational.semi_join_words(words, stop).collect()] == ["the", "the"]


def test_positions_break_ties_by_key(spark):
    df = spark.createDataFrame([(3, 5), (1, 5), (2, 9), (4, 1)], "k INT, m INT")
    rows = [tuple(r) for r in ordering.with_position(
        df, [F.col("m").desc(), F.col("k").asc()]).collect()]
    assert rows == [(2, 9, 1), (1, 5, 2), (3, 5, 3), (4, 1, 4)]
    top = [tuple(r) for r in ordering.top_k(df, [F.col("m").desc(), F.col("k")], 2).collect()]
    assert top == [(2, 9, 1), (1, 5, 2)]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 2), ("b", 7)], "g STRING, v INT")
    got = sorted(tuple(r) for r in ordering.top_k_per_group(df, ["g"], [F.col("v").desc()], 2)
                 .collect())
    assert got == [("a", 2, 2), ("a", 3, 1), ("b", 7, 1)]


def test_global_position_matches_window(spark):
    import random
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "m INT, k INT")
    order = [F.col("m").desc(), F.col("k").asc()]
    got = sorted(tuple(r) for r in ordering.with_global_position(df, order, partitions=5).collect())
    expect = sorted(tuple(r) for r in ordering.with_position(df, order).collect())
    assert got == expect


def test_dense_index(spark):
    df = spark.createDataFrame([(5_000_000_000,), (7,), (5_000_000_000,), (-3,)], "u BIGINT")
    got = {r.u: r.idx for r in ordering.dense_index(df, "u").collect()}
    assert got == {-3: 0, 7: 1, 5_000_000_000: 2}
