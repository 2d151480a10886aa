"""Quality filtering by weak supervision: rules vote, and their accuracy is estimated.

Instead of dropping every document that breaks any one rule, each rule votes
for or against a document or abstains.  Expectation-maximisation over all
documents estimates how often each rule votes right, without labels, and gives
each document the probability that it is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.tables import corpus_table, stored

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\v\f\r"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, " \
           "n_repeat_words long, n_lines long, n_distinct long, n_upper long"


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of words which occurs twice or more.

    ``window`` is a power of two: equal windows get equal codes by joining the
    codes of their halves.
    """
    codes: dict[bytes, int] = {}
    code = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    if len(code) <= window or len(codes) == len(code):
        return 0
    span, counts = 1, None
    while span < window:
        pairs = code[:-span] * (int(code.max()) + 1) + code[span:]
        _, code, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if counts.max() == 1:
            return 0
        span *= 2
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[code] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((edges.cumsum() > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The figures named in ``MEASURES``; all zero for None and empty texts."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    upper = sum(map(data.count, (bytes([c]) for c in range(65, 91))))
    return (len(words), len(text) - sum(map(text.count, ASCII_SPACE)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), len(set(words)), upper)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``MEASURES`` of every row of ``docs``."""
    @F.pandas_udf(f"struct<{MEASURES.replace(' long', ': long')}>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in MEASURES.split(",")]
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return docs.select(id_col, measured(F.col(text_col)).alias("measures")).select(
        id_col, "measures.*")


class Rule(NamedTuple):
    """A condition on the measures and the vote it casts; otherwise the rule abstains.

    A rule speaks for one side only: a text without odd symbols may still be
    junk of another kind, so its silence is no vote for it.
    """

    name: str
    vote: str
    condition: str


RULES = (
    Rule("symbols", "-", "n_symbols * 20 > word_chars"),
    Rule("shouting", "-", "n_upper * 5 > word_chars"),
    Rule("few different words", "-",
         "n_distinct * 4 < n_words and n_distinct < 8 * sqrt(n_words)"),
    Rule("repeated passages", "-", "n_repeat_words * 10 > n_words * 3"),
    Rule("repeated lines", "-", "n_dup_lines * 2 > n_lines"),
    Rule("word length", "-", "word_chars > n_words * 12 or word_chars < n_words * 2"),
    Rule("varied prose", "+", "(n_distinct * 2 >= n_words or n_distinct >= 8 * sqrt(n_words)) "
                              "and n_upper * 10 <= word_chars and n_symbols * 100 <= word_chars"),
)
VOTES = "-0+"  # against, abstains, for
PRIOR_ROWS = 10.0  # weight of the first guess beside the votes
ROUNDS = 200


def votes(rules: tuple[Rule, ...]) -> Column:
    """One character of ``VOTES`` for each rule."""
    return F.concat(*[F.when(F.expr(r.condition), r.vote).otherwise("0") for r in rules])


def estimate(counts: dict[str, int]) -> tuple[dict[str, float], np.ndarray]:
    """Chance that a document with certain votes is good, and each rule's habits.

    ``counts`` says how many documents got which votes.  The second result is
    ``P(vote | class)`` by class (bad, good), rule and vote.  The first guess
    takes any vote against for a sign of a bad document.
    """
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], float)
    cast = np.array([[VOTES.index(v) for v in p] for p in patterns])
    given = (cast[:, :, None] == np.arange(3)).astype(float)
    guess = np.array([[0.5, 0.3, 0.2], [0.05, 0.35, 0.6]])
    good = np.where((cast == 0).any(axis=1), 0.1, 0.9)
    for _ in range(ROUNDS):
        members = np.stack([weight * (1 - good), weight * good])
        habits = np.einsum("cp,prv->crv", members, given) + PRIOR_ROWS * guess[:, None, :]
        habits /= habits.sum(axis=2, keepdims=True)
        share = (members.sum(axis=1) + PRIOR_ROWS) / (weight.sum() + 2 * PRIOR_ROWS)
        logs = np.log(share)[:, None] + np.einsum("prv,crv->cp", given, np.log(habits))
        before, good = good, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
        if np.abs(good - before).max() < 1e-9:
            break
    return dict(zip(patterns, good.tolist())), habits


def rule_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, the ``MEASURES``, ``votes`` and ``good`` for every row of ``docs``.

    ``good`` is the probability, from 0 to 1, that the votes leave.  Only the
    number of documents for each combination of votes (at most three to the
    number of rules) reaches the driver.  NULL, empty and blank texts have
    measures of zero and are judged like others; other columns are ignored; an
    empty table gives no rows.
    """
    measured = stored(text_measures(docs, id_col, text_col).withColumn("votes", votes(rules)),
                      "quality-rules")
    counts = {r["votes"]: r["count"] for r in measured.groupBy("votes").count().collect()}
    if not counts:
        return measured.withColumn("good", F.lit(None).cast("double"))
    chance = measured.sparkSession.createDataFrame(list(estimate(counts)[0].items()),
                                                   "votes string, good double")
    return measured.join(F.broadcast(chance), "votes")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether its votes keep it.

    Texts under 20 words and those made mostly of repeated passages never stay.
    """
    found = rule_quality(corpus_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", failed.alias("base_failed"),
                        (~failed & (F.col("good") >= 0.5)).alias("kept"), "good", "votes")
