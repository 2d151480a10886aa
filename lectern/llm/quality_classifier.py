"""Document quality by co-training two classifiers on different views.

One classifier sees a text's words and how it uses them, the other only what is known of
the page around it: source, language, length and layout.  Each labels the
documents it is sure about for the other to learn from, over a few rounds, so
that a few labels go a long way.  In the end both views are weighed against the
true labels into one calibrated score.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.quality_rules import text_measures
from lectern.llm.tables import corpus_table, is_held_out, stored
from lectern.llm.words import pieces

ROUNDS = 2
SURE = 0.97  # probability from which a guess serves as a label
GUESS_WEIGHT = 0.3  # of a guess, a true label weighing 1
LABELLED_ROWS = 20_000  # about as many labelled documents are learned from
POOL_ROWS = 20_000  # and as many others, by the guesses made for them
PENALTIES = (1e-5, 1e-3)
FOLD = 5  # one labelled document in so many is kept back to judge and weigh the views
LEAST_KEPT = 10  # good and bad ones of these that it takes to judge a view
SLOTS = 1 << 16  # indicators that the marks of a view share
LEVELS = 20  # marks that a measure can leave
LEVEL_WORTH = 10  # words that one of them counts as
VIEWS = ("content", "page")


class View(NamedTuple):
    """A view's classifier, its penalty, and whether it may label documents for the other."""

    model: LogisticRegressionModel
    penalty: float
    teaches: bool


def _probability(log_odds: str) -> Column:
    return 1 / (1 + F.exp(-F.col(log_odds)))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")


def _levels(name: str, value: Column) -> Column:
    """A mark for each level that a measure from 0 to 1 reaches, each worth several words."""
    top = F.least(F.floor(value * LEVELS), F.lit(LEVELS)).cast("int")
    marks = F.transform(F.sequence(F.lit(0), top), lambda k: F.concat(F.lit(f"{name} > "), k.cast("string")))
    return F.flatten(F.array_repeat(marks, LEVEL_WORTH))


def with_views(docs: DataFrame) -> DataFrame:
    """``doc_id`` and a sparse vector for each view: hashed indicators of the marks found in it."""
    measured = text_measures(docs.select(F.struct("doc_id", "lang", "source", "text").alias("key"),
                                         "text"), "key")
    words = F.greatest(F.col("n_words"), F.lit(1))
    content = F.concat(
        F.array_distinct(pieces(F.lower("key.text"))),
        _levels("different words", _share("n_distinct", "n_words")),
        _levels("vocabulary", F.col("n_distinct") / (8 * F.sqrt(words))),
        _levels("repeated words", _share("n_repeat_words", "n_words")),
        _levels("repeated lines", _share("n_dup_lines", "n_lines")),
        _levels("word length", _share("word_chars", "n_words") / 20))
    page = F.concat(
        F.array(*[F.concat_ws("=", F.lit(name), F.col(f"key.{name}")) for name in ("source", "lang")]),
        _levels("length", F.log1p("word_chars") / 15), _levels("lines", F.log1p("n_lines") / 10),
        _levels("capitals", _share("n_upper", "word_chars")),
        _levels("symbols", _share("n_symbols", "word_chars") * 5))
    found = measured.select("key.doc_id", content.alias("content_marks"), page.alias("page_marks"))
    for view in VIEWS:
        found = HashingTF(numFeatures=SLOTS, inputCol=f"{view}_marks",
                          outputCol=view).transform(found)
    return found.select("doc_id", *VIEWS)


def _fit(rows: DataFrame, view: str, label: Column, penalty: float, good_for_bad: float,
         ) -> LogisticRegressionModel:
    """A classifier of ``view``; a bad document counts as much as ``good_for_bad`` good ones."""
    weight = F.when(F.col("label").isNull(), GUESS_WEIGHT).otherwise(1.0)
    known = rows.select(view, label.cast("double").alias("target"), weight.alias("weight")).where(
        "target is not null").withColumn(
        "weight", F.col("weight") * F.when(F.col("target") == 0, good_for_bad).otherwise(1.0))
    # Scaled to the same spread, words that occur once would count most.
    return LogisticRegression(featuresCol=view, labelCol="target", weightCol="weight", maxIter=25,
                              regParam=penalty, standardization=False).fit(known)


def _with_odds(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    """``rows`` with each model's log odds as ``<view>_odds``."""
    for view, model in models.items():
        model.setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("")
        rows = model.transform(rows).withColumn(f"{view}_odds", vector_to_array("raw")[1]).drop("raw")
    return rows


def first_view(rows: DataFrame, view: str, kept_back: Column, good_for_bad: float) -> View:
    """The classifier, among those of all penalties, that does best on the labels kept back.

    It teaches if it finds over half of either class there.
    """
    found = []
    right = (F.col(f"{view}_odds") > 0).cast("double")
    for penalty in PENALTIES:
        model = _fit(rows.where(~kept_back), view, F.col("label"), penalty, good_for_bad)
        shares = _with_odds(rows.where(kept_back), {view: model}).agg(
            F.avg(F.when(F.col("label") == 1, right)), F.avg(F.when(F.col("label") == 0, 1 - right))).first()
        found.append(((min(shares), sum(shares)) if None not in shares else (0.0, 0.0), penalty, model))
    (least, _), penalty, model = max(found, key=lambda f: f[:2])
    return View(model, penalty, least > 0.5)


def co_train(rows: DataFrame, rounds: int = ROUNDS) -> dict[str, LogisticRegressionModel]:
    """Models of the content view, the page view and, on their log odds, ``both``.

    Learns from ``doc_id, content, page, label``; ``label`` is 1, 0 or NULL
    (unknown) and has to hold both values.  Labels kept back from the views
    weigh them against each other; if these are too few, all labels serve both
    ends.  Good and bad documents count alike, however rare either is.
    """
    label = F.col("label")
    kept_back = label.isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(FOLD)) == 0)
    bad, good, *kept = rows.agg(*[F.count_if((label == k) & (kept_back | among_all))
                                  for among_all in (F.lit(True), F.lit(False)) for k in (0, 1)]).first()
    if min(kept) < LEAST_KEPT:
        kept_back = F.lit(False)
        views = {view: View(_fit(rows, view, label, PENALTIES[-1], good / bad), PENALTIES[-1], True) for view in VIEWS}
    else:
        views = {view: first_view(rows, view, kept_back, good / bad) for view in VIEWS}
    models = {view: views[view].model for view in VIEWS}
    for _ in range(rounds):
        judged, taught = _with_odds(rows.where(~kept_back), models), dict(models)
        for view, teacher in (VIEWS, VIEWS[::-1]):
            if views[teacher].teaches:
                sure = _probability(f"{teacher}_odds")
                guess = F.when(sure >= SURE, 1).when(sure <= 1 - SURE, 0)
                taught[view] = _fit(judged, view, F.coalesce(label, guess), views[view].penalty, good / bad)
        models = taught
    weighed = rows.where(label.isNotNull()) if min(kept) < LEAST_KEPT else rows.where(kept_back)
    return models | {"both": _fit(_with_both(weighed, models), "both", label, PENALTIES[0], good / bad)}


def _with_both(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    """``rows`` with the views' log odds side by side, bounded so that a certain view leaves the other a say."""
    return _with_odds(rows, models).withColumn(
        "both", array_to_vector(F.array(*[F.tanh(F.col(f"{v}_odds") / 8) for v in VIEWS])))


def _sampled(rows: int, n: int) -> Column:
    """Whether a document is among about ``rows`` of ``n``; the same ones on every call."""
    return F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < int(min(1.0, rows / max(1, n)) * (1 << 30))


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, content_score, page_score, score`` for every row of ``docs``.

    ``docs`` has ``doc_id, text, lang, source``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; of several, the highest counts).  The classifiers
    are fitted on about ``LABELLED_ROWS`` labelled documents and ``POOL_ROWS``
    others, and then score all.  NULL in any column is a value like others; NULL
    and empty texts are scored by what remains.  If the labels do not hold both
    values, every score is the share of good ones (0.5 without labels).  Other
    columns are ignored; an empty table gives no rows.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("label"))
    ids = docs.select("doc_id").join(known, "doc_id", "left")
    n, n_known = ids.agg(F.count("*"), F.count("label")).first()
    chosen = docs.join(known, "doc_id", "left").where(
        F.when(F.col("label").isNull(), _sampled(POOL_ROWS, n - n_known))
        .otherwise(_sampled(LABELLED_ROWS, n_known)))
    rows = stored(with_views(chosen).join(known, "doc_id", "left"), "quality")
    share, values = rows.agg(F.avg("label"), F.count_distinct("label")).first()
    if values < 2:
        constant = F.lit(0.5 if share is None else float(share))
        return docs.select("doc_id", *[constant.alias(n) for n in ("content_score", "page_score", "score")])
    models = co_train(rows, rounds)
    both = models.pop("both")
    judged = _with_odds(_with_both(with_views(docs), models), {"both": both})
    return judged.select("doc_id", *[_probability(f"{v}_odds").alias(f"{v}_score") for v in VIEWS],
                         _probability("both_odds").alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    scores = score_quality(corpus_table(spark, data_dir, "documents"),
                           corpus_table(spark, data_dir, "labels").where(~is_held_out()))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "content_score", "page_score")
