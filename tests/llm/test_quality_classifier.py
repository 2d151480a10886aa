"""Co-training: accuracy on held-out documents, and what guesses add to few labels."""

import random

from lectern.llm import quality_classifier as qc
from lectern.llm.tables import corpus_table, is_held_out


def accuracy(found):
    """Mean share of good and of bad documents that are told right."""
    rows = found.collect()
    right = [[r.predicted == r.quality for r in rows if r.quality == q] for q in (0, 1)]
    return sum(sum(r) / len(r) for r in right) / 2


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = qc.quality_scores(spark, folder).where("held_out")
    assert accuracy(found.join(corpus_table(spark, folder, "labels"), "doc_id")) > 0.95


def test_few_labels_suffice(spark, small_dir):
    labels = corpus_table(spark, small_dir, "labels")
    few = labels.where("doc_id % 6 = 0 and quality is not null")
    assert few.count() < 90
    found = qc.score_quality(corpus_table(spark, small_dir, "documents"), few)
    judged = found.join(labels.join(few, "doc_id", "left_anti"), "doc_id").selectExpr(
        "quality", "int(score >= 0.5) as predicted")
    assert accuracy(judged) > 0.85


def test_wording_and_many_sources_tell_documents_apart(spark):
    # Made-up texts of equal shape: only their words, or only their sources, tell good from bad.
    rng = random.Random(3)
    words = [[f"{a}{b}{end}" for a in "bdfgklmn" for b in "aeiou"] for end in ("rt", "sk")]
    rows = [(i, " ".join(rng.sample(words[i % 2], 20)), "en", "a") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    schema = "doc_id bigint, text string, lang string, source string"
    found = qc.score_quality(spark.createDataFrame(rows, schema), labels).where("doc_id >= 200").collect()
    assert all((r.content_score > 0.5) == (r.score > 0.5) == r.doc_id % 2 for r in found)
    rows = [(i, " ".join(rng.sample(words[0], 20)), "en", f"site {i % 40}") for i in range(400)]
    found = qc.score_quality(spark.createDataFrame(rows, schema), labels).where("doc_id >= 200").collect()
    assert all((r.page_score > 0.5) == r.doc_id % 2 for r in found)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 3), (2, "", "en", "a", 3), (None, "some words", "en", "a", None),
            (3, "one two", "en", "a", 3), (3, "one two", "en", "a", 3), (4, "x " * 90_000, "de", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score int")
    labels = lambda *pairs: spark.createDataFrame(pairs, "doc_id bigint, quality int")
    scores = lambda known: [r.score for r in qc.score_quality(docs, known).collect()]
    assert scores(labels((9, None))) == [0.5] * 6
    assert scores(labels((3, 1), (None, 0), (9, 0))) == [1.0] * 6
    both = scores(labels((3, 1), (4, 0), (4, None), (1, 1)))
    assert len(both) == 6 and all(0 <= s <= 1 for s in both)
    assert qc.score_quality(docs.limit(0), labels((3, 1), (4, 0))).count() == 0


def test_held_out_share(spark):
    held = spark.range(5_000).withColumnRenamed("id", "doc_id").where(is_held_out()).count()
    assert 900 < held < 1_100
