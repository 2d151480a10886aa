"""From raw documents to a training mix, in five stages.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark passages go, secrets are taken out of the texts, and the
sources are mixed to their target weights.

Every stage is a function of the session, the documents that the stage before
it kept, and the folder of tables.  ``run`` writes each stage's result to the
shared checkpoint folder and reads it again, so that a lost executor costs no
finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.decontamination import without_benchmark_passages
from lectern.llm.mixing import mixed_documents, weight_by_rank
from lectern.llm.near_duplicates import keep_one_per_group
from lectern.llm.secret_scan import redact_secrets
from lectern.llm.tables import corpus_table, stored
from lectern.llm.toxicity import learned_patterns, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    return without_toxic(docs, learned_patterns(spark, data_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    return keep_one_per_group(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with the benchmark."""
    return without_benchmark_passages(docs, corpus_table(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their secrets replaced and their lengths brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: 150% of all words, sources weighing 3, 1, 2, one row per copy."""
    return mixed_documents(docs, weight_by_rank(3, 1, 2))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
