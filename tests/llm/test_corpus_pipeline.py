"""The stages in sequence: each decision takes effect, clean documents stay."""

from itertools import pairwise

import corpus_pipeline
from lectern.llm import decontamination, near_duplicates, secret_scan, toxicity
from lectern.llm.tables import corpus_table, stored


def test_stages_take_effect(spark, small_dir):
    docs, kept = corpus_table(spark, small_dir, "documents"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        kept.append(docs)
        docs = stored(stage(spark, docs, small_dir), "test")
        assert docs.columns == (columns if name != "source mix" else [*columns, "copy"])
    raw, clean, single, untainted, redacted = kept
    counts = [k.count() for k in kept]
    assert all(before >= after > 0 for before, after in pairwise(counts))
    patterns = toxicity.learned_patterns(spark, small_dir)
    assert toxicity.score_toxicity(raw, patterns).where("score < 0.5").count() == counts[1]
    groups = near_duplicates.near_duplicate_groups(clean).select("component_id").distinct()
    assert groups.count() == counts[2]
    items = corpus_table(spark, small_dir, "benchmark")
    assert decontamination.benchmark_overlap(single, items).where("n_hit = 0").count() == counts[3]
    assert counts[4] == counts[3]
    assert secret_scan.scan_secrets(redacted).where("size(spans) > 0").count() == 0
    assert docs.select("doc_id").distinct().join(redacted, "doc_id").count() <= counts[4]


def test_empty_documents(spark, small_dir):
    docs = corpus_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "test")
    assert docs.count() == 0
