"""The corpus pipeline on a small invented corpus with nulls, copies and a benchmark passage."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_operators import corpus, prose


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    passage = prose(rng, 40)
    texts = [prose(rng, 60) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", passage, None, ""]
    docs = corpus(spark, texts).unionByName(corpus(spark, [texts[5]], first=5))
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    quality, near, clean, mix, _ = [stage for _, stage in corpus_pipeline.STAGES]
    for label in (0, 1):
        other = str(tmp_path / f"labels-{label}")
        spark.createDataFrame([(i, label) for i in range(9)], "doc_id long, quality int").write.parquet(f"{other}/labels.parquet")
        assert quality(spark, docs, other).count() == docs.count()
    kept = near(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(45) if i not in (40, 41)]
    kept = clean(spark, kept, folder)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(45) if i not in (40, 41, 42)]
    assert mix(spark, kept, folder).columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 0
