"""The corpus pipeline: each stage's decisions hold in what the next one gets."""

from __future__ import annotations

import corpus_pipeline
from touchline.llm.decontamination import contamination
from touchline.llm.near_duplicates import near_duplicates
from touchline.sources.tables import read_table


def test_stages_take_effect(spark, odd_root, tmp_path):
    docs, kept = read_table(spark, odd_root, "documents"), {}
    columns = docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_root).write.parquet(f"{tmp_path}/{i}")
        docs = kept[name] = spark.read.parquet(f"{tmp_path}/{i}")
        assert i == 4 or docs.columns == columns
    counts = [d.count() for d in kept.values()]
    assert 1000 > counts[0] > counts[1] > counts[2] > 0
    assert near_duplicates(kept["near duplicates"]).where("not kept").count() == 0
    assert contamination(kept["benchmark decontamination"], read_table(spark, odd_root, "benchmark")).where("contaminated").count() == 0
    assert counts[4] == counts[3]


def test_empty_documents(spark, odd_root):
    docs = read_table(spark, odd_root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_root).count() == 0
