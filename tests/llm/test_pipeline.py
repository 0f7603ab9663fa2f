"""The corpus pipeline over small made-up tables, with columns named like the operators' own."""

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.test_operators import prose


def test_stages_keep_clean_documents_and_foreign_columns(spark, tmp_path):
    rng = random.Random(21)
    boilerplate = "\n".join(prose(rng, 15) for _ in range(4))
    texts = [prose(rng, 120) for _ in range(60)] + [f"{prose(rng, 80)}\n{boilerplate}" for _ in range(6)]
    texts += [f"{prose(rng, 60)} horrid wretched vermin {prose(rng, 20)}" for _ in range(40)]  # stand-ins for toxic texts
    texts += [texts[0], " ".join(["changed", *texts[1].split()[1:]]), None, ""]
    rows = [(i, t, "en", "ab"[i % 2] if i % 7 else None, len(t or ""), -i, f"c{i}", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int, copies string, removed_chunks int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(66 <= i < 106)) for i in range(len(texts)) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
        assert kept.where((F.col("size") != -F.col("doc_id")) | (F.col("copies") != F.concat(F.lit("c"), "doc_id")) | (F.col("removed_chunks") != F.col("doc_id"))).count() == 0
        ids = Counter(r.doc_id for r in kept.select("doc_id").collect())
        if name == "toxicity":
            assert set(range(60)) <= set(ids) and sum(66 <= i < 106 for i in ids) <= 4
        if name == "line dedup":
            assert len(ids) == before.count() and kept.where(F.col("text").contains(boilerplate)).count() == 1
        if name == "near copies":
            assert sum(i in ids for i in (1, 107)) == 1 and set(range(2, 60)) <= set(ids)
        if name == "source mix":
            assert max(ids.values()) <= 3
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.agg(F.sum("n_words")).first()[0] == sum(len((r.text or "").split()) for r in kept.collect())


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_line_dedup_stage_takes_a_long_text_that_repeats_itself(spark):
    # With one copy of the text for each distance between its repeats, a row would be over 2 GB.
    rng = random.Random(22)
    lines = [f"{i} a b c d e f g h i " + "x" * 600 for i in range(1400)]
    text = "\n".join(lines + rng.sample(lines, len(lines)))
    docs = spark.createDataFrame([(0, text, "en", len(text))], "doc_id long, text string, lang string, n_chars long")
    (row,) = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert row.text == "\n".join(lines) and row.n_chars == len(row.text) and row.lang == "en"
