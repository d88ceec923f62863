from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").cache()
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_root).cache()
        assert kept.columns == docs.columns
        counts.append(kept.count())
        docs = kept
    assert counts[1] >= 0.97 * counts[0] and counts[3] >= 0.7 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_root)
    assert packed.count() == counts[-1]


def test_odd_rows_pass_through_all_stages(spark, table, data_root):
    rows = [(i, f"some words that make up text number {i} of the table", "web") for i in range(30)]
    rows += [(50, None), (51, ""), (52, "123 456"), (None, "words without an id"), (3, "a second text of the same id"), (3, "a second text of the same id")]
    for docs in (table(rows), table([])):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, data_root)
        docs.collect()


def test_extra_columns_keep_their_values(spark, table, data_root):
    names = ["_version", "version", "turn", "_times_in_mix", "_text_version", "n_lines", "N_dropped", "passes", "below", "a", "b", "node", "r", "d"]
    rows = [(i, f"a shared line of text\nsome words that make up text number {i} of the table", "web") for i in range(40)]
    docs = table(rows + [(50, rows[0][1]), (3, "a second text of the same id")])
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.concat_ws("-", F.lit(i), "doc_id"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_root)
        assert docs.columns[-len(names) :] == names
    kept = docs.collect()
    assert kept and all(r[name] == f"{i}-{r['doc_id']}" for r in kept for i, name in enumerate(names))
