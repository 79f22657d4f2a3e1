"""Stages of the corpus pipeline on rows whose ids are null or occur twice."""

from __future__ import annotations

import pytest

import corpus_pipeline
from marketmart.llm.sharding import shard_rows
from tests.llm.test_text_operators import words

DOCUMENTS = "doc_id long, text string"


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(words(i, 60)) for i in range(4))
    rows = [(5, a), (5, a), (3, a + " more"), (None, b), (None, b), (3, c), (None, d), (9, d), (7, None), (7, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(3, a + " more"), (None, b), (3, c), (9, d), (7, None), (7, None)], key=str)


def test_benchmark_passages_are_dropped_whatever_the_ids(spark, tmp_path):
    item, clean = words(1, 40), " ".join(words(2, 200))
    leaked = " ".join(words(3, 90) + item + words(4, 90))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, leaked), (1, leaked), (1, clean), (None, clean), (2, None)]
    kept = corpus_pipeline.drop_benchmark_passages(spark, spark.createDataFrame(rows, DOCUMENTS), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, clean), (None, clean), (2, None)], key=str)


def made_up_folder(spark, path, documents):
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words(1, 40)))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    documents.write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.mark.parametrize("column", ["first", "last", "score", "row_number", "content", "spans", "base_spans", "cell", "slot_"])
def test_extra_columns_keep_their_values(spark, tmp_path, column):
    # Odd ids are labelled good; the others shout.
    rows = [(i, " ".join(w if i % 2 else w.upper() + "!!" for w in words(100 + i, 60)), f"own {i}") for i in range(40)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, `{column}` string")
    folder, kept = made_up_folder(spark, tmp_path, docs), docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    for result in (kept, shard_rows(docs, "doc_id", 3)):
        values = {r.doc_id: r[column] for r in result.collect()}
        assert len(values) >= 20 and all(value == f"own {i}" for i, value in values.items())


def test_empty_odd_and_very_long_texts_pass_through_all_stages(spark, tmp_path):
    rows = [(None, None), (1, ""), (3, " ".join(words(5, 200_000))), (3, "short"), (5, "mail jane.roe@example.com")]  # made up
    docs = spark.createDataFrame(rows, DOCUMENTS)
    folder = made_up_folder(spark, tmp_path, docs)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(packed) <= len(rows)
    docs = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
