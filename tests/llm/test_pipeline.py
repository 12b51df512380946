import os

import corpus_pipeline
from shelfwise.llm.common import saved


def test_stages_keep_the_columns_and_drop_what_they_should(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, odd_dir), "stage")
        left = docs.count()
        assert 0 < left <= rows and (left < rows or name == "shards")
        assert docs.columns == columns or name == "shards"
        rows = left
    assert docs.select("doc_id").distinct().count() == rows


def test_empty_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
    assert docs.count() == 0
