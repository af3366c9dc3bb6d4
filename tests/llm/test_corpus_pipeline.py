"""The cleaning pipeline end to end on a small corpus."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    kept = result.count()
    assert 0.4 * docs.count() < kept < docs.count()
    assert result.where("n_tokens > 0").count() == kept
    for _, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs, folder).columns == docs.columns
