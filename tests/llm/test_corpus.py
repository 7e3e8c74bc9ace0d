"""The stages of the corpus pipeline on whole tables."""

import corpus_pipeline


def test_each_stage_keeps_columns_and_shrinks_the_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        assert 0 < docs.count() <= n, name
        n = docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert docs.columns == [*columns, "shard"]
    assert corpus_pipeline.run(spark, folder).count() == n
