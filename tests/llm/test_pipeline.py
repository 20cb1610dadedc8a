import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, folder)
        assert rows.columns == docs.columns
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == rows.select("doc_id").distinct().count() > 100
