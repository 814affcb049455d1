import os

import corpus_pipeline
from corpus import SCHEMA, odd_tables

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_filter_and_pack(spark):
    docs = spark.read.parquet(f"{DATA}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, DATA)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.run(spark, DATA)
    assert packed.select("doc_id").distinct().count() == before


def test_stages_take_odd_tables(spark):
    for docs in odd_tables(spark).values():
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, DATA).count() <= docs.count()
    assert spark.createDataFrame([], SCHEMA).columns == ["doc_id", "text", "lang", "source", "n_chars"]
