import os

import corpus_pipeline


def test_stages_keep_whole_documents_until_packing(spark, data_root):
    """The table with nulls, repeated rows and repeated ids goes through every stage."""
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(3).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars"))
    size = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        now = kept.count()
        assert 0.5 * size < now <= size, name
        docs, size = kept, now
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
