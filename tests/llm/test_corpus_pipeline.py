import corpus_pipeline
from panelrank.llm.intermediate import saved


def test_stages_keep_clean_documents_and_the_mixture(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = saved(stage(spark, docs, small_dir), "test-stage")
        after = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(after) == len(set(after)) and set(after) <= before, name
        assert len(after) > 0.7 * len(before), name
        before = set(after)
    order = [r.doc_id for r in docs.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()]
    stored = corpus_pipeline.store_token_ids(spark, docs, small_dir).orderBy("start").collect()
    assert [r.doc_id for r in stored] == order
    assert all(a.start + a.n_tokens == b.start for a, b in zip(stored, stored[1:], strict=False))


def test_copies_with_some_text_added_are_dropped(spark, small_dir):
    words = [f"w{i}" for i in range(200)]
    added = [f"x{i}" for i in range(110)]
    rows = [(1, " ".join(words)), (2, " ".join(words + added[:30])), (3, " ".join(words + added[30:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
