import os

import pytest

from panelrank.llm.token_counts import apply_changes, count_tokens, load_encoding, totals
from panelrank.session import work_path

SCHEMA = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean"


def test_batches_add_revise_and_delete_once(spark):
    root = work_path(spark, "test-counts")
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert totals(spark, root).count() == 0
    first = frame([(1, "a", "en", "t", 10, False), (2, "a", "en", "t", 5, None), (2, "a", "en", "t", 5, False),
                   (3, None, "de", "t", None, False), (1, "a", "en", "u", 9, False), (None, "b", None, "t", 4, False)])
    assert apply_changes(spark, root, 1, first)
    assert not apply_changes(spark, root, 1, first)
    assert apply_changes(spark, root, 2, frame([(1, "b", "en", "t", 12, False), (2, "a", "en", "t", None, True), (8, "a", "en", "t", 1, True)]))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in totals(spark, root).collect()}
    assert got == {("b", "en", "t"): (1, 12), (None, "de", "t"): (1, 0), ("a", "en", "u"): (1, 9), ("b", None, "t"): (1, 4)}
    # A batch whose commit record is missing was never applied.
    spark.createDataFrame([("a", "en", "t", 7, 7, 3, "stopped")], "source string, lang string, tokenizer string, documents long, tokens long, batch long, attempt string").write.mode("append").parquet(f"{root}/changes")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in totals(spark, root).collect()} == got
    assert apply_changes(spark, root, 5, frame([]))
    with pytest.raises(ValueError, match="batch 4 comes after batch 5"):
        apply_changes(spark, root, 4, frame([(1, "b", "en", "t", 99, False)]))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in totals(spark, root).collect()} == got


def test_counts_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["", None, "one two  three", "é" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoding = load_encoding(path)
    assert {r.doc_id: r.tokens for r in count_tokens(docs, path).collect()} == {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(texts)}
