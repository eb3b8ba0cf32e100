import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelrank.llm.intermediate import settings
from panelrank.llm.token_ids import WordEncoder
from panelrank.llm.token_store import WaveletMatrix, read_token_shards, tokenizer_path, write_token_shards
from panelrank.session import work_path

TEXTS = ["", " ", "a", "a  b", "a   b", "one two\n three \n four", "x\n \ny", " lead", "trail ", "tab\t \tq", "don't  stop", "é ü   z",
         "the the the", "12 345 +1 (2)", "\n\n a", "a \n", "def f():\n    return  1\n\n    \n\tx", "\ue000  \ue001   b \ue000"]


def test_words_encode_like_whole_texts():
    whole = Tokenizer.from_file(tokenizer_path())
    ids, sizes = WordEncoder(tokenizer_path()).encode(TEXTS)
    cuts = np.split(ids, np.cumsum(sizes)[:-1])
    assert [c.tolist() for c in cuts] == [whole.encode(t, add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("size,top", [(1, 1), (7, 3), (512, 2), (5000, 700), (3000, 70000)])
def test_matrix_answers_like_the_plain_sequence(size, top):
    tokens = np.random.default_rng(size).integers(0, top, size).astype(np.uint32)
    built = WaveletMatrix.build(np.array([4]), np.array([size]), tokens)
    matrix = WaveletMatrix.from_bytes(built.to_bytes() + b"\n")
    assert (matrix.tokens() == tokens).all()
    for position in range(0, size, max(1, size // 50)):
        token = int(tokens[position])
        before = int((tokens[:position] == token).sum())
        assert matrix.access(position) == token
        assert matrix.count(token, position) == before
        assert matrix.find(token, before) == position
    assert matrix.count(top + 5) == 0 and matrix.find(top + 5, 0) == -1


def test_files_hold_every_document_in_order(spark):
    rows = [(i * 3, TEXTS[i % len(TEXTS)] * (i % 4)) for i in range(90)] + [(1, None), (None, "lost")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, value string, place int").repartition(5)
    path = work_path(spark, "test-shards")
    write_token_shards(docs, path, tokenizer_path(), shard_tokens=60)
    whole, start, expected = Tokenizer.from_file(tokenizer_path()), 0, []
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        expected.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_shards(spark, path).collect()) == expected


def test_many_shards_in_a_partition_keep_their_order(spark):
    docs = spark.range(2300).selectExpr("id AS doc_id", "'a' AS text")
    path = work_path(spark, "small-shards")
    with settings(spark, {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.enabled": "false"}):
        write_token_shards(docs, path, tokenizer_path(), shard_tokens=1, batch_rows=1)
    found = read_token_shards(spark, path).collect()
    assert len(found) == 2300 and all(r.start == 2 * r.doc_id for r in found)


def test_no_documents_give_no_shards(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    empty = work_path(spark, "no-shards")
    write_token_shards(docs, empty, tokenizer_path())
    assert read_token_shards(spark, empty).count() == 0


def test_plain_words_skip_the_search_for_cuts(monkeypatch):
    """Words of letters and marks go to the model at once, with the ids of the whole text."""
    starts, marks = ("word", "Größe", "ñandú", "ÿ", "don't", "a1", "l×w", "Œuvre"), ("", ".", "?!", "###", "\n", ".\n", "-", "<|endoftext|>")
    text = " ".join(a + m + b for a in starts for m in marks for b in ("", "Next", "été,"))
    whole = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    encoder = WordEncoder(tokenizer_path())
    searched = []

    class Spy:
        def encode_batch_fast(self, words, add_special_tokens):
            searched.extend(words)
            return tokenizer.encode_batch_fast(words, add_special_tokens=add_special_tokens)

    tokenizer = encoder.tokenizer
    monkeypatch.setattr(encoder, "tokenizer", Spy())
    assert encoder.encode([text])[0].tolist() == whole
    assert " don't" in searched and " Größe###" not in searched and " word.\nNext" not in searched


def test_shards_are_decoded_once(spark, capsys):
    path = work_path(spark, "read-once")
    write_token_shards(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), path, tokenizer_path())
    found = read_token_shards(spark, path)
    found.explain()
    assert "MapInArrow" not in capsys.readouterr().out and found.count() == 1
