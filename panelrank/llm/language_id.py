"""Tell a text's language by how well each language's own text helps to compress it.

A text shares more strings with texts of its language than with others.  Every
language gets a zstandard dictionary of plain sample text; a text is compressed
with each dictionary, and the smallest result names the language.  Long texts are
compressed in blocks, so the dictionary matters from the first byte to the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.words import text_chunks

SAMPLES = 100  # labelled texts behind one dictionary
SAMPLE_CHARS = 1000  # taken from each of them
BLOCK = 4096
LEVEL = 3
MARGIN = 0.02  # smallest saving over the second-best language, as a share, for a certain answer
UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame, samples: int = SAMPLES, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A raw-content dictionary per ``lang`` from ``text``: at most ``samples`` times ``chars`` characters.

    The texts are those with the smallest hashes, so the choice depends on nothing
    but the texts.  Texts without letters and rows without a language teach nothing.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select(F.col("lang").cast("string").alias("lang"), F.left("text", F.lit(chars)).alias("piece")).distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("piece"), "piece")
    chosen = rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= samples)
    found = chosen.orderBy("lang", "nth").collect()
    pieces: dict[str, list[str]] = {}
    for row in found:
        pieces.setdefault(row["lang"], []).append(row["piece"])
    return {lang: "\n".join(p).encode() for lang, p in pieces.items()}


def _compressed_sizes(dictionaries: dict[str, bytes]):
    langs = sorted(dictionaries)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = []
        for lang in langs:
            shared = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            encoders.append(zstandard.ZstdCompressor(
                dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False))
        for batch, texts in text_chunks(batches):
            sizes = []
            for text in texts:
                blocks = [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]
                sizes.append([sum(len(e.compress(b)) for b in blocks) for e in encoders] if blocks else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(sizes, pa.list_(pa.int64()))],
                names=[*(c for c in batch.schema.names if c != "text"), "sizes"],
            )

    return rows


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """``(doc_id, lang_pred, score, certain)`` for every row of ``docs``, from its whole text alone.

    ``score`` is the share that the best dictionary saves over the second-best, from 0 to
    1; with a single language it is 1.  Answers below ``margin`` are rejected: they name
    the nearest language with ``certain`` false.  A text that is null or has no letter,
    and every text when there is no dictionary, gets ``und`` with score 0.  Ties go to
    the language first in order.
    """
    langs = sorted(dictionaries)
    texts = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("string")).alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, sizes array<long>"
    sizes = texts.mapInArrow(_compressed_sizes(dictionaries), schema)
    ordered = F.array_sort("sizes")
    best, second = F.get(ordered, F.lit(0)), F.get(ordered, F.lit(1))
    known = F.coalesce(F.size("sizes") > 0, F.lit(False))
    names = F.array(*[F.lit(name) for name in langs]).cast("array<string>")
    score = F.when(known, F.coalesce(1 - best / second, F.lit(1.0))).otherwise(0.0)
    return sizes.select(
        "doc_id",
        F.when(known, F.get(names, F.array_position("sizes", best).cast("int") - 1)).otherwise(UNKNOWN).alias("lang_pred"),
        score.alias("score"),
        (known & (score >= margin)).alias("certain"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them, chosen by checksum, is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(docs, learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")
