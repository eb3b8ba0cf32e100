"""Find word groups that stand together far more often than their parts, by set-oriented mining.

The texts are a relation of word occurrences, sorted by piece and position.  Each
round joins it with itself where two occurrences are neighbours in a piece, which
makes phrases one word longer, counts the phrases as groups, and keeps only the
occurrences of frequent groups for the next round.  Every relation is written and
read again, so a lost executor costs a reread.

An occurrence relation is stored in slices: one row holds the occurrences of some
documents of one language as arrays.  Words and phrases go by 64-bit names, which
differ between languages.  Positions are numbered through, with a gap
after each piece, so two occurrences with neighbouring positions are in one piece.
A piece never leaves its slice, so the join needs no shuffle; only counts are
shuffled, after each slice has added up its own.

Frequent groups are kept through a table of bits of fixed size, sent to every task.
It may let a rare phrase through, whose extensions then fail the next count, and
never loses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.intermediate import saved, settings
from panelrank.llm.words import mix, text_chunks, word_names

MIN_COUNT = 30
LONGEST = 4
COVERED_PERCENT = 80
TOP = 2000
FILTER_WORDS = 1 << 19  # 64-bit words, and so rows brought to the driver, of the table of frequent groups

BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"."
TABLE = bytes.maketrans(BREAKS + bytes(range(65, 91)) + b"\t", BREAK * len(BREAKS) + bytes(range(97, 123)) + b" ")
COUNTS = "head long, last long, found long"
OCCURRENCES = "places binary, names binary, lasts binary"
# Rows held at once: the words of a text take far more room than the text, and a slice takes megabytes.
FEW_TEXTS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
FEW_SLICES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2", "spark.sql.parquet.columnarReaderBatchSize": "2"}


def lower_words(text: bytes) -> list[bytes]:
    """The text's words in lower case, with a lone full stop wherever a piece ends."""
    return text.translate(TABLE).replace(BREAK, b" . ").split(b" ")


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray]]:
    """Words of some documents of one language at a time, in order, pieces set apart, and the distinct words' names."""
    for batch, texts in text_chunks(batches):
        langs = batch.column("lang").to_pylist()
        for lang in dict.fromkeys(langs):
            joined = BREAK.join(t for t, other in zip(texts, langs, strict=True) if other == lang)
            words = pa.array(lower_words(joined), pa.binary())
            words = words.filter(pa.compute.not_equal(words, b"")).dictionary_encode()
            yield lang, words, mix(word_names(words.dictionary.to_pylist()), word_names([(lang or "").encode()]))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, names in _by_language(batches):
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        table = pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(counts), pa.string()), words.dictionary.cast(pa.string()),
             pa.array(names.view(np.int64)), pa.array(counts)],
            names=["lang", "word", "name", "found"],
        )
        yield table.filter(pa.compute.not_equal(words.dictionary, BREAK))


def _slice(places: np.ndarray, names: np.ndarray, lasts: np.ndarray | None) -> pa.RecordBatch:
    columns = [places.astype(np.int32).tobytes(), names.tobytes(), b"" if lasts is None else lasts.tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], names=["places", "names", "lasts"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each slice's places, phrase names and last words' names; single words are their own last words."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            places, names, lasts = (np.frombuffer(c.as_buffer(), t) for c, t in zip(row, (np.int32, np.uint64, np.uint64)))
            yield places, names, lasts if len(lasts) else names


def _keep(names: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which names have their bit set."""
    return (bits[(names >> np.uint64(6)) % np.uint64(len(bits))] >> (names & np.uint64(63)) & np.uint64(1)).astype(bool)


def _word_occurrences(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, names in _by_language(batches):
            frequent = _keep(mix(names, 1), shared.value)
            frequent &= pa.compute.not_equal(words.dictionary, BREAK).to_numpy(zero_copy_only=False)
            indices = words.indices.to_numpy()
            places = np.flatnonzero(frequent[indices])
            yield _slice(places, names[indices[places]], None)

    return rows


def _neighbours(places: np.ndarray, names: np.ndarray, lasts: np.ndarray):
    """Join the relation with itself: each occurrence with the one that starts a word later."""
    at = np.flatnonzero(places[1:] == places[:-1] + 1)
    return places[at], names[at], lasts[at + 1]


def _phrase_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for occurrences in _slices(batches):
        _, heads, lasts = _neighbours(*occurrences)
        _, first, counts = np.unique(mix(heads, lasts), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(heads[first].view(np.int64)), pa.array(lasts[first].view(np.int64)), pa.array(counts)],
            names=["head", "last", "found"],
        )


def _longer_occurrences(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in _slices(batches):
            places, heads, lasts = _neighbours(*occurrences)
            names = mix(heads, lasts)
            keep = _keep(mix(names, 1), shared.value)
            yield _slice(places[keep], names[keep], lasts[keep])

    return rows


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        head, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("head", "last"))
        yield batch.append_column("name", pa.array(mix(head, last).view(np.int64)))


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = mix(batch.column("name").to_numpy().view(np.uint64), 1)
        slot = ((names >> np.uint64(6)) % np.uint64(FILTER_WORDS)).astype(np.int64)
        bits = (np.uint64(1) << (names & np.uint64(63))).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(bits)], names=["slot", "bits"])


def _bit_table(groups: DataFrame):
    """The frequent groups' bits, at most ``FILTER_WORDS`` rows, for every task."""
    rows = groups.select("name").mapInArrow(_set_bits, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    found = rows.toPandas()
    table = np.zeros(FILTER_WORDS, dtype=np.uint64)
    table[found["slot"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return groups.sparkSession.sparkContext.broadcast(table)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``longest`` words found at least ``min_count`` times, and each language's word count.

    Returns ``(lang, words array<string>, found)`` and ``(lang, n)``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_word_counts, "lang string, word string, name long, found long")
    counted = counted.groupBy("lang", "word").agg(F.first("name").alias("name"), F.sum("found").alias("found"))
    with settings(docs.sparkSession, FEW_TEXTS):
        words = saved(counted, "word-counts")
    totals = words.groupBy("lang").agg(F.sum("found").alias("n"))
    level = words.where(F.col("found") >= min_count).select("lang", "name", F.array("word").alias("words"), "found")
    tails = level.select(F.col("name").alias("last"), F.col("words").alias("tail"))
    levels = [level]
    occurrences = texts.mapInArrow(_word_occurrences(_bit_table(level)), OCCURRENCES)
    with settings(docs.sparkSession, FEW_TEXTS):
        occurrences = saved(occurrences, "occurrences")
    for length in range(2, longest + 1):
        counts = occurrences.mapInArrow(_phrase_counts, COUNTS).groupBy("head", "last").agg(F.sum("found").alias("found"))
        with settings(docs.sparkSession, FEW_SLICES):
            counts = saved(counts.where(F.col("found") >= min_count), "phrase-counts")
        grown = counts.mapInArrow(_named, COUNTS + ", name long")
        heads = level.select("lang", F.col("name").alias("head"), F.col("words").alias("start"))
        grown = grown.join(heads, "head").join(tails, "last")
        level = saved(grown.select("lang", "name", F.concat("start", "tail").alias("words"), "found"), "phrases")
        levels.append(level)
        if length < longest:
            longer = occurrences.mapInArrow(_longer_occurrences(_bit_table(level)), OCCURRENCES)
            with settings(docs.sparkSession, FEW_SLICES):
                occurrences = saved(longer, "occurrences")
    return reduce(DataFrame.union, levels).select("lang", "words", "found"), totals


def score_phrases(phrases: DataFrame, totals: DataFrame, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """Rank phrases by how much of their parts' occurrences they account for, at their weakest cut.

    A phrase found ``a`` times whose two parts are found ``l`` and ``r`` times scores
    ``floor(2000000 * a / (l + r))``.  Phrases that mostly occur inside one longer
    phrase are left out.
    """
    counts = phrases.select("lang", F.col("words").alias("part"), F.col("found").alias("part_found"))
    candidates = phrases.where("size(words) > 1")
    cuts = candidates.withColumn("cut", F.explode(F.expr("sequence(1, size(words) - 1)")))
    for side, part in (("l", "slice(words, 1, cut)"), ("r", "slice(words, cut + 1, size(words) - cut)")):
        found = counts.withColumnRenamed("part_found", side)
        cuts = cuts.withColumn("part", F.expr(part)).join(found, ["lang", "part"]).drop("part")
    score = F.expr("cast(found AS decimal(20, 0)) * 2000000 div (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "words", "found").agg(weakest)

    # Every shorter phrase inside a longer one, with the largest count of a longer one around it.
    inner = F.expr(
        "explode(flatten(transform(sequence(2, size(words) - 1), n ->"
        " transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n)))))"
    )
    around = candidates.where("size(words) > 2").select("lang", inner.alias("words"), F.col("found").alias("outer"))
    around = around.groupBy("lang", "words").agg(F.max("outer").alias("outer"))
    covered = F.expr(f"100 * cast(outer AS decimal(20, 0)) >= {COVERED_PERCENT} * cast(found AS decimal(20, 0))")
    free = scored.join(around, ["lang", "words"], "left").where(~F.coalesce(covered, F.lit(False)))
    rows = free.select("lang", F.array_join("words", " ").alias("phrase"), F.col("found").alias("a"), "weakest.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    # One row per language.
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of two to four words of each language.

    ``docs`` needs ``lang`` (null counts as ``und``) and ``text`` (null counts as
    empty); other columns are ignored and repeated rows count again.  Words are split
    at spaces and tabs, pieces at punctuation and line ends, and only A-Z are lowered.
    An empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, min_count=min_count)
    return score_phrases(phrases, totals, top=top)


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
