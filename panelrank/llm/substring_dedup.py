"""Remove long word sequences that already occurred earlier in the corpus.

The corpus is recompressed: in every round, runs of one symbol and pairs of a
left-hand and a right-hand symbol get one new name, which depends on nothing
but the names joined.  Equal passages therefore have equal symbols inside,
whatever surrounds them.  Each symbol carries the range of words that decided
it, and the name of that range is compared across the corpus.  A range that
occurs once proves that every window holding it occurs once; only windows
without such a proof are compared, by a 96-bit name of all their words.  A
third of the symbols, chosen by name, gives nearly every unique window a proof.

Three steps, each written as a table: symbols that occur again give the
candidate ranges of each document; the windows in those ranges are matched;
the texts that lose words are rewritten.  Copies are recognised as a whole by
the name of all their words.  Before a shuffle each task settles the symbols,
windows and copies that it holds several times, so a passage found in a third
of all documents reaches a partition at most once per batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.intermediate import saved
from panelrank.llm.words import mix, sequence_names, text_chunks, word_names

WINDOW = 20
ROUNDS = 2
ONE_IN = 3  # share of the symbols that is looked up in the corpus
BASE = 0xD1342543DE82EF95
OUTSIDE = 1 << 40  # stands for context beyond a document's ends
LOW = (1 << 32) - 1

SYMBOLS = "name long, doc_id long, place int, first int, last int, copies int, digest string"
WINDOWS = "name long, check int, doc_id long, first int, last int, known boolean"
REWRITTEN = "doc_id long, n_removed long, kept_text string"


def recompress(words: np.ndarray, starts: np.ndarray, rounds: int = ROUNDS):
    """Name runs and pairs ``rounds`` times; ``starts`` holds where documents begin.

    Returns each symbol's name and the word range ``[low, high)`` that decided
    it; a range reaches outside the document when the document's end took part.
    """
    n = len(words)
    edge = np.zeros(n + 1, dtype=bool)
    edge[starts] = edge[n] = True
    names, begin = words, np.arange(n)
    low, high = begin, begin + 1
    for r in range(rounds):
        right = mix(names, r) >> np.uint64(63) == 1
        joined = (names[1:] == names[:-1]) | (~right[:-1] & right[1:])
        joined &= ~edge[begin[1:]]
        head = np.flatnonzero(np.concatenate(([True], ~joined)))
        after = np.append(head[1:], len(names))
        place = np.arange(len(names)) - np.repeat(head, after - head)
        merged = np.add.reduceat(mix(names, place + 1000 * (r + 1)), head)
        names = np.where(after - head > 1, merged, names[head])
        at_start, at_end = edge[begin[head]], np.append(edge[begin[head[1:]]], True)
        low = np.where(at_start, -OUTSIDE, low[np.maximum(head - 1, 0)])
        high = np.where(at_end, OUTSIDE + n, high[np.minimum(after, len(high) - 1)])
        begin = begin[head]
    return names, low, high


def _private_names(doc_ids: np.ndarray, places: np.ndarray | int) -> np.ndarray:
    """Names that no other row has, for rows that need no partner."""
    return mix(mix(doc_ids.astype(np.uint64), np.asarray(places).astype(np.uint64)), 0x5EED)


def _later(keys: list[np.ndarray]) -> np.ndarray:
    """Flags rows that come after another row with equal leading keys; the last two keys order them."""
    order = np.lexsort(keys[::-1])
    same = np.ones(len(order), dtype=bool)
    same[:1] = False
    for key in keys[:-2]:
        same[1:] &= key[order][1:] == key[order][:-1]
    later = np.zeros(len(order), dtype=bool)
    later[order[same]] = True
    return later


def _batch(schema: str, rows: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A record batch in the order of ``schema``; columns not given are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    arrays = [
        pa.nulls(rows, kinds[kind]) if name not in columns else pa.array(columns[name]).cast(kinds[kind])
        for name, kind in fields
    ]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def _symbol_rows(window: int):
    """Rows for whole documents (a digest, and the word count in ``first``), symbols and stretches without any."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            split = [t.split() for t in texts]
            sizes = np.array([len(w) for w in split], dtype=np.int64)
            digests = np.array([sha256(b" ".join(w)).hexdigest() for w in split])
            whole = np.array([int(d[:16], 16) for d in digests], dtype=np.uint64)
            copy = _later([whole, ids, np.arange(len(ids))])
            yield _batch(
                SYMBOLS, len(ids), doc_id=ids, first=sizes, digest=digests,
                name=np.where(copy, _private_names(ids, OUTSIDE), whole).view(np.int64), copies=np.where(copy, 2, 1),
            )
            used = np.flatnonzero(~copy & (sizes >= window))
            if len(used):
                words = word_names([w for i in used for w in split[i]])
                yield from _places(words, ids[used], sizes[used], window)

    return rows


def _range_names(words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The name of the words in each range ``[low, high)``, from running sums of a rolling hash."""
    powers = np.cumprod(np.full(len(words), BASE, dtype=np.uint64))
    inverses = np.cumprod(np.full(len(words), pow(BASE, -1, 1 << 64), dtype=np.uint64))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * powers)))
    return mix((sums[high] - sums[low]) * inverses[low], (high - low).astype(np.uint64))


def _places(words: np.ndarray, ids: np.ndarray, sizes: np.ndarray, window: int) -> Iterator[pa.RecordBatch]:
    """Each usable symbol with the window starts allowed when its neighbours are unique but it is not."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    names, low, high = recompress(words, starts)
    usable = (high - low <= window) & (mix(names, 3) % np.uint64(ONE_IN) == 0)
    low, high = low[usable], high[usable]
    names = _range_names(words, low, high)
    doc = np.searchsorted(ends, low, side="right")
    opens, closes = np.ones(len(doc), dtype=bool), np.ones(len(doc), dtype=bool)
    opens[1:] = closes[:-1] = doc[1:] != doc[:-1]
    after_previous = np.where(opens, starts[doc], np.roll(low, 1) + 1)
    before_next = np.where(closes, ends[doc] - window, np.roll(high, -1) - window - 1)
    place = np.arange(len(doc)) - np.searchsorted(doc, doc)

    # Windows that hold no usable symbol at all are candidates whatever the corpus holds.
    bare = np.setdiff1d(np.arange(len(sizes)), doc)
    gap_doc = np.concatenate((doc, doc[opens], bare))
    gap_first = np.concatenate((low + 1, starts[doc[opens]], starts[bare]))
    gap_last = np.concatenate((before_next, high[opens] - window - 1, ends[bare] - window))
    gap = gap_last >= gap_first
    gap_doc, gap_first, gap_last = gap_doc[gap], gap_first[gap], gap_last[gap]
    yield _batch(
        SYMBOLS, len(gap_doc), doc_id=ids[gap_doc], place=np.full(len(gap_doc), -1), copies=np.full(len(gap_doc), 2),
        name=_private_names(ids[gap_doc], gap_first - starts[gap_doc]).view(np.int64),
        first=gap_first - starts[gap_doc], last=gap_last - starts[gap_doc],
    )

    # A symbol met twice here is settled: one row tells the other tasks, and its places need no partner.
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    settled = np.zeros(len(names), dtype=bool)
    settled[order[1:][same]] = settled[order[:-1][same]] = True
    private = _private_names(ids[doc], place + OUTSIDE + 1)
    yield _batch(
        SYMBOLS, len(names), doc_id=ids[doc], place=place, copies=np.where(settled, 2, 1),
        name=np.where(settled, private, names).view(np.int64),
        first=after_previous - starts[doc], last=before_next - starts[doc],
    )
    told = np.unique(names[settled])
    yield _batch(SYMBOLS, len(told), name=told.view(np.int64), copies=np.full(len(told), 2))


def _flat(column: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """The row number and the named integer fields of every struct in a list column."""
    rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    values = column.flatten()
    return rows, *(values.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in fields)


def _covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Flags the positions inside any of the ranges ``[first, end)``."""
    marks = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(marks)[:size] > 0


def _candidate_starts(places: pa.ListArray, starts: np.ndarray, size: int) -> np.ndarray:
    """The window starts that no unique symbol rules out, over all documents of a batch."""
    doc, place, first, last = _flat(places, "place", "first", "last")
    order = np.lexsort((place, doc))
    doc, place, first, last = doc[order], place[order], first[order], last[order]
    # Neighbouring symbols that all occur again leave the windows between the unique ones around them.
    head = np.ones(len(doc), dtype=bool)
    head[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1) | (place[:-1] < 0)
    tail = np.append(head[1:], True)
    first, last = first[head] + starts[doc[head]], last[tail] + starts[doc[tail]]
    real = last >= first
    return np.flatnonzero(_covered(first[real], last[real] + 1, size))


def _window_rows(window: int):
    """One row per distinct candidate window of a batch, and the places where the batch repeats one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            split = [t.split() for t in texts]
            ends = np.cumsum([len(w) for w in split])
            starts = np.concatenate(([0], ends[:-1]))
            at = _candidate_starts(batch.column("places"), starts, ends[-1])
            if len(at) == 0:
                continue
            words = word_names([w for words in split for w in words])
            sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(words, 1))))
            names = sequence_names(words, window)[at]
            checks = ((sums[at + window] - sums[at]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            doc = np.searchsorted(ends, at, side="right")
            known = _later([names, checks, ids[doc], at])
            at -= starts[doc]
            new = ~known
            yield _batch(
                WINDOWS, int(new.sum()), name=names[new].view(np.int64), check=checks[new],
                doc_id=ids[doc[new]], first=at[new], last=at[new], known=known[new],
            )
            doc, at = doc[known], at[known]
            head = np.ones(len(at), dtype=bool)
            head[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
            tail = np.append(head[1:], True)[: len(at)]
            first, last, owner = at[head], at[tail], ids[doc[head]]
            yield _batch(
                WINDOWS, len(first), name=_private_names(owner, first).view(np.int64),
                check=np.zeros(len(first)), doc_id=owner, first=first, last=last, known=np.ones(len(first), dtype=bool),
            )

    return rows


def _rewrite(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            # Each word keeps the white space after it, so lines stay lines.
            split = [re.findall(rb"\S+\s*", t) for t in texts]
            ends = np.cumsum([len(w) for w in split])
            starts = np.concatenate(([0], ends[:-1]))
            doc, first, last = _flat(batch.column("spans"), "first", "last")
            drop = _covered(first + starts[doc], last + window + starts[doc], ends[-1])
            kept = [
                b"".join(compress(words, (~drop[end - len(words) : end]).tolist())).rstrip()
                for words, end in zip(split, ends, strict=True)
            ]
            removed = np.diff(np.concatenate(([0], np.cumsum(drop)))[np.append(starts, ends[-1])])
            yield _batch(REWRITTEN, len(texts), doc_id=batch.column("doc_id"), n_removed=removed, kept_text=kept)

    return rows


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, how many words fall in a ``window``-word sequence that starts earlier, and the text without them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Earlier
    means a smaller ``doc_id``, or an earlier start in the same document.  Null
    and empty texts have no words; documents shorter than a window lose none.
    Rows without a ``doc_id`` are left out; rows that repeat one count once.
    Texts that lose no words stay as they are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where(F.col("doc_id").isNotNull())
    same = Window.partitionBy("name", "digest")
    shared = saved(
        docs.mapInArrow(_symbol_rows(window), SYMBOLS)
        .withColumns({"copies": F.sum("copies").over(same), "original": F.min("doc_id").over(same), "settled": F.col("copies") > 1})
        .where("digest IS NOT NULL OR (copies > 1 AND doc_id IS NOT NULL)"),
        "repeated-symbols",
    )
    whole = (
        shared.where("digest IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(F.struct(F.expr("settled OR original < doc_id").alias("copied"), "digest", F.col("first").alias("n_words"))).alias("w"))
        .select("doc_id", "w.*")
    )
    places = (
        shared.where("digest IS NULL")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "first", "last")).alias("places"))
        .join(whole.where("NOT copied").select("doc_id"), "doc_id", "left_semi")
    )
    matches = saved(
        docs.join(places, "doc_id")
        .mapInArrow(_window_rows(window), WINDOWS)
        .withColumn("known", F.expr("known OR min(doc_id) OVER (PARTITION BY name, check) < doc_id"))
        .where("known")
        .select("doc_id", "first", "last"),
        "repeated-windows",
    )
    spans = matches.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    rewritten = saved(docs.join(spans, "doc_id").mapInArrow(_rewrite(window), REWRITTEN), "rewritten-texts")
    rewritten = rewritten.groupBy("doc_id").agg(F.min(F.struct("n_removed", "kept_text")).alias("r"))
    gone = F.col("copied") & (F.col("n_words") >= window)
    texts = docs.groupBy("doc_id").agg(F.min("text").alias("text"))
    return whole.join(rewritten, "doc_id", "left").join(texts, "doc_id").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("r.n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(gone, F.lit("")).otherwise(F.coalesce("r.kept_text", "text")).alias("kept_text"),
    )


def with_digest(kept: DataFrame) -> DataFrame:
    """Replace ``kept_text`` by the SHA-256 digest of its words, joined by single spaces."""
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.withColumn("kept_sha256", F.sha2(words, 256)).drop("kept_text")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word sequences from the whole ``documents`` table, and name what is left by its digest."""
    return with_digest(remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")))
