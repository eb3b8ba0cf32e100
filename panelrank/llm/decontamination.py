"""Find training documents that contain benchmark items, with a BM25 index of the items.

The items are indexed, not the corpus, and every passage of every document is a
query.  An item's term scores are divided by its score for its own text, so one
threshold fits all items.  Block-max WAND skips items whose best possible score
stays below it.  Every item above it is then checked word by word: both its
question and its answer must be found in the passage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.words import text_chunks

K1, B = 1.2, 0.75
BLOCK = 16  # postings that share one stored maximum
SCREEN = 4  # neighbouring items that share one bound when passages are screened
CELLS = 4_000_000  # passage and item group bounds held at once
SCORE, OVERLAP = 0.6, 0.6
INDEX_BYTES = 16 << 20  # item text in one index; more items make more indexes

# Upper case to lower case, and ASCII punctuation and controls to spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
FOUND = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"


def terms(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """Cut an item after its last question mark, else before its last sentence, else in the middle."""
    cut = text.rfind("?") + 1
    if not cut:
        ends = [m.end() for m in re.finditer(r"[.!?:]\s+(?=\S)", text.rstrip())]
        cut = ends[-1] if ends else 0
    question, answer = terms(text[:cut].encode()), terms(text[cut:].encode())
    if question and answer:
        return question, answer
    words = question or answer
    return words[: (len(words) + 1) // 2], words[len(words) // 2 :]


class ItemIndex:
    """Postings ``(item, share of the item's own score)`` per term, in item order, with block maxima."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.threshold = threshold
        self.items = [(item_id, *question_and_answer(text)) for item_id, text in items if terms((text or "").encode())]
        counts = [Counter(terms(text.encode())) for _, text in items if terms((text or "").encode())]
        lengths = [sum(c.values()) for c in counts]
        self.longest = max(lengths, default=1)
        mean = sum(lengths) / max(len(lengths), 1)
        seen = Counter(t for c in counts for t in c)
        self.postings = defaultdict(list)
        for item, (count, length) in enumerate(zip(counts, lengths, strict=True)):
            scores = {
                t: log(1 + (len(counts) - seen[t] + 0.5) / (seen[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean))
                for t, n in count.items()
            }
            own = sum(scores.values())
            for t, score in scores.items():
                self.postings[t].append((item, score / own))
        self.blocks = {t: [max(s for _, s in p[i : i + BLOCK]) for i in range(0, len(p), BLOCK)] for t, p in self.postings.items()}
        self.best = {t: max(b) for t, b in self.blocks.items()}
        # Terms that many items have are left out of the screen; no item gets more than `common` from them.
        frequent = {t for t in seen if seen[t] > max(2, len(counts) // 10)}
        common = max((sum(dict(self.postings[t])[i] for t in c if t in frequent) for i, c in enumerate(counts)), default=0)
        if common > threshold / 2:
            frequent, common = set(), 0.0
        self.needed = threshold - common - 1e-6
        screened = [t for t in self.postings if t not in frequent]
        self.number = {t: i for i, t in enumerate(screened)}
        screen = [_maxima(self.postings[t]) for t in screened]
        self.widths = np.array([len(best) for best in screen], dtype=np.int64)
        self.screen_block = np.array([block for best in screen for block in best], dtype=np.int64)
        self.screen_best = np.array([score for best in screen for score in best.values()])

    def search(self, passage: set[bytes]) -> Iterator[tuple[int, float]]:
        """All items whose score reaches the threshold: WAND with block maxima."""
        cursors = [[self.postings[t][0][0], 0, t] for t in passage if t in self.postings]
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for place, (item, _, t) in enumerate(cursors):
                bound += self.best[t]
                if bound >= self.threshold - 1e-9:
                    pivot = item
                    break
            if pivot is None:
                return
            while place + 1 < len(cursors) and cursors[place + 1][0] == pivot:
                place += 1
            block_bound, next_item = 0.0, cursors[place + 1][0] if place + 1 < len(cursors) else len(self.items)
            for cursor in cursors[: place + 1]:
                posting = self.postings[cursor[2]]
                cursor[1] = bisect_left(posting, (pivot,), lo=cursor[1])
                if cursor[1] < len(posting):
                    block = cursor[1] // BLOCK
                    block_bound += self.blocks[cursor[2]][block]
                    next_item = min(next_item, posting[min((block + 1) * BLOCK, len(posting)) - 1][0] + 1)
            target = pivot + 1
            if block_bound >= self.threshold - 1e-9:
                here = [self.postings[t][i] for _, i, t in cursors[: place + 1] if i < len(self.postings[t])]
                score = sum(s for item, s in here if item == pivot)
                if score >= self.threshold - 1e-9:
                    yield pivot, score
            else:
                target = max(target, next_item)
            for cursor in cursors[: place + 1]:
                posting = self.postings[cursor[2]]
                cursor[1] = bisect_left(posting, (target,), lo=cursor[1])
                cursor[0] = posting[cursor[1]][0] if cursor[1] < len(posting) else -1
            cursors = [c for c in cursors if c[0] >= 0]

    def passages(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int]]:
        """``(text, first word)`` of the passages that some block of items could match.

        Passages are twice as long as the longest item and start one such length
        apart, so every item copied into a text lies inside one of them.  The
        highest scores that a few neighbouring items have for a passage's terms
        are added up for all passages at once.
        """
        number, step = self.number, self.longest
        sizes = np.array([len(words) for words in texts])
        counts = np.maximum(-(-sizes // step) - 1, 1)
        term = np.fromiter((number.get(w, -1) for words in texts for w in words), dtype=np.int64, count=sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        known = term >= 0
        term, owner, place = term[known], owner[known], place[known] // step
        first = (np.cumsum(counts) - counts)[owner]
        both = np.concatenate((first + np.minimum(place, counts[owner] - 1), (first + place - 1)[place > 0]))
        pairs = np.unique(both * len(number) + np.concatenate((term, term[place > 0])))
        passage, term = np.divmod(pairs, len(number))
        blocks = -(-len(self.items) // SCREEN)
        offsets = np.cumsum(self.widths) - self.widths
        starts = np.cumsum(counts) - counts
        cuts = np.searchsorted(passage, np.arange(0, counts.sum() + 1, max(1, CELLS // blocks)))
        for low, high in zip(cuts, np.append(cuts[1:], len(passage)), strict=True):
            if low == high:
                continue
            width, base = self.widths[term[low:high]], passage[low]
            ends = np.cumsum(width)
            at = np.arange(ends[-1]) + np.repeat(offsets[term[low:high]] - (ends - width), width)
            cell = np.repeat(passage[low:high] - base, width) * blocks + self.screen_block[at]
            bounds = np.bincount(cell, weights=self.screen_best[at])
            for found in np.unique(np.flatnonzero(bounds >= self.needed) // blocks) + base:
                text = int(np.searchsorted(starts, found, side="right")) - 1
                yield text, int(found - starts[text]) * step

    def matches(self, texts: list[list[bytes]], overlap: float) -> dict[tuple[int, int], tuple]:
        """The best verified place of each item in each text, by text and item id."""
        found: dict[tuple[int, int], tuple] = {}
        for text, start in self.passages(texts) if self.items else ():
            passage = texts[text][start : start + 2 * self.longest]
            for item, score in self.search(set(passage)):
                item_id, question, answer = self.items[item]
                at, shares = _best_stretch(question, answer, passage)
                if min(shares) >= overlap and ((text, item_id) not in found or found[text, item_id][1] < score):
                    found[text, item_id] = (start + at, score, *shares)
        return found


def _maxima(posting: list[tuple[int, float]]) -> dict[int, float]:
    """The highest score in each group of ``SCREEN`` neighbouring items."""
    best: dict[int, float] = {}
    for item, score in posting:
        best[item // SCREEN] = max(score, best.get(item // SCREEN, 0.0))
    return best


def _best_stretch(question: list[bytes], answer: list[bytes], passage: list[bytes]) -> tuple[int, list[float]]:
    """Where an item is most complete, and the shares of its parts there.

    Stretches are twice as long as the item and start one item apart, so a copy lies
    inside one of them, and words scattered over a longer passage don't add up.
    """
    length = len(question) + len(answer)
    places = []
    for at in range(0, max(1, len(passage) - length), length):
        stretch = passage[at : at + 2 * length]
        places.append((at, [_share(part, stretch) for part in (question, answer)]))
    return max(places, key=lambda place: min(place[1]))


def _share(part: list[bytes], passage: list[bytes]) -> float:
    """Share of a part's word pairs that the passage has too; of its words if it is one word."""
    if not part:
        return 1.0
    if len(part) < 2:
        return float(part[0] in passage)
    pairs = Counter(zip(part, part[1:], strict=False))
    return sum((pairs & Counter(zip(passage, passage[1:], strict=False))).values()) / (len(part) - 1)


def _search(items: list[tuple[int, str]], threshold: float, overlap: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, threshold)
        names = [field.split()[0] for field in FOUND.split(", ")]
        for batch, texts in text_chunks(batches):
            ids = batch.column("doc_id").to_pylist()
            places = index.matches([terms(t) for t in texts], overlap)
            found = [(ids[text], item_id, *place) for (text, item_id), place in places.items()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=names)

    return rows


def find_benchmark_items(docs: DataFrame, items: DataFrame, threshold: float = SCORE, overlap: float = OVERLAP) -> DataFrame:
    """A row per document and benchmark item found in it; documents without any give no row.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored, and so are null or blank texts and rows
    without an id.  The text of the items is measured first: one index holds at
    most ``INDEX_BYTES`` of it, and a larger benchmark is searched index by index.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-size // INDEX_BYTES)
    found = docs.sparkSession.createDataFrame([], FOUND)
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text")
        index = [(r.item_id, r.text) for r in chosen.collect()]
        found = found.union(docs.mapInArrow(_search(index, threshold, overlap), FOUND))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the whole ``documents`` table for the items of ``benchmark``."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_items(docs, items)
