"""Link documents whose word n-gram sets are nearly equal, with a prefix tree of the sets.

Every set is a sequence in one global order, the order of its 64-bit n-gram
names.  Sets that may be similar meet in one prefix tree: a search walks it
once for all sets that share a prefix, adds up the overlap on the way, and
leaves a subtree when the n-grams that remain on either side can no longer
reach the overlap needed, or when it holds only sets already in the same group.

Which sets meet is exact too.  Two sets with Jaccard similarity t differ in at
most (1-t)/(1+t) of their joint size.  Cutting the name range into more parts
than that leaves at least one part equal in both, so sets that agree on a whole
part are candidates and no link can be missed.  For lower similarities the parts
would be many and short.  There each set is known by the beginning of its sequence
instead, with n-grams that are common in the corpus moved to the end: two similar
sets share one of their first ``size - ceil(t * size) + 1`` n-grams.  They meet in the star of the
smallest document that has the part.  Members that are similar to this document
form groups first; the prefix trees then look for links between groups.  A star
too large for one task is cut into blocks, and every pair of blocks that may
link two groups is searched by a task of its own.

Most sets that meet are unlike.  Before any set is moved, a short sketch of it is
compared: how many of its n-grams fall into each of some equal ranges of names.
These counts differ by no more than the sets do, so sketches that are too far
apart rule a pair out and never lose a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.components import connected_components
from panelrank.llm.intermediate import saved
from panelrank.llm.words import mix, sequence_names, text_chunks, word_names

NGRAM = 3
PERCENT = 90
SIZE_STEP = 1.4  # ratio between the bounds of neighbouring size classes
SPARE = 1  # further equal parts, so that one empty part can be ignored
BLOCK_NGRAMS = 300_000  # n-grams in one block of a large cluster
FILTER_WORDS = 1 << 18  # 64-bit words, and so broadcast rows, of the filter for texts that are needed again

LEAST_FOR_PARTS = 90  # percent; below, sets meet through the beginnings of their sequences
COMMON = 3  # documents of one chunk of text in which an n-gram counts as common

PARTS = "key long, doc_id long, mate long, n_shingles long, whole boolean, part long"


def ngram_set(text: bytes, n: int = NGRAM) -> np.ndarray:
    """Sorted names of the distinct ``n``-word sequences; fewer words count as one sequence."""
    words = word_names(text.lower().split())
    if len(words) == 0:
        return words
    if len(words) < n:
        return mix(sequence_names(words, len(words)), len(words))
    names = np.sort(sequence_names(words, n))
    return names[np.concatenate(([True], names[1:] != names[:-1]))]


def size_classes(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """The classes in which a set may meet another: its own and those of larger sets, with their largest size."""
    upper, number = 8, 0
    while upper < size:
        upper, number = int(upper * SIZE_STEP) + 1, number + 1
    yield number, upper
    while percent * (upper + 1) <= 100 * size:
        upper, number = int(upper * SIZE_STEP) + 1, number + 1
        yield number, upper


def part_keys(names: np.ndarray, percent: int) -> np.ndarray:
    """Names of the set's parts; similar sets that are not equal share at least one."""
    keys = []
    for number, upper in size_classes(len(names), percent):
        differ = 2 * upper * (100 - percent) // (100 + percent)
        if differ == 0:
            continue  # sets this small are similar only when equal
        count = differ + 1 + SPARE
        part = ((names >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        head = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        sums = np.add.reduceat(mix(names, 7), head)
        keys.append(mix(sums, part[head] + np.uint64(number << 32)))
        # Similar sets agree on two parts or more.  Where they agree on empty ones only, two of these name the pair.
        if count - len(head) > SPARE:
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), part[head], assume_unique=True)
            one, two = np.triu_indices(len(empty), 1)
            keys.append(mix(mix(empty[one], empty[two]), (number << 32) + 0xE4))
    return np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)


def first_keys(names: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The first n-grams of a set, common ones last, for each size class; similar sets share at least one."""
    late = _has_bit(names, common)
    count = len(names) + percent * len(names) // -100 + 1
    first = np.concatenate((names[~late], names[late]))[:count]
    return np.concatenate([mix(first, number) for number, _ in size_classes(len(names), percent)])


def _has_bit(names: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[(names >> np.uint64(6)) % np.uint64(len(table))] >> (names & np.uint64(63)) & np.uint64(1)).astype(bool)


def _common_bits(n: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches):
            names, counts = np.unique(np.concatenate([ngram_set(t, n) for t in texts]), return_counts=True)
            names = names[counts >= COMMON]
            slots = ((names >> np.uint64(6)) % np.uint64(FILTER_WORDS)).astype(np.int64)
            bits = (np.uint64(1) << (names & np.uint64(63))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(bits)], names=["slot", "bits"])

    return rows


def common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """Bits of n-grams that several documents near each other share, in a table of fixed size.

    It only orders the n-grams, so a wrong bit costs time and no link.
    """
    bits = docs.mapInArrow(_common_bits(n), "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(FILTER_WORDS, dtype=np.uint64)
    table[bits["slot"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _part_rows(n: int, percent: int, common=None):
    """A row per document under its whole set's name, and one per part; each batch links its own repeats.

    With a broadcast table of ``common`` n-grams, the first n-grams take the place of parts.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            sets = [ngram_set(t, n) for t in texts]
            sizes = np.array([len(s) for s in sets])
            whole = np.array([int(np.bitwise_xor.reduce(mix(s, len(s)))) if len(s) else 0 for s in sets], dtype=np.uint64)
            keys, _, mates = _linked(whole, ids, sizes > 0)
            yield _rows(keys, ids, mates, sizes, True)
            first = np.flatnonzero((keys == whole) & (sizes > 0))
            if len(first):
                if common is None:
                    keys = [part_keys(sets[i], percent) for i in first]
                else:
                    keys = [first_keys(sets[i], percent, common.value) for i in first]
                owners = np.repeat(ids[first], [len(k) for k in keys])
                parts = np.concatenate(keys)
                keys, _, mates = _linked(parts, owners, np.ones(len(parts), dtype=bool))
                yield _rows(keys, owners, mates, np.zeros(len(parts)), False, parts)

    return rows


def _linked(keys: np.ndarray, ids: np.ndarray, real: np.ndarray):
    """Each row's key, id and smallest id with that key; rows that have a smaller mate need no key."""
    order = np.lexsort((ids, keys))
    head = np.ones(len(keys), dtype=bool)
    head[1:] = keys[order][1:] != keys[order][:-1]
    mate = np.empty(len(keys), dtype=np.int64)
    mate[order] = ids[order][np.flatnonzero(head)[np.cumsum(head) - 1]]
    mate = np.where(real, mate, ids)
    own = np.empty(len(keys), dtype=bool)
    own[order] = head
    private = mix(mix(ids.astype(np.uint64), np.arange(len(ids), dtype=np.uint64)), 0x0DD)
    return np.where(own & real, keys, private), ids, mate


def _rows(keys, ids, mates, sizes, whole, parts=None) -> pa.RecordBatch:
    """``part`` is set where a row's key does not name its part."""
    parts = keys if parts is None else parts
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(ids.astype(np.int64)), pa.array(mates),
         pa.array(sizes.astype(np.int64)), pa.array(np.full(len(keys), whole)),
         pa.array(parts.view(np.int64), mask=parts == keys)],
        names=["key", "doc_id", "mate", "n_shingles", "whole", "part"],
    )


def _set_rows(n: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            sets = [ngram_set(t, n) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([sketch(s).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "names", "size", "sketch"],
            )

    return rows


def sketch(names: np.ndarray) -> np.ndarray:
    """How many n-grams fall into each of 2^k equal ranges of names, four to eight a range; 255 stands for more."""
    power = max(4, (len(names) // 8).bit_length())
    counts = np.bincount((names >> np.uint64(64 - power)).astype(np.int64), minlength=1 << power)
    return np.minimum(counts, 255).astype(np.uint8)


def folded(counts: np.ndarray, width: int) -> np.ndarray:
    """A sketch over fewer, wider ranges."""
    return counts.reshape(width, -1).sum(axis=1, dtype=np.int32)


def _like_rows(percent: int):
    """Keep pairs whose sketches allow them to be similar."""

    def like(size: int, counts: bytes, other_size: int, other_counts: bytes) -> bool:
        a, b = np.frombuffer(counts, np.uint8), np.frombuffer(other_counts, np.uint8)
        width = min(len(a), len(b))
        differ = int(np.abs(folded(a, width) - folded(b, width)).sum())
        return (100 + percent) * differ <= (100 - percent) * (size + other_size)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("size", "sketch", "other_size", "other_sketch"))
            keep = [like(*pair) for pair in zip(*columns, strict=True)]
            yield batch.select(["doc_id", "star"]).filter(pa.array(keep, pa.bool_()))

    return rows


def cells(sketches: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """A cell for each set, so that similar sets of different ``groups`` share one; -1 where a set can have no such partner.

    All arguments are in ascending order of ``sizes``.
    """
    joined, met = Groups(len(sizes)), np.zeros(len(sizes), dtype=bool)
    widths = np.array([len(s) for s in sketches])
    ends = np.searchsorted(percent * sizes, 100 * sizes, side="right")  # larger sets cannot be similar
    width = start = 0
    for i, end in enumerate(ends):
        if widths[i] != width:
            width, start = widths[i], i
            last = ends[np.searchsorted(widths, width, side="right") - 1]
            table = np.stack([folded(s, width) for s in sketches[start:last]])
        others = i + 1 + np.flatnonzero(groups[i + 1 : end] != groups[i])
        if len(others):
            differ = np.abs(table[others - start] - table[i - start]).sum(axis=1)
            others = others[(100 + percent) * differ <= (100 - percent) * (sizes[i] + sizes[others])]
            for other in others.tolist():
                joined.join(i, other)
            met[others] = True
            met[i] |= len(others) > 0
    return np.array([joined.find(i) if met[i] else -1 for i in range(len(sizes))], dtype=np.int64)


def _split_block(percent: int):
    def split(block: pa.Table) -> pa.Table:
        sizes = block["size"].to_numpy()
        order = np.argsort(sizes, kind="stable")
        counts = block["sketch"].to_pylist()
        sketches = [np.frombuffer(counts[i], dtype=np.uint8) for i in order]
        cell = np.empty(len(order), dtype=np.int64)
        cell[order] = cells(sketches, sizes[order], block["component"].to_numpy()[order], percent)
        block = block.select(["star", "i", "j", "doc_id", "component"]).append_column("cell", pa.array(cell))
        return block.filter(pa.array(cell >= 0))

    return split


class Groups:
    """Disjoint groups of list positions."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


class PrefixTree:
    """Sets as paths from the root; a node holds the stretch of names that its sets share there."""

    def __init__(self, groups: Groups):
        self.groups, self.root = groups, _Node(np.empty(0, dtype=np.uint64))

    def add(self, item: int, names: np.ndarray) -> None:
        node, size = self.root, len(names)
        while True:
            node.shortest, node.longest = min(node.shortest, size), max(node.longest, size)
            if node.settled is None:
                node.settled = item
            elif node.settled >= 0 and self.groups.find(node.settled) != self.groups.find(item):
                node.settled = -1
            if len(names) == 0:
                node.items.append(item)
                return
            child = node.children.get(names[0])
            if child is None:
                node.children[names[0]] = _Node(names, [item], size, size, item)
                return
            length = min(len(names), len(child.names))
            differ = np.flatnonzero(names[:length] != child.names[:length])
            shared = int(differ[0]) if len(differ) else length
            if shared < len(child.names):
                upper = _Node(child.names[:shared], [], child.shortest, child.longest, child.settled)
                child.names = child.names[shared:]
                upper.children[child.names[0]] = child
                node.children[names[0]] = child = upper
            node, names = child, names[shared:]

    def link(self, item: int, names: np.ndarray, percent: int) -> list[int]:
        """Join ``item`` with the group of every similar set in the tree; return one partner per group."""
        partners, size = [], len(names)
        stack = [(self.root, 0, 0, 0)]
        while stack:
            node, depth, overlap, used = stack.pop()
            if node.settled is not None and node.settled >= 0 and self.groups.find(node.settled) == self.groups.find(item):
                continue
            if len(node.names):
                at = np.searchsorted(names, node.names)
                overlap += int((names[np.minimum(at, size - 1)] == node.names).sum())
                used = int(at[-1])
                depth += len(node.names)
            best = overlap + min(size - used, node.longest - depth)
            if (100 + percent) * best < percent * (size + node.shortest):
                continue
            for other in node.items:
                if (100 + percent) * overlap >= percent * (size + depth) and self.groups.find(other) != self.groups.find(item):
                    partners.append(other)
                    self.groups.join(item, other)
            stack.extend((child, depth, overlap, used) for child in node.children.values())
        return partners


class _Node:
    __slots__ = ("names", "items", "children", "shortest", "longest", "settled")

    def __init__(self, names, items=None, shortest=1 << 62, longest=0, settled=None):
        self.names, self.items, self.children = names, items or [], {}
        self.shortest, self.longest = shortest, longest
        self.settled = settled  # a set of the one group below, -1 when groups differ, None when empty


def link_sets(sets: list[np.ndarray], percent: int = PERCENT, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all similar sets into groups; a pair already joined through others is not repeated.

    ``known`` names the group that each set is already in.
    """
    groups = Groups(len(sets))
    if known is not None:
        first = {}
        for item, name in enumerate(known):
            groups.join(first.setdefault(name, item), item)
    tree, links, hubs = PrefixTree(groups), [], {}
    for item, names in enumerate(sets):
        # Most sets of a group resemble its best-linked member, which saves a walk past all the others.
        for hub in sorted(hubs, key=hubs.get, reverse=True)[:3]:
            if groups.find(hub) != groups.find(item) and similar(names, sets[hub], percent):
                groups.join(hub, item)
                links.append((hub, item))
                hubs[hub] += 1
        for other in tree.link(item, names, percent):
            links.append((other, item))
            hubs[other] = hubs.get(other, 0) + 1
        tree.add(item, names)
    return links


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= ``percent`` * union for two sorted sets."""
    if len(a) == 0 or len(b) == 0:
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return (100 + percent) * int((b[at] == a).sum()) >= percent * (len(a) + len(b))


def _similar_rows(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("names"), batch.column("other"))
            keep = [
                similar(*(np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in pair), percent) for pair in pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _link_block(percent: int):
    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("doc_id")
        groups = pdf["component"].to_numpy()
        links = link_sets([np.frombuffer(b, dtype=np.uint64) for b in pdf["names"]], percent, groups)
        return pd.DataFrame([(groups[i], groups[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return link


def similar_documents(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """Per document, the size of its ``n``-gram set and the smallest ``doc_id`` reachable over similar sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are similar when 100 * intersection >= ``percent`` * union.  Null,
    empty and blank texts have an empty set and stay alone.  Rows without a
    ``doc_id`` are left out; rows that repeat one count once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where(F.col("doc_id").isNotNull())
    common = None if percent >= LEAST_FOR_PARTS else docs.sparkSession.sparkContext.broadcast(common_ngrams(docs, n))
    first = F.min("doc_id").over(Window.partitionBy("key", "whole"))
    met = saved(
        docs.mapInArrow(_part_rows(n, percent, common), PARTS)
        .withColumns({"near": F.col("mate"), "mate": F.least("mate", first)})
        .where("whole OR mate < doc_id")
        .select("doc_id", "near", "mate", "n_shingles", "whole", F.coalesce("part", "key").alias("part")),
        "shared-parts",
    )
    sizes = met.where("whole").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    equal = met.where("whole AND mate < doc_id").select(F.col("mate").alias("a"), F.col("doc_id").alias("b"))
    # One document stands for all with the same set; the parts of the others add nothing.
    standing = met.where("whole AND mate = doc_id").select("doc_id").distinct()
    parts = met.where("NOT whole").select("doc_id", "near", "mate", "part").distinct()
    # All sets that share a part belong to the star of the smallest document that has it.  The smallest
    # one of each batch knows that document, even when its own set repeats an earlier one.
    heads = parts.where("near = doc_id").select("near", "part", F.col("mate").alias("star"))
    stars = (
        parts.join(standing, "doc_id", "left_semi")
        .join(heads, ["near", "part"], "left")
        .select("doc_id", F.coalesce("star", "near").alias("star"))
    )
    stars = saved(stars.where("star < doc_id").distinct(), "stars")
    wanted = stars.select("doc_id").union(stars.select("star")).distinct()
    texts = _probably_in(docs, wanted).join(wanted, "doc_id")
    sets = saved(texts.mapInArrow(_set_rows(n), "doc_id long, names binary, size long, sketch binary"), "sets")
    # Each member is compared with the document at the centre of its star, which settles most of them at once.
    # The search that follows looks for links among the other members only.
    # Sizes and sketches are compared before any set is moved.
    measured = sets.select("doc_id", "size", "sketch")
    close = saved(
        stars.join(measured, "doc_id")
        .join(measured.toDF("star", "other_size", "other_sketch"), "star")
        .where(f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)")
        .mapInArrow(_like_rows(percent), "doc_id long, star long"),
        "like-their-centre",
    )
    centres = sets.select(F.col("doc_id").alias("star"), F.col("names").alias("other"))
    near = (
        close.join(sets.select("doc_id", "names"), "doc_id")
        .join(centres.join(close.select("star").distinct(), "star", "left_semi"), "star")
        .select(F.col("star").alias("a"), F.col("doc_id").alias("b"), "names", "other")
        .mapInArrow(_similar_rows(percent), "a long, b long")
    )
    groups = saved(connected_components(equal.union(near)).toDF("doc_id", "component"), "groups")
    blocks = _blocks_to_search(stars.join(sets.select("doc_id", "size"), "doc_id"), groups)
    alike = saved(
        blocks.join(measured, "doc_id")
        .groupBy("star", "i", "j")
        .applyInArrow(_split_block(percent), "star long, i int, j int, doc_id long, component long, cell long"),
        "cells",
    )
    links = (
        alike.join(sets.select("doc_id", "names"), "doc_id")
        .groupBy("star", "i", "j", "cell")
        .applyInPandas(_link_block(percent), "a long, b long")
    )
    joined = connected_components(links).toDF("component", "joined")
    groups = groups.join(joined, "component", "full").select(
        # A component that only the search found is a single document.
        F.coalesce("doc_id", "component").alias("doc_id"), F.coalesce("joined", "component").alias("component"),
    )
    return sizes.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _probably_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``docs`` with a ``doc_id`` in ``wanted``, and few others, found without a shuffle of texts.

    Ids set bits in a table of at most ``FILTER_WORDS`` rows, which is small enough to broadcast at any size.
    """
    word = F.expr(f"pmod(shiftrightunsigned(xxhash64(doc_id), 6), {FILTER_WORDS})")
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) AS int))")
    bits = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = docs.withColumn("word", word).join(F.broadcast(bits), "word")
    return found.where(F.col("bits").bitwiseAND(bit) != 0).select(docs.columns)


def _blocks_to_search(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``(star, i, j, doc_id, component)``: the pairs of blocks of each star that may still link two groups.

    ``members`` has ``star``, ``doc_id`` and ``size``.  The largest group of a
    star is not searched against itself, only against the other members.
    """
    members = saved(
        members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "star-members"
    )
    largest = (
        members.groupBy("star", "component")
        .agg(F.sum("size").alias("size"))
        .groupBy("star")
        .agg(F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("size"))
        .where("size > top.size")
        .select(
            "star",
            F.col("top.component").alias("main"),
            F.ceil(F.col("top.size") / BLOCK_NGRAMS).cast("int").alias("inner"),
            F.ceil((F.col("size") - F.col("top.size")) / BLOCK_NGRAMS).cast("int").alias("outer"),
        )
    )
    # Blocks 0 .. outer-1 hold the members outside the largest group, the others that group.
    hashed, main = F.xxhash64("doc_id"), F.col("component") == F.col("main")
    block = F.when(main, F.col("outer") + F.pmod(hashed, F.col("inner"))).otherwise(F.pmod(hashed, F.col("outer")))
    last = F.when(main, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    return (
        members.join(largest, "star")
        .withColumn("block", block.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .select("star", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "doc_id", "component")
    )


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the whole ``documents`` table by near-equal sets of three-word sequences."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
