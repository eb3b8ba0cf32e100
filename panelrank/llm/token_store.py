"""Token ids of a corpus as wavelet matrices: one compressed, searchable file per shard.

A shard holds the ids of consecutive documents.  Its distinct ids are numbered
in order, and the numbers are stored bit by bit, from the highest bit down: one
plane of bits per level, each level listing first the tokens whose bit was 0.
With the number of ones before every 512th bit, a reader finds any token, the
count of a token before a position, and its n-th occurrence from that one file,
without unpacking it.

File layout, little-endian: the magic ``WVM1``; counts of tokens, documents,
distinct ids and levels (4 x int64); document ids and token counts (int64
each); the distinct ids (uint32); per level the zeros (int64), the running
counts of ones (int64) and the bits.  The writer's closing line feed follows.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.intermediate import SHUFFLE_CLEANUP, saved, settings
from panelrank.llm.token_ids import WordEncoder
from panelrank.llm.words import text_chunks
from panelrank.session import work_path

MAGIC = b"WVM1"
STEP = 512  # bits between stored counts of ones
SHARD_TOKENS = 2_000_000
ENCODED_BYTES = 1 << 20  # of text at once, since ids and their places take many times the room
END_ID = 0
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000  # texts sent to a Python worker at once; a shard holds one such batch at least
READ = "path string, doc_id long, before long, n_tokens long, ids_crc32 long"


class WaveletMatrix:
    """The tokens of one shard, read from or written to its file format."""

    def __init__(self, doc_ids, lengths, symbols, planes):
        self.doc_ids, self.lengths, self.symbols = doc_ids, lengths, symbols
        self.planes = planes  # per level: zeros, counts of ones before every STEP bits, packed bits
        self.size = int(lengths.sum())

    @classmethod
    def build(cls, doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> WaveletMatrix:
        present = np.zeros(int(tokens.max()) + 1 if len(tokens) else 0, dtype=bool)
        present[tokens] = True
        symbols = np.flatnonzero(present).astype(np.uint32)
        row = (np.cumsum(present) - 1)[tokens].astype(np.uint32 if len(symbols) > 1 << 16 else np.uint16)
        planes = []
        for level in reversed(range(max(len(symbols) - 1, 0).bit_length())):
            ones = (row >> level & 1).astype(bool)
            bits = np.packbits(ones)
            padded = np.pad(bits, (0, -len(bits) % (STEP // 8))).reshape(-1, STEP // 8)
            counts = np.cumsum(np.bitwise_count(padded).sum(axis=1, dtype=np.int64))
            row = np.concatenate((row[~ones], row[ones]))
            planes.append((len(row) - int(counts[-1]), np.concatenate(([0], counts[:-1])), bits))
        return cls(doc_ids, lengths, symbols, planes)

    def to_bytes(self) -> bytes:
        parts = [MAGIC, struct.pack("<4q", self.size, len(self.doc_ids), len(self.symbols), len(self.planes))]
        parts += [self.doc_ids.astype("<i8").tobytes(), self.lengths.astype("<i8").tobytes(), self.symbols.astype("<u4").tobytes()]
        for zeros, counts, bits in self.planes:
            parts += [struct.pack("<q", zeros), counts.astype("<i8").tobytes(), bits.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        size, docs, distinct, levels = struct.unpack_from("<4q", data, 4)
        at = 36

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            values = np.frombuffer(data, dtype=kind, count=count, offset=at)
            at += values.nbytes
            return values

        doc_ids, lengths, symbols = take("<i8", docs), take("<i8", docs), take("<u4", distinct)
        planes = [(int(take("<i8", 1)[0]), take("<i8", -(-size // STEP)), take("u1", -(-size // 8))) for _ in range(levels)]
        return cls(doc_ids, lengths, symbols, planes)

    def _ones(self, level: int, position: int) -> int:
        """Ones before ``position`` in a level."""
        _, counts, bits = self.planes[level]
        block = min(position // STEP, len(counts) - 1)
        start = block * STEP // 8
        whole = int(np.bitwise_count(bits[start : position // 8]).sum())
        rest = int(bits[position // 8]) >> (8 - position % 8) if position % 8 else 0
        return int(counts[block]) + whole + rest.bit_count()

    def access(self, position: int) -> int:
        """The token at a position."""
        symbol = 0
        for level, (zeros, _, bits) in enumerate(self.planes):
            bit = int(bits[position // 8]) >> (7 - position % 8) & 1
            ones = self._ones(level, position)
            position = zeros + ones if bit else position - ones
            symbol = symbol << 1 | bit
        return int(self.symbols[symbol])

    def _range(self, token: int, end: int) -> tuple[int, int] | None:
        """Where the token's occurrences before ``end`` lie below the last level."""
        symbol = int(np.searchsorted(self.symbols, token))
        if symbol == len(self.symbols) or self.symbols[symbol] != token:
            return None
        start = 0
        for level, (zeros, _, _) in enumerate(self.planes):
            low, high = self._ones(level, start), self._ones(level, end)
            one = symbol >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + low, zeros + high) if one else (start - low, end - high)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before a position, or in the shard."""
        found = self._range(token, self.size if end is None else end)
        return found[1] - found[0] if found else 0

    def find(self, token: int, nth: int) -> int:
        """The position of the token's ``nth`` occurrence, from 0; -1 if there are fewer."""
        if not 0 <= nth < self.count(token):
            return -1
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle + 1) > nth else (middle + 1, high)
        return low

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        row = np.zeros(self.size, dtype=np.uint32 if len(self.planes) > 16 else np.uint16)
        for power, (zeros, _, bits) in enumerate(reversed(self.planes)):
            ones = np.unpackbits(bits, count=self.size).view(bool)
            above = np.empty_like(row)
            above[~ones] = row[:zeros]
            above[ones] = row[zeros:] | row.dtype.type(1 << power)
            row = above
        return self.symbols[row]


def _write_shards(tokenizer: str, shard_tokens: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size = WordEncoder(tokenizer), [], 0

        def shard() -> pa.RecordBatch:
            doc_ids, lengths, tokens = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.RecordBatch.from_arrays([pa.array([WaveletMatrix.build(doc_ids, lengths, tokens).to_bytes()])], names=["value"])

        for batch, texts in text_chunks(batches, limit=ENCODED_BYTES):
            ids, lengths = encoder.encode([t.decode() for t in texts])
            ids = np.insert(ids, np.cumsum(lengths), END_ID).astype(np.uint32)
            held.append((batch.column("doc_id").to_numpy(zero_copy_only=False), lengths + 1, ids))
            size += len(ids)
            if size >= shard_tokens:
                yield shard()
                held, size = [], 0
        if held:
            yield shard()

    return rows


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            matrix = WaveletMatrix.from_bytes(content.as_py())
            tokens, ends = matrix.tokens().astype("<u4"), np.cumsum(matrix.lengths)
            crcs = [crc32(tokens[end - n : end]) for n, end in zip(matrix.lengths, ends, strict=True)]
            columns = [matrix.doc_ids, ends - matrix.lengths, matrix.lengths, crcs]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path.as_py()] * len(ends), pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                names=[field.split()[0] for field in READ.split(", ")],
            )


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: str, order: Column | None = None, shard_tokens: int = SHARD_TOKENS,
    batch_rows: int = BATCH_ROWS,
) -> None:
    """Encode every whole text and write the ids, in ascending ``doc_id`` or another order, as shard files.

    Null and empty texts give the end id alone.  Rows without a ``doc_id`` are
    left out.  Spark's own file writer commits the files, on any store it can
    write to, so a task that runs twice leaves one copy.
    """
    order = F.col("doc_id") if order is None else order
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), order.alias("place"))
    rows = rows.where(F.col("doc_id").isNotNull()).repartitionByRange("place").sortWithinPartitions("place")
    shards = rows.select("doc_id", "text").mapInArrow(_write_shards(tokenizer, shard_tokens), "value binary")
    with settings(docs.sparkSession, {SHUFFLE_CLEANUP: "true", ARROW_ROWS: str(batch_rows)}):
        shards.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the whole sequence of ids, its length and a checksum, decoded from the files."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    # Saved, since the offsets and the result both need what was decoded.
    documents = saved(files.select("path", "content").mapInArrow(_read_shards, READ), "decoded-shards")
    # File names hold the numbers of the partition and of the shard within it.
    part, shard = (F.regexp_extract("path", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", i).cast("long") for i in (1, 2))
    shards = documents.groupBy("path").agg(F.sum("n_tokens").alias("size")).withColumns({"part": part, "shard": shard})
    earlier = F.sum("size").over(Window.partitionBy("part").orderBy("shard")) - F.col("size")
    parts = shards.groupBy("part").agg(F.sum("size").alias("held"))
    # One row per partition.
    parts = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("ahead"))
    offsets = shards.withColumn("earlier", earlier).join(parts, "part").select("path", (F.col("ahead") + F.col("earlier")).alias("offset"))
    return documents.join(offsets, "path").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token shards and report what the files hold."""
    path = work_path(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_path())
    return read_token_shards(spark, path)
