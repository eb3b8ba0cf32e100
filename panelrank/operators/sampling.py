"""Reproducible random splits, folds and bootstrap draws.

Randomness comes from hashing a purpose tag, a seed and the row key, never from
row order or partitioning, so the same seed gives the same rows on any cluster
layout and after any task retry.

* Hold-out split: every row gets a 60-bit hash; the ``ceil(frac * n)`` rows
  with the smallest hashes (ties by key) form the hold-out.  The first 15 hex
  digits of an MD5 are used so that the same split can be recomputed in SQL.
* Bootstrap: replicate r makes exactly n draws; draw j picks the row whose
  dense index is ``hash(seed, r, j) mod n``.  The draws travel as two-byte
  places in blocks of neighbouring rows and are counted beside the rows of
  their block, so the output has one row per drawn row and replicate with its
  multiplicity as the weight, and neither draws nor weights are shuffled row by
  row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructField, StructType

from panelrank import schema as S
from panelrank.operators.ordering import row_positions

BLOCK_ROWS = 512  # training rows whose draws are counted together: 512 x replicates counts at a time
DRAWS_PER_ROW = 100  # so a batch of 10,000 rows sent to Python holds a million draws


def key_hash(tag: str, seed: int, keys: list[str]) -> Column:
    """A uniform 60-bit integer from MD5 of tag, seed and the keys' text."""
    parts = [F.lit(tag), F.lit(str(seed))] + [F.col(k).cast("string") for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 15), 16, 10).cast("bigint")


def split_train_test(
    df: DataFrame,
    test_fraction: float = 0.2,
    seed: int = 42,
    keys: list[str] | None = None,
    out: str = "is_test",
) -> DataFrame:
    """Flag exactly ceil(test_fraction * n) uniformly chosen rows as hold-out."""
    keys = keys or S.PANEL_KEYS
    n = df.count()
    k = math.ceil(test_fraction * n)
    hashed = df.withColumn("__u", key_hash("split", seed, keys))
    ranked = row_positions(hashed, [F.col("__u")] + [F.col(c) for c in keys], out="__rank")
    return ranked.withColumn(out, F.col("__rank") <= F.lit(k)).drop("__u", "__rank")


def assign_folds(df: DataFrame, folds: int = 3, seed: int = 42, keys: list[str] | None = None, out: str = "fold") -> DataFrame:
    """Assign each row to one of ``folds`` cross-validation folds by hash."""
    keys = keys or S.PANEL_KEYS
    return df.withColumn(out, F.pmod(key_hash("fold", seed, keys), F.lit(folds)).cast("int"))


def dense_index(df: DataFrame, keys: list[str] | None = None, out: str = "__idx") -> DataFrame:
    """0-based position of each row in key order (distributed, see ``row_positions``)."""
    keys = keys or S.PANEL_KEYS
    return row_positions(df, [F.col(c) for c in keys], out=out).withColumn(out, F.col(out) - 1)


def packed_draws(spark: SparkSession, n: int, replicates: int, seed: int = 0) -> DataFrame:
    """All draws as (__block, replicate, places): places in a block of ``BLOCK_ROWS`` rows, two bytes each.

    Replicates are numbered 1..replicates; each makes exactly n draws.  A block
    and replicate may come in several pieces.
    """
    total = n * replicates
    draws = F.sequence(F.col("id"), F.least(F.col("id") + F.lit(DRAWS_PER_ROW), F.lit(total)) - F.lit(1))
    picked = spark.range(0, total, DRAWS_PER_ROW).select(
        "id",
        F.transform(draws, lambda j: F.pmod(F.xxhash64(F.lit("bootstrap"), F.lit(seed), j), F.lit(n))).alias("picked"),
    )
    blocks = -(-n // BLOCK_ROWS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = batch["picked"].flatten().to_numpy()
            sizes = batch["picked"].value_lengths().to_numpy()
            draw = np.repeat(batch["id"].to_numpy() - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(index))
            # In order of replicate, block and place, since a replicate has room for whole blocks.
            group, place = np.divmod(np.sort(draw // n * (blocks * BLOCK_ROWS) + index), BLOCK_ROWS)
            starts = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1))
            replicate, block = np.divmod(group[starts], blocks)
            pieces = [p.tobytes() for p in np.split(place.astype("<u2"), starts[1:])]
            yield pa.RecordBatch.from_pydict(
                {"__block": block, "replicate": (replicate + 1).astype(np.int32), "places": pa.array(pieces, pa.binary())}
            )

    return picked.mapInArrow(pack, "__block bigint, replicate int, places binary")


def bootstrap_weights(
    train: DataFrame,
    replicates: int = 1000,
    seed: int = 0,
    keys: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per (replicate, drawn training row) with weight = number of draws.

    Weights are positive and sum to n per replicate.  ``columns`` names further
    columns of the training rows to keep, so that a refit needs no join.  The
    counts are checkpointed once, as one short row per training row.
    """
    keys = keys or S.PANEL_KEYS
    kept = [*keys, *(columns or [])]
    n = train.count()
    rows = dense_index(train.select(*kept), keys).withColumn("__block", F.expr(f"__idx div {BLOCK_ROWS}"))
    schema = StructType([*rows.schema.fields, StructField("__draws", ArrayType(ShortType()))])

    def counted(block: pa.Table, draws: pa.Table) -> pa.Table:
        pieces = draws["places"].to_pylist()
        place = np.frombuffer(b"".join(pieces), dtype="<u2")
        replicate = np.repeat(draws["replicate"].to_numpy() - 1, [len(p) // 2 for p in pieces])
        cells = place.astype(np.int64) * replicates + replicate
        counts = np.bincount(cells, minlength=BLOCK_ROWS * replicates).reshape(BLOCK_ROWS, replicates)
        own = counts[block["__idx"].to_numpy() % BLOCK_ROWS].astype(np.int16).reshape(-1)
        starts = np.arange(block.num_rows + 1, dtype=np.int32) * replicates
        return block.append_column("__draws", pa.ListArray.from_arrays(starts, own))

    draws = packed_draws(train.sparkSession, n, replicates, seed)
    drawn = rows.groupBy("__block").cogroup(draws.groupBy("__block")).applyInArrow(counted, schema).checkpoint()
    each = drawn.select(*kept, F.posexplode("__draws").alias("__r", "weight")).filter(F.col("weight") > 0)
    return each.select((F.col("__r") + 1).alias("replicate"), *keys, F.col("weight").cast("int"), *(columns or []))
