"""Token totals by source, language and tokenizer, kept up to date from batches of changes.

A batch inserts, revises or deletes documents.  The store remembers each
document's latest count, so a change becomes signed numbers: minus what the
document counted before, plus what it counts now.  Totals are sums of these.
A batch's tables are written first and its commit record last; readers see
committed batches only, and a batch that is already committed is not applied
again, so a job that stops anywhere is simply run again.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
COMMIT = "batch long, attempt string"
STATE = "doc_id long, source string, lang string, tokenizer string, tokens long, live boolean, batch long, attempt string"
CHANGE = "source string, lang string, tokenizer string, documents long, tokens long, batch long, attempt string"


def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Replace ``text`` by ``tokens``, counted over the whole text; null counts 0."""

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(path)
        for batch in texts:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in batch], dtype="int64")

    return docs.withColumn("tokens", F.pandas_udf(count, "long")("text")).drop("text")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _committed(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    # There is one short record per batch; a repeated commit leaves the earliest attempt in force.
    commits = _read(spark, f"{root}/commits", COMMIT).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return _read(spark, f"{root}/{table}", schema).join(commits, ["batch", "attempt"], "left_semi")


def apply_changes(spark: SparkSession, root: str, batch: int, changes: DataFrame) -> bool:
    """Commit one batch; returns False when it was committed before.

    ``changes`` needs ``doc_id``, ``source``, ``lang``, ``tokenizer``,
    ``tokens`` and ``deleted``; one row per document and tokenizer is used, a
    deletion before others, then the highest count.  Null counts are 0, and
    deleting an unknown document changes nothing.  Batches apply in order: one
    that is older than the last commit is refused, since later changes are counted.
    """
    commits = _read(spark, f"{root}/commits", COMMIT)
    seen = commits.agg(F.max("batch").alias("last"), F.bool_or(F.col("batch") == batch).alias("done")).first()
    if seen["done"]:
        return False
    if seen["last"] is not None and batch < seen["last"]:
        raise ValueError(f"batch {batch} comes after batch {seen['last']} was committed")
    attempt = uuid.uuid4().hex
    latest = F.max(F.struct("deleted", "tokens", "source", "lang")).alias("new")
    new = (
        changes.withColumns({"tokens": F.coalesce("tokens", F.lit(0)), "deleted": F.coalesce("deleted", F.lit(False))})
        .groupBy(F.col("doc_id").alias("id"), F.col("tokenizer").alias("with"))
        .agg(latest)
    )
    state = _committed(spark, root, "state", STATE)
    old = state.groupBy("doc_id", "tokenizer").agg(F.max(F.struct("batch", "live", "tokens", "source", "lang")).alias("old"))
    both = new.join(old, F.col("id").eqNullSafe(F.col("doc_id")) & F.col("with").eqNullSafe(F.col("tokenizer")), "left")
    stamp = [F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt")]
    both.select(
        F.col("id").alias("doc_id"), "new.source", "new.lang", F.col("with").alias("tokenizer"), "new.tokens",
        (~F.col("new.deleted")).alias("live"), *stamp,
    ).write.mode("append").parquet(f"{root}/state")

    def signed(side: str, counts, sign: int):
        return F.struct(
            F.col(f"{side}.source").alias("source"), F.col(f"{side}.lang").alias("lang"), F.col("with").alias("tokenizer"),
            F.when(counts, F.lit(sign)).otherwise(0).cast("long").alias("documents"),
            F.when(counts, sign * F.col(f"{side}.tokens")).otherwise(0).alias("tokens"),
        )

    deltas = both.select(F.inline(F.array(signed("new", ~F.col("new.deleted"), 1), signed("old", F.col("old.live"), -1))))
    deltas = deltas.where("documents <> 0").groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    deltas.select("*", *stamp).write.mode("append").parquet(f"{root}/changes")
    spark.range(1).select(*stamp).write.mode("append").parquet(f"{root}/commits")
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Live documents and their tokens by source, language and tokenizer; empty groups are left out."""
    changes = _committed(spark, root, "changes", CHANGE).groupBy(*GROUP)
    return changes.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")
