"""Upserting feed deliveries into a table of current values.

The table holds, per (Ticker, Date, field), the value of the delivery with the
largest ``ingest_seq`` -- a later delivery always wins, missing or not, and a
redelivered copy changes nothing.  Applying a batch is one grouped aggregate
over the current table and the batch, written as a new committed version, so
the result does not depend on how deliveries are batched, applying a batch
twice is harmless, and a run stopped half-way leaves the previous version in
force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank import schema as S
from panelrank.operators.feed import latest_deliveries
from panelrank.session import work_path
from panelrank.sources import versioned
from panelrank.sources.tables import read_observations

CURRENT_VALUES_SCHEMA = "Ticker string, Date date, field string, value double, ingest_seq bigint"


def merge_deliveries(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Apply one batch of deliveries to the current-values table; return the new table."""
    batch = batch.select(S.TICKER, S.DATE, "field", "value", S.INGEST_SEQ)
    current = versioned.read_latest(spark, table, CURRENT_VALUES_SCHEMA)
    rows = batch if current is None else current.unionByName(batch)
    path = versioned.write_version(latest_deliveries(rows), table)
    return spark.read.schema(CURRENT_VALUES_SCHEMA).parquet(path)


def ingest_seq_cuts(feed: DataFrame, batches: int) -> list[int]:
    """Approximate ingest_seq quantiles that cut the feed into arrival-ordered batches."""
    if batches <= 1:
        return []
    qs = [i / batches for i in range(1, batches)]
    cuts = feed.agg(F.percentile_approx(S.INGEST_SEQ, qs, 1000).alias("q")).first()["q"] or []
    return sorted(set(int(c) for c in cuts))


def merge_feed_in_batches(spark: SparkSession, data_dir: str, table: str | None = None, batches: int = 3) -> DataFrame:
    """Upsert the whole feed, in arrival-ordered batches, into a current-values table."""
    table = table or work_path(spark, "current_values")
    feed = read_observations(spark, data_dir)
    bounds = [None] + ingest_seq_cuts(feed, batches) + [None]
    out = None
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(S.INGEST_SEQ) > lo)
        if hi is not None:
            cond = cond & (F.col(S.INGEST_SEQ) <= hi)
        out = merge_deliveries(spark, table, feed.filter(cond))
    return out
