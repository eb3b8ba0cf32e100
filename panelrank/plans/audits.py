"""Checks of the vendor feed and the universe before either reaches a model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank import schema as S
from panelrank.operators.feed import FEED_KEYS
from panelrank.plans.linear_jobs import universe_job
from panelrank.plans.snapshot import DEFAULT_SNAPSHOT_DATE
from panelrank.sources.tables import read_fetch_errors, read_observations


def count_revisions(feed: DataFrame) -> DataFrame:
    """Per field and year, how many delivered values the vendor changed later, and by how much.

    Each delivery of a (Ticker, Date, field) is compared with the next one.  It
    counts as revised when one of the two is missing or their values differ.
    Copies of one delivery count once; they are collapsed inside each map task,
    so a value redelivered very often never fills the sort of its group.
    """
    once = feed.groupBy(*FEED_KEYS, S.INGEST_SEQ).agg(F.first("value").alias("value"))
    arrival = Window.partitionBy(*FEED_KEYS).orderBy(S.INGEST_SEQ)
    # Plain columns: a struct made for the window would be shuffled beside the value that it repeats.
    nexts = {"followed": F.lead(F.lit(True), 1, False).over(arrival), "later": F.lead("value").over(arrival)}
    value, new, followed = F.col("value"), F.col("later"), F.col("followed")
    lost, arrived = followed & value.isNotNull() & new.isNull(), followed & value.isNull() & new.isNotNull()
    moved = F.coalesce(followed & (value != new), F.lit(False))
    change = F.when(moved, F.abs(new - value))

    def counted(condition: Column, name: str) -> Column:
        return F.count_if(condition).cast("bigint").alias(name)

    return (
        once.withColumns(nexts)
        .groupBy("field", F.year(S.DATE).alias("year"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("deliveries"),
            counted(lost | arrived | moved, "revised"),
            counted(lost, "to_missing"),
            counted(arrived, "from_missing"),
            F.avg(change).alias("mean_abs_change"),
            F.avg(F.when(value != 0, change / F.abs(value))).alias("mean_rel_change"),
        )
    )


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``count_revisions`` over the whole feed: an audit of vendor restatements."""
    return count_revisions(read_observations(spark, data_dir))


def symbol(ticker: Column) -> Column:
    """The text before a ticker's first space, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.substring_index(ticker, " ", 1), upper, upper.lower())


def explain_gaps(
    universe: DataFrame, feed: DataFrame, fetch_errors: DataFrame, on: dt.date, fields: list[str] | None = None
) -> DataFrame:
    """Universe securities with a vendor error or without data up to ``on``, each with its reason.

    In this order: ``vendor error``; ``name mismatch`` when the feed has data under
    another ticker with the same symbol (``feed_ticker``, the first in byte order);
    ``no data``.
    """
    known = feed.filter(
        (F.col(S.DATE) <= F.lit(on)) & F.col("field").isin(fields or S.SNAPSHOT_FIELDS) & F.col("value").isNotNull()
    )
    known = known.select(S.TICKER).distinct()
    failed = fetch_errors.select(S.TICKER).distinct().withColumn("failed", F.lit(True))
    gaps = (
        universe.join(failed, on=S.TICKER, how="left")
        .join(known.withColumn("known", F.lit(True)), on=S.TICKER, how="left")
        .filter(F.col("failed").isNotNull() | F.col("known").isNull())
    )
    same_symbol = known.groupBy(symbol(F.col(S.TICKER)).alias("symbol")).agg(F.min(S.TICKER).alias("other"))
    matched = gaps.withColumn("symbol", symbol(F.col(S.TICKER))).join(same_symbol, on="symbol", how="left")
    misnamed = F.col("failed").isNull() & F.col("other").isNotNull()
    return matched.select(
        S.TICKER,
        F.when(F.col("failed").isNotNull(), "vendor error").when(misnamed, "name mismatch").otherwise("no data")
        .alias("reason"),
        F.when(misnamed, F.col("other")).alias("feed_ticker"),
    )


def universe_gaps(spark: SparkSession, data_dir: str, on: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Securities that would vanish from the snapshot, or be scored on average values, and why."""
    universe = universe_job(spark, data_dir, on=on)
    return explain_gaps(universe, read_observations(spark, data_dir), read_fetch_errors(spark, data_dir), on)
