"""Reshaping the long vendor feed: latest deliveries, widening, yearly resampling
and point-in-time snapshots.

Every step here is a grouped aggregate with partial (map-side) aggregation:
the hot security that holds a large share of the feed is reduced inside each
map task before the shuffle, so no single task receives all of its rows.
Ordering ties are broken by ``ingest_seq``; rows equal in it are copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank import schema as S

FEED_KEYS = [S.TICKER, S.DATE, "field"]


def latest_deliveries(feed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (Ticker, Date, field) the value with the largest ingest_seq, even if missing."""
    keys = keys or FEED_KEYS
    return feed.groupBy(*keys).agg(
        F.max_by("value", S.INGEST_SEQ).alias("value"), F.max(S.INGEST_SEQ).alias(S.INGEST_SEQ)
    )


def widen_fields(feed: DataFrame, fields: list[str], keys: list[str] | None = None) -> DataFrame:
    """One row per (Ticker, Date) with one column per requested field.

    Each cell holds the value of that field's latest delivery (a later missing
    value wins), or NULL if the field never arrived.  Rows of other fields still
    create the (Ticker, Date) row.  One aggregate, one shuffle.
    """
    keys = keys or [S.TICKER, S.DATE]
    is_f = {f: F.col("field") == f for f in fields}
    cells = [
        F.max_by(F.when(is_f[f], F.col("value")), F.when(is_f[f], F.col(S.INGEST_SEQ))).alias(f)
        for f in fields
    ]
    return feed.groupBy(*keys).agg(*cells)


def resample_yearly(wide: DataFrame, fields: list[str]) -> DataFrame:
    """Per (Ticker, calendar year) the row with the latest Date, stamped 31 December.

    The input has one row per (Ticker, Date), so every column's ``max_by`` on
    Date picks from the same row.
    """
    year = F.year(S.DATE).alias("__year")
    cells = [F.max_by(F.col(f), F.col(S.DATE)).alias(f) for f in fields]
    return wide.groupBy(S.TICKER, year).agg(*cells).select(
        S.TICKER,
        F.make_date(F.col("__year"), F.lit(12), F.lit(31)).alias(S.DATE),
        *fields,
    )


def restrict_feed(
    feed: DataFrame,
    fields: list[str],
    start: dt.date,
    end: dt.date,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Feed rows of the requested fields dated ``start``..``end`` inclusive.

    The date range and field list reach the Parquet scan as pushed filters;
    the universe is applied as a semi join.
    """
    out = feed.filter(F.col(S.DATE).between(F.lit(start), F.lit(end)) & F.col("field").isin(fields))
    if universe is not None:
        out = out.join(universe.select(S.TICKER), on=S.TICKER, how="left_semi")
    return out


def snapshot_as_of(feed: DataFrame, fields: list[str], on: dt.date) -> DataFrame:
    """Per Ticker, each field's latest non-missing value dated on or before ``on``.

    Ties on Date go to the largest ingest_seq; later missing revisions are
    ignored.  One row per Ticker having any feed row dated on or before ``on``.
    """
    rows = feed.filter(F.col(S.DATE) <= F.lit(on))
    order = F.struct(S.DATE, S.INGEST_SEQ)
    cells = []
    for f in fields:
        hit = (F.col("field") == f) & F.col("value").isNotNull()
        cells.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, order)).alias(f))
    return rows.groupBy(S.TICKER).agg(*cells)


def latest_known_values(feed: DataFrame) -> DataFrame:
    """Per (Ticker, field) the latest non-missing value and its date, over all dates."""
    order = F.struct(S.DATE, S.INGEST_SEQ)
    best = F.max_by(F.struct(F.col(S.DATE).alias("value_date"), F.col("value")), order).alias("__b")
    return (
        feed.filter(F.col("value").isNotNull())
        .groupBy(S.TICKER, "field")
        .agg(best)
        .select(S.TICKER, "field", "__b.value_date", "__b.value")
    )
