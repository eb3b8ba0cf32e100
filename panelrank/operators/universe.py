"""Universes: index members as of a date or per year, watchlists and exclusions.

Membership and watchlists are small compared with the feed, but nothing here
assumes it: yearly membership is derived by expanding each spell into the years
it covers (a map, no join), and universes meet the feed through semi joins that
adaptive execution may broadcast once it has measured them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank import schema as S
from panelrank.functions.columns import qualified_symbol, vendor_ticker


def normalize_tickers(membership: DataFrame) -> DataFrame:
    """Every membership row with its member rewritten to the vendor ticker form."""
    return membership.withColumn(S.TICKER, vendor_ticker("member"))


def _active_on(d: F.Column) -> F.Column:
    return (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))


def members_as_of(membership: DataFrame, index_name: str, on: dt.date) -> DataFrame:
    """Distinct vendor tickers of ``index_name`` members on date ``on``."""
    d = F.lit(on)
    return (
        membership.filter((F.col("index_name") == index_name) & _active_on(d))
        .select(vendor_ticker("member").alias(S.TICKER))
        .distinct()
    )


def members_by_year(
    membership: DataFrame,
    index_name: str,
    first_year: int,
    last_year: int,
    month: int = 1,
    day: int = 5,
) -> DataFrame:
    """Distinct (year, Ticker) for members on ``month``/``day`` of each year in range.

    Each spell is expanded into the candidate years it overlaps and the exact
    date test is applied per year, so no range join is needed.
    """
    spell_end_year = F.coalesce(F.year("valid_to"), F.lit(last_year))
    lo = F.greatest(F.year("valid_from"), F.lit(first_year))
    hi = F.least(spell_end_year, F.lit(last_year))
    years = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    expanded = membership.filter(F.col("index_name") == index_name).withColumn("year", F.explode(years))
    on = F.make_date(F.col("year"), F.lit(month), F.lit(day))
    return (
        expanded.filter(_active_on(on))
        .select(F.col("year").cast("int").alias("year"), vendor_ticker("member").alias(S.TICKER))
        .distinct()
    )


def membership_turnover(members: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per year, members on the year's list and how many joined or left since the year before.

    ``members`` holds (year, Ticker) lists such as ``members_by_year`` gives.
    Each list is compared with the previous year's by one full outer join on
    (year, Ticker) against the lists shifted a year forward, then counted per
    year.  Every year from ``first_year + 1`` to ``last_year`` gets a row, with
    zeros when a list is empty.
    """
    now = members.select("year", S.TICKER, F.lit(True).alias("__now"))
    before = members.select((F.col("year") + 1).alias("year"), S.TICKER, F.lit(True).alias("__before"))
    paired = now.join(before, on=["year", S.TICKER], how="full_outer").filter(
        F.col("year").between(first_year + 1, last_year)
    )
    is_now, was_before = F.col("__now").isNotNull(), F.col("__before").isNotNull()
    counts = paired.groupBy("year").agg(
        F.count_if(is_now).alias("members"),
        F.count_if(is_now & ~was_before).alias("added"),
        F.count_if(was_before & ~is_now).alias("removed"),
    )
    years = members.sparkSession.range(first_year + 1, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return years.join(counts, on="year", how="left").select(
        "year", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("members", "added", "removed")]
    )


def watchlist_tickers(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct vendor tickers from watchlist text lines; blank lines are skipped."""
    return lines.select(qualified_symbol(column).alias(S.TICKER)).filter(F.col(S.TICKER).isNotNull()).distinct()


def build_universe(*universes: DataFrame) -> DataFrame:
    """Distinct union of ticker frames (exact text comparison)."""
    out = universes[0].select(S.TICKER)
    for u in universes[1:]:
        out = out.unionByName(u.select(S.TICKER))
    return out.distinct()


def drop_failed(universe: DataFrame, fetch_errors: DataFrame) -> DataFrame:
    """Universe tickers with no vendor error of any kind."""
    return universe.join(fetch_errors.select(S.TICKER), on=S.TICKER, how="left_anti")
