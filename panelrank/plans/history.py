"""Jobs over the saved panel and the vendor feed.

Each job takes the session and the folder that holds the tables, reads what it
needs and returns a DataFrame; jobs that publish a table take an output path
(by default a fresh folder under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank import schema as S
from panelrank.operators.cleaning import (
    coverage_by_group,
    dedupe_keep_last,
    drop_incomplete,
    impute_global_mean,
    impute_group_mean,
    interpolate_linear,
    null_audit,
)
from panelrank.operators.cross_section import zscore_by_group, zscore_global
from panelrank.operators.feed import (
    latest_deliveries,
    resample_yearly,
    restrict_feed,
    snapshot_as_of,
    widen_fields,
)
from panelrank.operators.ordering import row_positions
from panelrank.operators.timeseries import forward_return, forward_value, momentum, period_return
from panelrank.operators.universe import members_as_of, members_by_year, membership_turnover, normalize_tickers
from panelrank.operators.winsorize import winsorize
from panelrank.plans.panel import clean_panel
from panelrank.plans.snapshot import DEFAULT_SNAPSHOT_DATE
from panelrank.plans.training import labelled_returns
from panelrank.session import work_path
from panelrank.sources import files, versioned
from panelrank.sources.tables import read_membership, read_observations, read_raw_panel
from panelrank.functions.columns import factor_columns, log_return

# History window of the gathered panel: index members on 5 January of the last
# year, feed dates from 1 January of the first year to 1 January of the last.
HISTORY_FIRST_YEAR = 2010
HISTORY_LAST_YEAR = 2020


def history_dates(first_year: int, last_year: int) -> tuple[dt.date, dt.date]:
    return dt.date(first_year, 1, 1), dt.date(last_year, 1, 1)


# ---------------------------------------------------------------- raw panel steps


def deduplicated_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (Date, Ticker) of the raw panel, the whole most recently delivered row."""
    return dedupe_keep_last(read_raw_panel(spark, data_dir))


def interpolated_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated raw panel with each security's gaps filled by row position."""
    return interpolate_linear(deduplicated_raw_panel(spark, data_dir), S.PANEL_FIELDS)


def date_mean_imputed_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated raw panel with missing cells filled by the same date's mean."""
    return impute_group_mean(deduplicated_raw_panel(spark, data_dir), S.PANEL_FIELDS, [S.DATE])


def complete_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated raw-panel rows with a value in every column."""
    return drop_incomplete(deduplicated_raw_panel(spark, data_dir))


def raw_panel_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value count per raw-panel field (repeats included), fields with any only."""
    return null_audit(read_raw_panel(spark, data_dir), S.PANEL_FIELDS)


def raw_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed quality before any filling: per date and field, the share of securities with a value.

    Counts the most recent delivery per (Date, Ticker), so a revision to a
    missing value counts as missing; NaN and infinities are missing.
    """
    return coverage_by_group(deduplicated_raw_panel(spark, data_dir), S.PANEL_FIELDS, [S.DATE])


def raw_panel_date_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field of the deduplicated raw panel standardised within its date."""
    z = zscore_by_group(deduplicated_raw_panel(spark, data_dir), S.PANEL_FIELDS, [S.DATE])
    return z.select(*S.PANEL_KEYS, *[f + S.NORM_SUFFIX for f in S.PANEL_FIELDS])


def winsorized_pe_ratio(spark: SparkSession, data_dir: str, column: str = "PE_RATIO") -> DataFrame:
    """One column of the deduplicated raw panel clipped to its 1st and 99th percentiles."""
    df = deduplicated_raw_panel(spark, data_dir).select(*S.PANEL_KEYS, column)
    return winsorize(df, [column], 0.01, 0.99)


def raw_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security, return since the previous row with missing prices carried forward."""
    df = period_return(deduplicated_raw_panel(spark, data_dir).select(*S.PANEL_KEYS, "PX_LAST"))
    return df.select(*S.PANEL_KEYS, "PeriodReturn")


# ---------------------------------------------------------------- clean panel steps


def clean_panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel computed from the raw panel (not written)."""
    return clean_panel(read_raw_panel(spark, data_dir))


def clean_panel_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the raw panel and write it as Parquet (replacing an earlier output).

    Returns the written table read back.
    """
    out = out or work_path(spark, "clean_panel")
    clean_panel_frame(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.schema(S.PANEL_SCHEMA).parquet(out)


def winsorized_clean_panel(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Every field of the clean panel clipped to its own 1st and 99th percentiles."""
    clean = clean_panel_frame(spark, data_dir).checkpoint()
    return winsorize(clean, S.PANEL_FIELDS, 0.01, 0.99, approximate=approximate)


def approx_winsorized_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``winsorized_clean_panel`` with approximate percentiles (bounded memory)."""
    return winsorized_clean_panel(spark, data_dir, approximate=True)


def sorted_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel numbered by Date ascending, then Ticker descending."""
    clean = clean_panel_frame(spark, data_dir)
    ranked = row_positions(clean, [F.col(S.DATE).asc(), F.col(S.TICKER).desc()], out="position")
    return ranked.select(F.col("position").cast("bigint"), *S.PANEL_KEYS, *S.PANEL_FIELDS)


def clean_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel with each row's forward return (next price / price - 1)."""
    return forward_return(clean_panel_frame(spark, data_dir))


def labelled_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-panel rows that have a forward return."""
    return labelled_returns(clean_panel_frame(spark, data_dir))


def clean_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing return: the previous labelled row's forward return, per security."""
    df = momentum(labelled_returns(clean_panel_frame(spark, data_dir)))
    return df.select(*S.PANEL_KEYS, "ForwardReturn", "Momentum")


def clean_forward_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next period's earnings per share per security (missing on the last row)."""
    df = forward_value(clean_panel_frame(spark, data_dir), "IS_EPS", "ForwardEPS")
    return df.select(*S.PANEL_KEYS, "IS_EPS", "ForwardEPS")


def clean_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward log returns ln(1 + r) of the labelled clean-panel rows."""
    df = labelled_returns(clean_panel_frame(spark, data_dir))
    return df.select(*S.PANEL_KEYS, "ForwardReturn", log_return("ForwardReturn").alias("LogReturn"))


def clean_factor_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, value, profitability and cash-flow factors of the clean panel."""
    df = clean_panel_frame(spark, data_dir).withColumns(factor_columns())
    return df.select(*S.PANEL_KEYS, "Size", "Value", "ROE", "FCF")


def write_clean_panel_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the clean panel as a CSV folder with a header; return it read back."""
    out = out or work_path(spark, "clean_panel_csv")
    files.write_csv_panel(clean_panel_frame(spark, data_dir), out)
    return files.read_csv_panel(spark, out, S.PANEL_SCHEMA)


def raw_panel_csv_round_trip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the raw panel as CSV and read it back under its explicit schema."""
    out = out or work_path(spark, "raw_panel_csv")
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/raw_panel.parquet").select(*S.RAW_PANEL_SCHEMA.names)
    files.write_csv_panel(raw, out)
    return files.read_csv_panel(spark, out, S.RAW_PANEL_SCHEMA)


# ---------------------------------------------------------------- membership


def normalized_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every membership row with its member rewritten to the vendor ticker form."""
    return normalize_tickers(read_membership(spark, data_dir))


def index_members(
    spark: SparkSession,
    data_dir: str,
    index_name: str = S.DEFAULT_INDEX,
    on: dt.date = dt.date(HISTORY_LAST_YEAR, 1, 5),
) -> DataFrame:
    """Members of an index on a date (5 January of the history's last year by default)."""
    return members_as_of(read_membership(spark, data_dir), index_name, on)


def index_members_by_year(
    spark: SparkSession,
    data_dir: str,
    index_name: str = S.DEFAULT_INDEX,
    first_year: int = HISTORY_FIRST_YEAR,
    last_year: int = HISTORY_LAST_YEAR,
) -> DataFrame:
    """Members of an index on 5 January of each year in range, one row per (year, Ticker)."""
    return members_by_year(read_membership(spark, data_dir), index_name, first_year, last_year)


def index_turnover(
    spark: SparkSession,
    data_dir: str,
    index_name: str = S.DEFAULT_INDEX,
    first_year: int = HISTORY_FIRST_YEAR,
    last_year: int = HISTORY_LAST_YEAR,
) -> DataFrame:
    """Per year, the index's 5 January members and how many were added or removed since the year before.

    A panel built from today's members misses every security counted as
    removed here; the counts size that survivorship bias.
    """
    members = members_by_year(read_membership(spark, data_dir), index_name, first_year, last_year)
    return membership_turnover(members, first_year, last_year)


# ---------------------------------------------------------------- vendor feed


def widened_feed(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    """The whole feed as one row per (Ticker, Date) with a column per snapshot field."""
    fields = fields or S.SNAPSHOT_FIELDS
    return widen_fields(read_observations(spark, data_dir), fields)


def yearly_feed(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    """The widened feed reduced to one row per security and calendar year (31 December)."""
    fields = fields or S.SNAPSHOT_FIELDS
    return resample_yearly(widened_feed(spark, data_dir, fields), fields)


def history_extract(
    spark: SparkSession,
    data_dir: str,
    index_name: str = S.DEFAULT_INDEX,
    first_year: int = HISTORY_FIRST_YEAR,
    last_year: int = HISTORY_LAST_YEAR,
    fields: list[str] | None = None,
) -> DataFrame:
    """Latest delivery per (Ticker, Date, field) for the index's current members.

    Universe: members on 5 January of ``last_year``; dates from 1 January of
    ``first_year`` to 1 January of ``last_year`` inclusive; the panel fields.
    """
    fields = fields or S.PANEL_FIELDS
    universe = index_members(spark, data_dir, index_name, dt.date(last_year, 1, 5))
    start, end = history_dates(first_year, last_year)
    feed = restrict_feed(read_observations(spark, data_dir), fields, start, end, universe)
    return latest_deliveries(feed)


def raw_extract(
    spark: SparkSession,
    data_dir: str,
    index_name: str = S.DEFAULT_INDEX,
    first_year: int = HISTORY_FIRST_YEAR,
    last_year: int = HISTORY_LAST_YEAR,
    fields: list[str] | None = None,
) -> DataFrame:
    """The yearly raw extract: widened history, one row per security and year."""
    fields = fields or S.PANEL_FIELDS
    universe = index_members(spark, data_dir, index_name, dt.date(last_year, 1, 5))
    start, end = history_dates(first_year, last_year)
    feed = restrict_feed(read_observations(spark, data_dir), fields, start, end, universe)
    yearly = resample_yearly(widen_fields(feed, fields), fields)
    return yearly.select(*S.PANEL_KEYS, *fields)


def point_in_time_extract(
    spark: SparkSession,
    data_dir: str,
    index_name: str = S.DEFAULT_INDEX,
    first_year: int = HISTORY_FIRST_YEAR,
    last_year: int = HISTORY_LAST_YEAR - 1,
    fields: list[str] | None = None,
) -> DataFrame:
    """The yearly extract where year Y keeps only that year's own index members.

    A security appears for year Y only if it was a member on 5 January of Y,
    which removes the survivorship bias of using today's members throughout.
    Membership is applied to the feed rows (per security and year) before
    widening, so non-members' rows are never reshaped.
    """
    fields = fields or S.PANEL_FIELDS
    yearly_members = index_members_by_year(spark, data_dir, index_name, first_year, last_year)
    start, end = history_dates(first_year, last_year + 1)
    feed = restrict_feed(read_observations(spark, data_dir), fields, start, end)
    feed = feed.withColumn("year", F.year(S.DATE)).join(yearly_members, on=["year", S.TICKER], how="left_semi")
    yearly = resample_yearly(widen_fields(feed.drop("year"), fields), fields)
    return yearly.select(*S.PANEL_KEYS, *fields)


def saved_raw_extract(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The saved raw extract at ``path`` if complete; otherwise build, save and read it.

    ``path`` holds committed versions (see ``sources.versioned``): a complete
    extract is returned as stored whatever is asked for, so reruns never read
    the feed.  A version without its commit marker (an interrupted write) is
    ignored, left in place, and the extract is rebuilt as a higher version.
    """
    path = path or work_path(spark, "raw_extract")
    stored = versioned.read_latest(spark, path)
    if stored is None:
        versioned.write_version(raw_extract(spark, data_dir), path)
        stored = versioned.read_latest(spark, path)
    return stored


def gather_history(
    spark: SparkSession,
    data_dir: str,
    extract_path: str | None = None,
    clean_path: str | None = None,
) -> DataFrame:
    """Gather the index's history from the feed, save the raw extract, save the clean panel."""
    extract = saved_raw_extract(spark, data_dir, extract_path)
    clean_path = clean_path or work_path(spark, "gathered_clean_panel")
    clean_panel(extract).write.mode("overwrite").parquet(clean_path)
    return spark.read.schema(S.PANEL_SCHEMA).parquet(clean_path)


# ---------------------------------------------------------------- snapshot values


def snapshot_values(spark: SparkSession, data_dir: str, on: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Latest non-missing value of each snapshot field on or before ``on``, for every security."""
    return snapshot_as_of(read_observations(spark, data_dir), S.SNAPSHOT_FIELDS, on)


def imputed_snapshot_values(spark: SparkSession, data_dir: str, on: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """``snapshot_values`` with each gap filled by its column's mean over all securities."""
    values = snapshot_values(spark, data_dir, on).checkpoint()
    return impute_global_mean(values, S.SNAPSHOT_FIELDS)


def snapshot_value_zscores(spark: SparkSession, data_dir: str, on: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Each snapshot field standardised over all securities with the snapshot's own statistics."""
    values = snapshot_values(spark, data_dir, on).checkpoint()
    z = zscore_global(values, S.SNAPSHOT_FIELDS)
    return z.select(S.TICKER, *[f + S.NORM_SUFFIX for f in S.SNAPSHOT_FIELDS])
