"""Readers for the project's tables.

Each reader selects its columns explicitly (so the Parquet scan reads only
those) and turns NaN and +/-infinity into NULL right after the scan: Spark's
``avg`` and ``var_pop`` would otherwise be poisoned by a single NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank import schema as S
from panelrank.functions.columns import finite_or_null


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def sanitize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN and infinities by NULL in the given double columns."""
    return df.withColumns({c: finite_or_null(c) for c in columns})


def read_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved yearly panel extract: one row per delivered (Date, Ticker)."""
    cols = [S.DATE, S.TICKER] + S.PANEL_FIELDS + [S.INGEST_SEQ]
    df = spark.read.schema(S.RAW_PANEL_SCHEMA).parquet(table_path(data_dir, "raw_panel")).select(*cols)
    return sanitize(df, S.PANEL_FIELDS)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long vendor feed: one row per delivered (Ticker, Date, field) value."""
    df = spark.read.schema(S.OBSERVATIONS_SCHEMA).parquet(table_path(data_dir, "observations")).select(
        S.TICKER, S.DATE, "field", "value", S.INGEST_SEQ
    )
    return sanitize(df, ["value"])


def read_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index membership spells, end date exclusive and NULL while open."""
    return spark.read.schema(S.MEMBERSHIP_SCHEMA).parquet(table_path(data_dir, "membership")).select(
        "index_name", "member", "valid_from", "valid_to"
    )


def read_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor errors of the latest request (a NULL field means the whole security failed)."""
    return (
        spark.read.schema(S.FETCH_ERRORS_SCHEMA)
        .parquet(table_path(data_dir, "fetch_errors"))
        .select(S.TICKER, "field", "message")
    )


def read_watchlist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-kept watchlist stored as a table of text lines (column ``line``)."""
    return spark.read.schema("line string").parquet(table_path(data_dir, "watchlist")).select(F.col("line"))


def read_watchlist_text(spark: SparkSession, path: str) -> DataFrame:
    """A watchlist kept as a plain text file, one symbol per line (column ``line``).

    A missing file is an empty watchlist, not an error.
    """
    from panelrank.sources.files import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], "line string")
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist table of ``data_dir``; an absent watchlist gives no lines."""
    from panelrank.sources.files import path_exists

    path = table_path(data_dir, "watchlist")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "line string")
    return read_watchlist_table(spark, data_dir)
