"""Panel cleaning: deduplication, interpolation, imputation and missing-value audits.

Design notes for large inputs
-----------------------------
* Deduplication is an aggregate, not a window: a key that holds a third of all
  rows (for example a group of redelivered copies) is collapsed by the partial,
  map-side aggregation before anything is shuffled.
* Interpolation is a per-security window.  After deduplication a security has at
  most one row per date, so a window group is bounded by the calendar (a few
  thousand rows for daily data), whatever the size of the table.
* Per-date means have one row per distinct date, which the calendar bounds, so
  they are broadcast and the panel is never shuffled on ``Date``: a window or a
  shuffle join by date would put a whole cross-section into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrank import schema as S


def dedupe_keep_last(
    df: DataFrame,
    keys: list[str] | None = None,
    order_col: str = S.INGEST_SEQ,
) -> DataFrame:
    """Keep, per key, the whole row with the largest ``order_col``.

    Missing cells of the winning row are kept (a later delivery with a missing
    value overrides an earlier value).  Rows equal in ``order_col`` are copies,
    so exact repeats give one row.  Column order is preserved.

    Each column is taken with its own ``max_by`` on the same ordering: as rows
    that tie on the ordering are copies, the columns all come from one row, and
    fixed-width buffers keep the aggregate a (code-generated) hash aggregate.
    """
    keys = keys or S.PANEL_KEYS
    payload = [c for c in df.columns if c not in keys]
    order = F.col(order_col) if order_col in df.columns else F.lit(0)
    cells = [
        (F.max(order) if c == order_col else F.max_by(F.col(c), order)).alias(c) for c in payload
    ]
    return df.groupBy(*keys).agg(*cells).select(*df.columns)


def interpolate_linear(
    df: DataFrame,
    columns: list[str],
    by: str | list[str] = S.TICKER,
    order_by: str = S.DATE,
) -> DataFrame:
    """Fill gaps of each series linearly by row position.

    Between known values ``a`` (row i) and ``b`` (row j) the gap at row t gets
    ``a + (b - a) * (t - i) / (j - i)``; after the last known value the last
    value is carried forward; before the first known value the cell stays
    missing.  Known values are unchanged.

    Both neighbours come from running frames (one ascending, one descending),
    so each row is touched a constant number of times.
    """
    up = Window.partitionBy(by).orderBy(F.col(order_by).asc())
    up_run = up.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down_run = (
        Window.partitionBy(by)
        .orderBy(F.col(order_by).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pos = "__pos"
    out = df.withColumn(pos, F.row_number().over(up))
    helpers: dict[str, Column] = {}
    for i, c in enumerate(columns):
        # The nearest known (position, value) on each side, one window function per side.
        known = F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v")))
        helpers[f"__prev{i}"] = F.last(known, ignorenulls=True).over(up_run)
        helpers[f"__next{i}"] = F.last(known, ignorenulls=True).over(down_run)
    out = out.withColumns(helpers)
    filled: dict[str, Column] = {}
    for i, c in enumerate(columns):
        prev, nxt = F.col(f"__prev{i}"), F.col(f"__next{i}")
        a, ia, b, jb = prev["v"], prev["p"], nxt["v"], nxt["p"]
        t = F.col(pos)
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(prev.isNull(), F.lit(None))
            .when(nxt.isNull(), a)
            .otherwise(a + (b - a) * (t - ia) / (jb - ia))
        )
    return out.withColumns(filled).select(*df.columns)


def group_means(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """One row per group with the mean of each column over its present values."""
    return df.groupBy(*by).agg(*[F.avg(c).alias(f"__mean_{i}") for i, c in enumerate(columns)])


def join_group_stats(df: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Add one-row-per-group ``stats`` to ``df``.

    Groups made of dates alone are few, whatever the table's size, so their
    statistics are broadcast.  For other keys the join is left to adaptive
    execution, which measures the statistics first.
    """
    if all(isinstance(df.schema[c].dataType, T.DateType) for c in by):
        stats = F.broadcast(stats)
    return df.join(stats, on=by, how="left")


def impute_group_mean(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Fill each missing cell with that column's mean over rows of the same group.

    A group in which no row has a value stays missing.
    """
    by = by or [S.DATE]
    means = group_means(df, columns, by)
    joined = join_group_stats(df, means, by)
    filled = {c: F.coalesce(F.col(c), F.col(f"__mean_{i}")) for i, c in enumerate(columns)}
    return joined.withColumns(filled).select(*df.columns)


def column_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Whole-table means of ``columns`` as Python numbers (one row, one job)."""
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_global_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each missing cell with its column's mean over the whole frame.

    The means are one small aggregate brought to the driver and applied as
    literals, so the frame itself is never joined or shuffled.
    """
    means = column_means(df, columns)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(means[c]).cast("double")) for c in columns}
    )


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep only rows with a value in every column (or in every listed column)."""
    return df.na.drop(how="any", subset=columns)


def null_audit(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing-value count per column, only for columns that have any."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "missing")
    return long.filter(F.col("missing") > 0).select(
        "column_name", F.col("missing").cast("bigint").alias("missing")
    )


def coverage_by_group(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """Per group and column: rows, rows with a value, and their ratio.

    One partially aggregated ``groupBy`` counts every column at once; the wide
    result (one row per group) is then turned into (group, field) rows.
    """
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("securities"), *[F.count(c).alias(f"__n{i}") for i, c in enumerate(columns)]
    )
    long = counts.select(
        *by,
        "securities",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"__n{i}").alias("delivered")) for i, c in enumerate(columns)])
        ).alias("__c"),
    )
    return long.select(
        *by,
        F.col("__c.field").alias("field"),
        F.col("securities").cast("bigint").alias("securities"),
        F.col("__c.delivered").cast("bigint").alias("delivered"),
        (F.col("__c.delivered") / F.col("securities")).alias("coverage"),
    )
