"""Winsorising: clip columns to whole-table quantiles.

The exact mode interpolates linearly at rank q(n-1) over a distributed sort
(see ``metrics.exact_percentiles``).  The approximate mode uses
``percentile_approx`` with a rank error of at most ``n / accuracy``.
Bounds are brought to the driver (two numbers per column) and applied as
literals, so the rows are never joined or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.operators.metrics import exact_percentiles


def quantile_bounds(
    df: DataFrame,
    columns: list[str],
    lower: float,
    upper: float,
    approximate: bool = False,
    accuracy: int = 10000,
) -> dict[str, tuple[float | None, float | None]]:
    """Per column, the (lower, upper) quantiles; (None, None) for a column with no values.

    Exact bounds are interpolated percentiles computed on the columns stacked
    into (column, value) rows, so one aggregate (or, for columns too long for
    one task's memory, one distributed sort) serves every column.
    """
    if approximate:
        levels = F.array(F.lit(lower), F.lit(upper))
        row = df.agg(*[F.percentile_approx(c, levels, accuracy).alias(c) for c in columns]).first()
        return {c: (row[c][0], row[c][1]) if row[c] else (None, None) for c in columns}
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
        .alias("__c")
    ).select("__c.column", "__c.value")
    rows = exact_percentiles(long, "value", {"lo": lower, "hi": upper}, by=["column"]).collect()
    found = {r["column"]: (r["lo"], r["hi"]) for r in rows}
    return {c: found.get(c, (None, None)) for c in columns}


def clip_to_bounds(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Values below lo become lo, above hi become hi; missing stays missing."""
    exprs = {}
    for c, (lo, hi) in bounds.items():
        if lo is None or hi is None:
            continue
        col = F.col(c)
        exprs[c] = F.when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col)
    return df.withColumns(exprs) if exprs else df


def winsorize(
    df: DataFrame,
    columns: list[str],
    lower: float = 0.01,
    upper: float = 0.99,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Clip each column separately to its own ``lower`` and ``upper`` quantiles."""
    return clip_to_bounds(df, quantile_bounds(df, columns, lower, upper, approximate, accuracy))


def numeric_columns(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, minus ``exclude``."""
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
