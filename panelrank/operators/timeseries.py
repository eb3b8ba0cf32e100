"""Per-security time-series steps: returns, momentum and forward labels.

Offsets count rows, not years: a security that skips a year compares the two
rows on either side of the gap.  Every step is a window partitioned by the
security and ordered by date; windows over the same partitioning share one
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelrank import schema as S


def series_window(by: str | list[str] = S.TICKER, order_by: str = S.DATE) -> WindowSpec:
    return Window.partitionBy(by).orderBy(order_by)


def forward_return_col(price: str = "PX_LAST", w: WindowSpec | None = None) -> Column:
    """next price / price - 1; NULL on the last row or for a zero price."""
    w = w or series_window()
    return F.try_divide(F.lead(price).over(w), F.col(price)) - F.lit(1.0)


def forward_return(df: DataFrame, price: str = "PX_LAST", out: str = "ForwardReturn") -> DataFrame:
    return df.withColumn(out, forward_return_col(price))


def period_return(df: DataFrame, price: str = "PX_LAST", out: str = "PeriodReturn") -> DataFrame:
    """Return since the previous row, missing prices first carried forward.

    ``p`` is the latest present price at or before the row; the return is
    ``p / previous p - 1``, missing on the first row, where ``p`` is missing or
    where the previous ``p`` is zero.
    """
    w = series_window()
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = "__p"
    return (
        df.withColumn(p, F.last(price, ignorenulls=True).over(run))
        .withColumn(out, F.try_divide(F.col(p), F.lag(p).over(w)) - F.lit(1.0))
        .drop(p)
    )


def momentum(df: DataFrame, source: str = "ForwardReturn", out: str = "Momentum") -> DataFrame:
    """The previous row's forward return: the trailing return of the security."""
    return df.withColumn(out, F.lag(source).over(series_window()))


def forward_value(df: DataFrame, column: str = "IS_EPS", out: str = "ForwardEPS") -> DataFrame:
    """Next row's value of ``column`` (next period's earnings per share by default)."""
    return df.withColumn(out, F.lead(column).over(series_window()))
