"""Small inspection helpers: shape, preview and as-of date handling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("int")
    )


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, not a sample)."""
    return df.orderBy(*order_by).limit(n)


def parse_as_of(text: str | None) -> dt.date:
    """A ``YYYYMMDD`` as-of date; today when none is given."""
    if not text:
        return dt.date.today()
    return dt.datetime.strptime(text, "%Y%m%d").date()


def as_of_column(col: str | Column) -> Column:
    """Parse a ``yyyyMMdd`` text column to a date (NULL when it does not parse)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, "yyyyMMdd")


def format_as_of(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyyMMdd")
