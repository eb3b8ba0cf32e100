"""Total orders over a whole table without funnelling it through one task.

``row_positions`` numbers rows 1..n in a given order.  A global
``row_number()`` window would move every row into a single partition; here
the table is range-partitioned on the sort keys, each partition is sorted on
its own, and a partition's first position is the running total of the row
counts of the partitions before it (one small aggregate with one row per
partition).

The tagged rows are checkpointed before they are counted and placed: range
partitioning samples its input to pick bounds, so two evaluations of the same
plan may cut the rows differently, and partition-local numbering is only
consistent when both uses read one materialised copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` sorted into range partitions and materialised, with ``__part`` and ``__local`` (row in it, from 0)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("__rid", F.monotonically_increasing_id()).withColumns(
        {
            "__part": F.shiftright(F.col("__rid"), ID_BITS),
            "__local": F.col("__rid").bitwiseAND(F.lit((1 << ID_BITS) - 1)),
        }
    )
    return tagged.drop("__rid").checkpoint()


def _with_offsets(tagged: DataFrame, size: Column) -> DataFrame:
    """Add ``__offset``: the total of ``size`` over the partitions before a row's own."""
    sizes = tagged.groupBy("__part").agg(size.alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    # One row per partition: a bounded table, safe to broadcast.
    return tagged.join(F.broadcast(offsets), on="__part", how="inner")


def row_positions(df: DataFrame, order: list[Column], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (a total order)."""
    placed = _with_offsets(_ranged(df, order, partitions), F.count(F.lit(1)))
    return placed.withColumn(out, F.col("__offset") + F.col("__local") + F.lit(1)).drop("__part", "__local", "__offset")


def running_totals(df: DataFrame, order: list[Column], weight: str, out: str = "total") -> DataFrame:
    """Add ``out`` = the sum of ``weight`` over all rows up to and including each row in ``order`` (a total order)."""
    inside = Window.partitionBy("__part").orderBy("__local")
    placed = _with_offsets(_ranged(df, order, None), F.sum(weight))
    return placed.withColumn(out, F.col("__offset") + F.sum(weight).over(inside)).drop("__part", "__local", "__offset")


def rank_by_score(df: DataFrame, score: str = "Score", tie_break: str = "Ticker") -> DataFrame:
    """All rows ordered by ``score`` descending, ties by ``tie_break``; no cut-off.

    A global sort (range-partitioned, no single-partition step); a caller's
    ``limit(k)`` on the result makes it a top-k report.
    """
    return df.orderBy(F.col(score).desc(), F.col(tie_break).asc())
