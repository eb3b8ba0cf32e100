"""Cross-sectional statistics: z-scores within a date or over a whole snapshot.

The z-score fills a missing value with the group mean *before* measuring the
spread, so a group of N rows of which k have a value and whose mean is m has

    sd = sqrt(var_pop(x) * k / (N - 1))

and z = (x - m) / sd; z is exactly 0 when sd is 0 (and for every filled cell),
and NULL when N = 1 or k = 0.  Every column is standardised from one fused
aggregate, so a table with twelve columns still costs a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank import schema as S
from panelrank.operators.cleaning import join_group_stats


def _stats_aggs(columns: list[str]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"__k{i}"),
            F.avg(c).alias(f"__m{i}"),
            F.var_pop(c).alias(f"__v{i}"),
        ]
    return aggs


def _z(x: Column, n: Column, k: Column, m: Column, v: Column) -> Column:
    sd = F.sqrt(F.try_divide(v * k, n - F.lit(1)))
    return (
        F.when((n <= 1) | (k == 0), F.lit(None).cast("double"))
        .when(sd == 0, F.lit(0.0))
        .otherwise(F.coalesce(F.try_divide(x - m, sd), F.lit(0.0)))
    )


def zscore_by_group(
    df: DataFrame,
    columns: list[str],
    by: list[str] | None = None,
    suffix: str = S.NORM_SUFFIX,
) -> DataFrame:
    """Add ``<column><suffix>`` z-scores computed within each group of ``by``.

    The statistics are one row per group, joined back on the group keys (see
    ``join_group_stats``).
    """
    by = by or [S.DATE]
    stats = df.groupBy(*by).agg(*_stats_aggs(columns))
    joined = join_group_stats(df, stats, by)
    n = F.col("__n")
    out = {
        f"{c}{suffix}": _z(F.col(c), n, F.col(f"__k{i}"), F.col(f"__m{i}"), F.col(f"__v{i}"))
        for i, c in enumerate(columns)
    }
    return joined.withColumns(out).select(*df.columns, *out.keys())


def zscore_global(df: DataFrame, columns: list[str], suffix: str = S.NORM_SUFFIX) -> DataFrame:
    """Add ``<column><suffix>`` z-scores over the whole frame, from its own statistics.

    The statistics are a single aggregate row (3 numbers per column) brought to
    the driver and applied as literals: no join and no shuffle of the rows.
    """
    row = df.agg(*_stats_aggs(columns)).first()
    n = F.lit(row["__n"]).cast("long")
    out = {}
    for i, c in enumerate(columns):
        k = F.lit(row[f"__k{i}"]).cast("long")
        m = F.lit(row[f"__m{i}"]).cast("double")
        v = F.lit(row[f"__v{i}"]).cast("double")
        out[f"{c}{suffix}"] = _z(F.col(c), n, k, m, v)
    return df.withColumns(out)
