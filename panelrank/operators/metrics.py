"""Regression metrics and percentile intervals as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.operators.ordering import running_totals

BRACKET_ACCURACY = 10_000
SORTED_WHOLE = 100_000  # values of a group that are sorted without brackets


def r2_from(sse: Column, sst: Column, n: Column) -> Column:
    """1 - SSE/SST about the mean of the actuals.

    With a constant actual (SST = 0) it is 1 for a perfect fit and 0 otherwise;
    with fewer than two rows it is undefined (NULL).
    """
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def regression_metrics(
    df: DataFrame,
    actual: str = "actual",
    prediction: str = "prediction",
    by: list[str] | None = None,
) -> DataFrame:
    """RMSE and R^2 per group of ``by`` (or over all rows)."""
    by = by or []
    err = F.col(actual) - F.col(prediction)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(err * err).alias("__sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("__sst"),
    )
    n, sse, sst = F.col("__n"), F.col("__sse"), F.col("__sst")
    return agg.select(
        *by,
        F.sqrt(sse / n).alias("rmse"),
        r2_from(sse, sst, n).alias("r2"),
    )


def percentile_interval(
    df: DataFrame,
    value: str,
    by: list[str] | None = None,
    level: float = 0.95,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Lower and upper percentiles (2.5% and 97.5% for a 95% level) per group.

    Exact mode interpolates linearly at rank q(n-1); the approximate mode
    returns data values within ``n / accuracy`` ranks of the exact ones and
    keeps a bounded sketch per group instead of every distinct value.
    """
    by = by or []
    tail = (1.0 - level) / 2.0
    if not approximate:
        return exact_percentiles(df, value, {"lower": tail, "upper": 1.0 - tail}, by)
    q = F.percentile_approx(F.col(value), F.array(F.lit(tail), F.lit(1.0 - tail)), accuracy)
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(q.alias("__q"))
        .select(*by, F.col("__q")[0].alias("lower"), F.col("__q")[1].alias("upper"))
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    levels: dict[str, float],
    by: list[str] | None = None,
) -> DataFrame:
    """Exact percentiles (linear at rank q(n-1)) per group, without holding a group in one task.

    Equal values are counted before any sort, so a value that fills half the
    rows is one row.  Running totals over the sorted distinct values tell which
    ranks a value covers, and only the values at the two neighbouring ranks of
    each level are interpolated.  Returns the group keys and one column per
    named level; missing values are skipped.
    """
    keys = by or ["__all"]
    present = df.withColumn("__all", F.lit(0)).filter(F.col(value).isNotNull())
    counts = present.groupBy(*keys, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    placed = running_totals(counts, [F.col(k) for k in keys] + [F.col("__v")], "__c", out="__end")
    groups = placed.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(
        F.sum("__c").alias("__n"), F.min(F.col("__end") - F.col("__c")).alias("__before")
    )
    same = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    # One short row per model, column or feature of a report.
    within = placed.join(F.broadcast(groups), on=same, how="inner")
    end = F.col("__end") - F.col("__before")
    start = end - F.col("__c")
    picks = []
    for name, q in levels.items():
        rank = F.lit(q) * (F.col("__n") - F.lit(1))
        for side, at in (("lo", F.floor(rank)), ("hi", F.ceil(rank))):
            picks.append(F.max(F.when((start <= at) & (at < end), F.col("__v"))).alias(f"__{name}_{side}"))
        picks.append(F.max(rank - F.floor(rank)).alias(f"__{name}_f"))
    out = [
        (F.col(f"__{n}_lo") + F.col(f"__{n}_f") * (F.col(f"__{n}_hi") - F.col(f"__{n}_lo"))).alias(n)
        for n in levels
    ]
    return within.groupBy(*keys).agg(*picks).select(*(by or []), *out)


def distributed_percentile_interval(
    df: DataFrame,
    value: str,
    by: list[str] | None = None,
    level: float = 0.95,
) -> DataFrame:
    """Exact 2.5th/97.5th (for a 95% level) percentiles of very many values (``lower``, ``upper``).

    Approximate percentiles bracket each wanted rank first.  In large groups,
    values outside the brackets are then moved to the nearest bracket end, which
    keeps the order of all values and every value at a wanted rank.  Equal values
    are counted before they are sorted, so only those inside the brackets travel.
    """
    by = by or []
    tail = (1.0 - level) / 2.0
    levels = {"lower": tail, "upper": 1.0 - tail}
    # The sketch is off by at most one part in BRACKET_ACCURACY of the ranks; the brackets leave three.
    ends = [min(1.0, max(0.0, q + side * 3.0 / BRACKET_ACCURACY)) for q in levels.values() for side in (-1, 1)]
    brackets = df.filter(F.col(value).isNotNull()).groupBy(*[F.col(k).alias(f"__g{i}") for i, k in enumerate(by)]).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.percentile_approx(F.col(value).cast("double"), F.array(*[F.lit(e) for e in ends]), BRACKET_ACCURACY).alias("__ends"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"__g{i}")) for i, k in enumerate(by)]
    # One short row per group.
    near = df.join(F.broadcast(brackets), on=same or F.lit(True), how="inner")
    v, end = F.col(value), [F.get(F.col("__ends"), F.lit(i)) for i in range(4)]
    moved = (
        F.when(v.isNull() | (F.col("__rows") <= SORTED_WHOLE), v)
        .when(v <= end[1], F.greatest(v, end[0]))
        .when(v >= end[2], F.least(v, end[3]))
        .otherwise(end[1])
    )
    return exact_percentiles(near.select(*by, moved.alias(value)), value, levels, by)
