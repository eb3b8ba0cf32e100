"""Training tables for the return model and the earnings model.

Both start from the clean panel.  The order of the steps matters and is kept:

1. per security, the forward return (and for the earnings model the next
   period's EPS) is taken before any row is dropped;
2. rows without a label are dropped, so a security's last row never enters a
   date's statistics;
3. momentum is the previous *remaining* row's forward return;
4. all per-date z-scores come from one fused aggregate over the remaining rows;
5. rows with any missing column are dropped last, so a security's first row
   counts in its date's statistics but is not trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrank import schema as S
from panelrank.functions.columns import factor_columns, log_return
from panelrank.operators.cross_section import zscore_by_group
from panelrank.operators.timeseries import forward_return_col, series_window

RETURN_TABLE_COLUMNS = (
    S.PANEL_KEYS
    + S.PANEL_FIELDS
    + ["ForwardReturn", "LogReturn", "LogReturnNorm"]
    + S.FACTORS
    + S.NORM_FEATURES
)

EPS_TABLE_COLUMNS = (
    S.PANEL_KEYS
    + S.PANEL_FIELDS
    + ["ForwardReturn", "ForwardEPS", "LogReturn", "LogReturnNorm", "ForwardEPSNorm"]
    + S.FACTORS
)


def labelled_returns(clean: DataFrame, with_forward_eps: bool = False, view: list[str] | None = None) -> DataFrame:
    """Forward return (and optionally forward EPS) per security; unlabelled rows dropped."""
    w = series_window([*(view or []), S.TICKER])
    cols = {"ForwardReturn": forward_return_col("PX_LAST", w)}
    if with_forward_eps:
        cols["ForwardEPS"] = F.lead("IS_EPS").over(w)
    df = clean.withColumns(cols)
    labels = list(cols)
    return df.na.drop(subset=labels)


def with_factors(df: DataFrame, view: list[str] | None = None) -> DataFrame:
    """Add LogReturn, Momentum (trailing return) and the four balance-sheet factors."""
    w = series_window([*(view or []), S.TICKER])
    return df.withColumn("LogReturn", log_return("ForwardReturn")).withColumns(
        {"Momentum": F.lag("ForwardReturn").over(w), **factor_columns()}
    )


def return_training_table(clean: DataFrame, view: list[str] | None = None) -> DataFrame:
    """Clean panel -> z-scored features and the normalised log-return label (32 columns).

    ``view`` names columns that tell apart several panels kept in one table.
    """
    view = view or []
    df = with_factors(labelled_returns(clean, view=view), view)
    df = zscore_by_group(df, ["LogReturn"] + S.FEATURES, [*view, S.DATE])
    return df.select(*view, *RETURN_TABLE_COLUMNS).na.drop()


def latest_features(clean: DataFrame, view: list[str] | None = None) -> DataFrame:
    """Per security, the features of its last clean row, defined as in the training table.

    That row has no label.  Momentum is the return up to it, z-scores are taken
    per date over these last rows, and rows missing a feature are dropped.
    Returns the panel keys, ``PX_LAST`` and the normalised features.
    """
    view = view or []
    w = series_window([*view, S.TICKER])
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    df = clean.withColumns({"ForwardReturn": forward_return_col("PX_LAST", w), "__next": F.lead(S.DATE).over(w)})
    df = df.withColumn("Momentum", F.last("ForwardReturn", ignorenulls=True).over(before))
    last = df.filter(F.col("__next").isNull()).withColumns(factor_columns())
    scored = zscore_by_group(last, S.FEATURES, [*view, S.DATE])
    return scored.select(*view, *S.PANEL_KEYS, "PX_LAST", *S.NORM_FEATURES).na.drop(subset=S.NORM_FEATURES)


def eps_training_table(clean: DataFrame) -> DataFrame:
    """Clean panel -> raw features and the next-period EPS label (23 columns)."""
    df = with_factors(labelled_returns(clean, with_forward_eps=True))
    df = zscore_by_group(df, ["LogReturn", "ForwardEPS"], [S.DATE])
    return df.select(*EPS_TABLE_COLUMNS).na.drop()
