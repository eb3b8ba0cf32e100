"""Jobs around the training tables and the least-squares and mean baselines,
plus the snapshot jobs that do not need a forest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank import schema as S
from panelrank.functions.columns import snapshot_momentum
from panelrank.operators.diagnostics import (
    calibration_line,
    feature_correlations,
    residual_density,
    residual_histogram,
    residuals,
)
from panelrank.operators.linear import LinearFit, fit_ols, mean_label
from panelrank.operators.metrics import percentile_interval, regression_metrics
from panelrank.operators.ordering import row_positions
from panelrank.operators.universe import drop_failed, watchlist_tickers
from panelrank.plans.history import clean_panel_frame
from panelrank.plans.snapshot import (
    check_no_empty_column,
    DEFAULT_SNAPSHOT_DATE,
    build_snapshot,
    snapshot_features,
    snapshot_universe,
)
from panelrank.plans.training import eps_training_table, return_training_table
from panelrank.session import work_path
from panelrank.sources.tables import (
    read_fetch_errors,
    read_membership,
    read_observations,
    read_watchlist,
)

# ---------------------------------------------------------------- training tables


def clean_input(spark: SparkSession, data_dir: str, materialize: bool) -> DataFrame:
    """The clean panel, checkpointed when materialising.

    The training tables read the clean panel twice (per-security windows and
    per-date statistics joined back), so a materialised clean panel keeps the
    raw panel's deduplication and interpolation from being computed again for
    each branch.
    """
    clean = clean_panel_frame(spark, data_dir)
    return clean.checkpoint() if materialize else clean


def return_training_frame(spark: SparkSession, data_dir: str, materialize: bool = True) -> DataFrame:
    """The return model's training table; checkpointed, since models read it many times."""
    df = return_training_table(clean_input(spark, data_dir, materialize))
    return df.checkpoint() if materialize else df


def eps_training_frame(spark: SparkSession, data_dir: str, materialize: bool = True) -> DataFrame:
    """The earnings model's training table; checkpointed like the return table."""
    df = eps_training_table(clean_input(spark, data_dir, materialize))
    return df.checkpoint() if materialize else df


def return_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_training_frame(spark, data_dir, materialize=False)


def eps_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return eps_training_frame(spark, data_dir, materialize=False)


# ---------------------------------------------------------------- in-sample baselines


def in_sample_ols(spark: SparkSession, data_dir: str) -> tuple[DataFrame, LinearFit]:
    table = return_training_frame(spark, data_dir)
    return table, fit_ols(table, S.NORM_FEATURES, S.RETURN_LABEL)


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of LogReturnNorm on the eleven Norm features over the whole table."""
    _, fit = in_sample_ols(spark, data_dir)
    return fit.to_frame(spark)


def ols_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Date, Ticker, actual, prediction) of the in-sample least-squares fit."""
    table, fit = in_sample_ols(spark, data_dir)
    return table.select(*S.PANEL_KEYS, F.col(S.RETURN_LABEL).alias("actual"), fit.prediction().alias("prediction"))


def mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Date, Ticker, actual, prediction) where the prediction is the table's mean label."""
    table = return_training_frame(spark, data_dir)
    m = mean_label(table, S.RETURN_LABEL)
    return table.select(*S.PANEL_KEYS, F.col(S.RETURN_LABEL).alias("actual"), F.lit(m).cast("double").alias("prediction"))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample RMSE and R^2 of the least-squares and mean baselines."""
    ols = ols_predictions(spark, data_dir).withColumn("model", F.lit("ols"))
    mean = mean_predictions(spark, data_dir).withColumn("model", F.lit("mean"))
    return regression_metrics(ols.unionByName(mean), by=["model"])


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and residual per row under the in-sample least-squares fit."""
    return residuals(ols_predictions(spark, data_dir), S.PANEL_KEYS)


def ols_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_histogram(ols_residuals(spark, data_dir).checkpoint())


def ols_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_density(ols_residuals(spark, data_dir).checkpoint())


def ols_calibration_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration_line(ols_predictions(spark, data_dir))


def ols_residual_approx_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 2.5th and 97.5th percentiles of the in-sample residuals."""
    return percentile_interval(ols_residuals(spark, data_dir), "residual", approximate=True)


def norm_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the eleven Norm features over the whole training table."""
    return feature_correlations(return_training_frame(spark, data_dir), S.NORM_FEATURES)


# ---------------------------------------------------------------- snapshot


def watchlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vendor tickers of the watchlist."""
    return watchlist_tickers(read_watchlist(spark, data_dir))


def universe_job(
    spark: SparkSession, data_dir: str, index_name: str = S.DEFAULT_INDEX, on: dt.date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    """Watchlist tickers and index members on the snapshot date, without repeats."""
    return snapshot_universe(read_watchlist(spark, data_dir), read_membership(spark, data_dir), index_name, on)


def surviving_universe(
    spark: SparkSession, data_dir: str, index_name: str = S.DEFAULT_INDEX, on: dt.date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    """The snapshot universe minus every security the vendor reported an error for."""
    return drop_failed(universe_job(spark, data_dir, index_name, on), read_fetch_errors(spark, data_dir))


def snapshot_job(
    spark: SparkSession,
    data_dir: str,
    on: dt.date = DEFAULT_SNAPSHOT_DATE,
    index_name: str = S.DEFAULT_INDEX,
    out: str | None = None,
) -> DataFrame:
    """Build the imputed snapshot, write it (replacing an earlier one) and read it back."""
    universe = universe_job(spark, data_dir, index_name, on)
    snap = build_snapshot(read_observations(spark, data_dir), universe, read_fetch_errors(spark, data_dir), on)
    out = out or work_path(spark, "snapshot")
    snap.write.mode("overwrite").parquet(out)
    return spark.read.schema(S.SNAPSHOT_SCHEMA).parquet(out)


def snapshot_feature_job(spark: SparkSession, data_dir: str, on: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Scoring features of the snapshot, standardised over the snapshot itself."""
    return snapshot_features(snapshot_job(spark, data_dir, on))


def complete_snapshot_features(snapshot: DataFrame) -> DataFrame:
    """Scoring features of a snapshot; fails, naming the fields, when fields have no value at all."""
    check_no_empty_column(snapshot, S.SNAPSHOT_FIELDS)
    return snapshot_features(snapshot)


def snapshot_momentum_job(spark: SparkSession, data_dir: str, on: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Scoring-time momentum of every snapshot security."""
    return snapshot_job(spark, data_dir, on).select(S.TICKER, snapshot_momentum().alias("Momentum"))


def rank_snapshot_linear(spark: SparkSession, data_dir: str, on: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Rank snapshot securities by a least-squares return score, highest first.

    The fit uses every row of the return training table and fails when its
    design is rank deficient.  Rank 1 is the highest score; ties go to the
    lower Ticker.
    """
    _, fit = in_sample_ols(spark, data_dir)
    feats = snapshot_feature_job(spark, data_dir, on)
    scored = feats.select(S.TICKER, fit.prediction().alias("Score"))
    ranked = row_positions(scored, [F.col("Score").desc(), F.col(S.TICKER).asc()], out="rank")
    return ranked.select(S.TICKER, "Score", F.col("rank").cast("int"))
