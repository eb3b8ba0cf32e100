"""Model jobs: split, tune, fit, evaluate, persist, score and bootstrap.

The return model predicts ``LogReturnNorm`` from the eleven z-scored
features; the earnings model predicts next period's ``ForwardEPS`` from the
eleven raw features.  Both compare a five-forest ensemble with least squares
(no intercept) and the training-label mean on a seeded 20% hold-out.  The
split ignores time, so the hold-out metrics measure fit, not a backtest.

Costs: the full search of ``FULL_GRID`` grows 9,000 trees and a trained ensemble
up to 1,500, side by side in groups (see ``operators.tuning``); single fits with
given settings are MLlib jobs (some Spark jobs per tree level).  Jobs that use a model take the last one trained on the same panel in this
application and train only when there is none.  Least-squares and mean
bootstraps are cheap at any replicate count: all replicates are refitted by one
aggregation.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank import schema as S
from panelrank.operators.bootstrap import (
    bootstrap_forests,
    holdout_residuals,
    metrics_from_residuals,
    replicate_means,
    replicate_ols,
    singular_metrics,
    weighted_training_rows,
)
from panelrank.operators.diagnostics import (
    calibration_line,
    feature_correlations,
    residual_density,
    residual_histogram,
)
from panelrank.operators.ensemble import EnsembleModel, ForestEnsemble, ForestEnsembleModel, ForestSettings
from panelrank.operators.linear import fit_ols, mean_label
from panelrank.operators.metrics import distributed_percentile_interval, percentile_interval, regression_metrics
from panelrank.operators.ordering import rank_by_score, row_positions
from panelrank.operators.sampling import bootstrap_weights, split_train_test
from panelrank.operators.tuning import CROSS_VALIDATION, TunedSettings, tune_forest, tuned_frame
from panelrank.plans.linear_jobs import (
    complete_snapshot_features,
    eps_training_frame,
    return_training_frame,
    snapshot_job,
)
from panelrank.session import checkpoint_root, work_path
from panelrank.sources import versioned
from panelrank.sources.files import is_complete, path_exists, path_state

KEYS = S.PANEL_KEYS

# Forest settings used where a job is given settings rather than tuning them.
DEFAULT_SETTINGS = ForestSettings(num_trees=50, max_depth=10, min_leaf=4, max_features="sqrt")

MEMBERS = 5
SPLIT_SEED = 42
TEST_FRACTION = 0.2


@dataclass(frozen=True)
class ModelSpec:
    """Which table, features and label a model uses."""

    name: str
    features: list[str]
    label: str

    def table(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if self.name == "eps":
            return eps_training_frame(spark, data_dir)
        return return_training_frame(spark, data_dir)


RETURN_MODEL = ModelSpec("return", S.NORM_FEATURES, S.RETURN_LABEL)
EPS_MODEL = ModelSpec("eps", S.FEATURES, S.EPS_LABEL)


def split_table(spark: SparkSession, data_dir: str, spec: ModelSpec = RETURN_MODEL) -> DataFrame:
    """The model's training table with ``is_test`` (exactly ceil(20%) hold-out rows), checkpointed."""
    return split_train_test(spec.table(spark, data_dir), TEST_FRACTION, SPLIT_SEED, KEYS).checkpoint()


def split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Date, Ticker, is_test) for the return training table."""
    return split_table(spark, data_dir).select(*KEYS, "is_test")


def train_rows(split: DataFrame) -> DataFrame:
    return split.filter(~F.col("is_test"))


def test_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("is_test"))


# ---------------------------------------------------------------- tuned settings


def save_settings(spark: SparkSession, tuned: TunedSettings, path: str) -> None:
    """Persist tuned settings as a one-row JSON table."""
    doc = {"settings": asdict(tuned.settings), "cv_r2": tuned.cv_r2, "min_split": tuned.min_split,
           "max_depth_reported": tuned.max_depth_reported}
    spark.createDataFrame([(json.dumps(doc),)], "doc string").coalesce(1).write.mode("overwrite").json(path)


def load_settings(spark: SparkSession, path: str) -> TunedSettings:
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no saved forest settings at {path}")
    doc = json.loads(spark.read.json(path).first()["doc"])
    return TunedSettings(ForestSettings(**doc["settings"]), doc["cv_r2"], doc["min_split"], doc["max_depth_reported"])


def tuned_settings(
    spark: SparkSession,
    split: DataFrame,
    spec: ModelSpec,
    grid: dict | None,
    params_path: str | None = None,
    save_path: str | None = None,
    method: str = CROSS_VALIDATION,
) -> TunedSettings:
    """Load settings from ``params_path`` when given, else tune on the training rows."""
    if params_path:
        return load_settings(spark, params_path)
    tuned = tune_forest(train_rows(split), spec.features, spec.label, grid=grid, keys=KEYS, method=method)
    if save_path:
        save_settings(spark, tuned, save_path)
    return tuned


def tune_return_forest(
    spark: SparkSession, data_dir: str, grid: dict | None = None, method: str = CROSS_VALIDATION
) -> DataFrame:
    """Choose the return model's forest settings by 3-fold cross-validated R^2.

    ``grid`` defaults to ``FULL_GRID`` and ``method`` may name a single validation
    set instead; the one-row result reports the grid values that correspond to
    what MLlib ran.
    """
    split = split_table(spark, data_dir)
    return tuned_frame(spark, tuned_settings(spark, split, RETURN_MODEL, grid, method=method))


# ---------------------------------------------------------------- single fits


def fit_return_forest(spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit one forest on the training rows; its hold-out predictions."""
    split = split_table(spark, data_dir)
    model = ForestEnsemble(RETURN_MODEL.features, RETURN_MODEL.label, settings, members=1).fit(train_rows(split))
    pred = model.transform(test_rows(split), out="prediction")
    return pred.select(*KEYS, F.col(RETURN_MODEL.label).alias("actual"), "prediction")


def fitted_return_ensemble(spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS):
    split = split_table(spark, data_dir)
    model = ForestEnsemble(RETURN_MODEL.features, RETURN_MODEL.label, settings, members=MEMBERS).fit(train_rows(split))
    return split, model


def fit_return_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five forests, same rows and settings, different seeds: per-member importances."""
    _, model = fitted_return_ensemble(spark, data_dir)
    return model.importances(spark)


def predict_return_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the ensemble (mean of the five members)."""
    split, model = fitted_return_ensemble(spark, data_dir)
    pred = model.transform(test_rows(split), out="prediction")
    return pred.select(*KEYS, F.col(RETURN_MODEL.label).alias("actual"), "prediction")


def return_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's impurity importance averaged over the five members."""
    _, model = fitted_return_ensemble(spark, data_dir)
    return model.mean_importances(spark)


# ---------------------------------------------------------------- evaluation


def holdout_predictions(split: DataFrame, spec: ModelSpec, ensemble: EnsembleModel) -> DataFrame:
    """(model, Date, Ticker, actual, prediction) of the three models on the hold-out rows."""
    train, test = train_rows(split), test_rows(split)
    ols = fit_ols(train, spec.features, spec.label)
    m = mean_label(train, spec.label)
    ens = ensemble.transform(test, out="p_ensemble")
    wide = ens.withColumns({"p_ols": ols.prediction(), "p_mean": F.lit(m).cast("double")})
    long = wide.select(*KEYS, F.col(spec.label).alias("actual"), "p_ensemble", "p_ols", "p_mean").unpivot(
        [*KEYS, "actual"], ["p_ensemble", "p_ols", "p_mean"], "model", "prediction"
    )
    return long.withColumn("model", F.regexp_replace("model", "^p_", ""))


def compare_on_split(split: DataFrame, spec: ModelSpec, ensemble: EnsembleModel) -> DataFrame:
    """Hold-out RMSE and R^2 of the ensemble, least squares and the mean."""
    return regression_metrics(holdout_predictions(split, spec, ensemble), by=["model"])


def compare_return_models(spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ensemble (given settings), least squares and mean on one seeded split."""
    split, model = fitted_return_ensemble(spark, data_dir, settings)
    return compare_on_split(split, RETURN_MODEL, model)


def train_model(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec,
    out_dir: str | None = None,
    grid: dict | None = None,
    params_path: str | None = None,
    bootstrap: bool = False,
    replicates: int = 1000,
    forest_replicates: int | None = None,
) -> DataFrame:
    """Tune (or load settings), fit, save, evaluate and diagnose one model.

    Writes under ``out_dir``: ``model`` (the ensemble), ``settings`` (tuned
    settings), ``metrics`` (labelled rmse and r2), ``importances``,
    ``residual_histogram``, ``residual_density``, ``calibration`` and
    ``correlations``; with ``bootstrap`` also the bootstrap tables.  Returns the
    three metrics rows.
    """
    out_dir = out_dir or work_path(spark, f"{spec.name}_model")
    split = split_table(spark, data_dir, spec)
    tuned = tuned_settings(spark, split, spec, grid, params_path, f"{out_dir}/settings")
    if params_path:
        save_settings(spark, tuned, f"{out_dir}/settings")
    ensemble = ForestEnsemble(spec.features, spec.label, tuned.settings, members=MEMBERS)
    model = ensemble.fit_side_by_side(train_rows(split))
    model.save(f"{out_dir}/model")
    preds = holdout_predictions(split, spec, model).checkpoint()
    metrics = regression_metrics(preds, by=["model"])
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    model.mean_importances(spark).write.mode("overwrite").parquet(f"{out_dir}/importances")
    ens = preds.filter(F.col("model") == "ensemble").withColumn("residual", F.col("actual") - F.col("prediction"))
    residual_histogram(ens).write.mode("overwrite").parquet(f"{out_dir}/residual_histogram")
    residual_density(ens).write.mode("overwrite").parquet(f"{out_dir}/residual_density")
    calibration_line(ens).write.mode("overwrite").parquet(f"{out_dir}/calibration")
    feature_correlations(split, spec.features).write.mode("overwrite").parquet(f"{out_dir}/correlations")
    if bootstrap:
        run_bootstrap(spark, split, spec, tuned.settings, f"{out_dir}/bootstrap", replicates, forest_replicates)
    if grid is None and params_path is None:
        trained = spark.createDataFrame([(out_dir,)], "path string")
        versioned.write_version(trained, _trained_models(spark, data_dir, spec))
    return spark.read.parquet(f"{out_dir}/metrics")


def _trained_models(spark: SparkSession, data_dir: str, spec: ModelSpec) -> str:
    """Where finished full trainings on the present raw panel are listed."""
    state = path_state(spark, f"{data_dir.rstrip('/')}/raw_panel.parquet")
    return f"{checkpoint_root(spark).rstrip('/')}/panelrank/trained-{spec.name}-{state}"


def trained_model(spark: SparkSession, data_dir: str, spec: ModelSpec) -> str:
    """The output folder of the last full training on this panel in this application; trains when there is none."""
    listed = _trained_models(spark, data_dir, spec)
    if versioned.latest_version(spark, listed) is None:
        train_model(spark, data_dir, spec)
    return versioned.read_latest(spark, listed).first()["path"]


def train_return_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, grid: dict | None = None,
                       params_path: str | None = None, bootstrap: bool = False) -> DataFrame:
    """The return model: tune over ``grid`` (full grid by default), fit, save and evaluate."""
    return train_model(spark, data_dir, RETURN_MODEL, out_dir, grid, params_path, bootstrap)


def train_eps_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, grid: dict | None = None,
                    params_path: str | None = None, bootstrap: bool = False) -> DataFrame:
    """The earnings model; ``params_path`` reuses saved settings instead of tuning."""
    return train_model(spark, data_dir, EPS_MODEL, out_dir, grid, params_path, bootstrap)


def reuse_eps_settings(spark: SparkSession, data_dir: str, trained: str | None = None) -> DataFrame:
    """Train the earnings model again with the settings that an earlier training saved.

    ``trained`` is that training's output folder (see ``trained_model`` for the default).
    Returns the settings the second run used (read back from its output).
    """
    second = work_path(spark, "eps_model_reused")
    trained = trained or trained_model(spark, data_dir, EPS_MODEL)
    train_eps_model(spark, data_dir, second, params_path=f"{trained}/settings")
    return tuned_frame(spark, load_settings(spark, f"{second}/settings"))


def save_and_reload_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted ensemble, load it back and predict every training-table row with both.

    ``saved`` and ``loaded`` must agree row for row.
    """
    split, model = fitted_return_ensemble(spark, data_dir)
    path = work_path(spark, "return_ensemble")
    model.save(path)
    loaded = ForestEnsembleModel.load(path)
    a = model.transform(split, out="saved").select(*KEYS, "saved")
    b = loaded.transform(split, out="loaded").select(*KEYS, "loaded")
    return a.join(b, on=KEYS, how="inner")


# ---------------------------------------------------------------- scoring


def score_snapshot(
    spark: SparkSession,
    data_dir: str,
    return_model_path: str | None = None,
    eps_model_path: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Score every snapshot security with the saved return and earnings ensembles.

    Without model paths the last models trained on the same panel are used (see
    ``trained_model``).  Fails if a model or the snapshot is missing, or if a snapshot
    column is entirely missing.  Output is ordered by Score descending, ties by
    Ticker, and written (replacing an earlier one).
    """
    return_model_path = return_model_path or f"{trained_model(spark, data_dir, RETURN_MODEL)}/model"
    eps_model_path = eps_model_path or f"{trained_model(spark, data_dir, EPS_MODEL)}/model"
    for p in (return_model_path, eps_model_path):
        if not path_exists(spark, p):
            raise FileNotFoundError(f"model not found: {p}")
    ret = ForestEnsembleModel.load(return_model_path)
    eps = ForestEnsembleModel.load(eps_model_path)
    feats = complete_snapshot_features(snapshot_job(spark, data_dir)).checkpoint()
    cols = feats.columns
    scored = ret.transform(eps.transform(feats, out="ForwardEPS"), out="Score").select(*cols, "ForwardEPS", "Score")
    out = out or work_path(spark, "scored_snapshot")
    rank_by_score(scored, "Score", S.TICKER).write.mode("overwrite").parquet(out)
    return rank_by_score(spark.read.parquet(out), "Score", S.TICKER)


def rank_snapshot_forest(spark: SparkSession, data_dir: str, return_model_path: str | None = None) -> DataFrame:
    """Rank snapshot securities by the saved return ensemble's score alone, highest first.

    Without a model path the last return model trained on the same panel is used
    (see ``trained_model``).  Rank 1 is the highest score; ties go to the lower Ticker.
    Ranks are numbered by a distributed sort, not a single-partition window.
    """
    return_model_path = return_model_path or f"{trained_model(spark, data_dir, RETURN_MODEL)}/model"
    if not path_exists(spark, return_model_path):
        raise FileNotFoundError(f"model not found: {return_model_path}")
    model = ForestEnsembleModel.load(return_model_path)
    feats = complete_snapshot_features(snapshot_job(spark, data_dir)).checkpoint()
    scored = model.transform(feats.select(S.TICKER, *model.features), out="Score")
    ranked = row_positions(scored, [F.col("Score").desc(), F.col(S.TICKER).asc()], out="rank")
    return ranked.select(S.TICKER, "Score", F.col("rank").cast("int"))


# ---------------------------------------------------------------- bootstrap


def baseline_bootstrap(
    spark: SparkSession, split: DataFrame, spec: ModelSpec, out_dir: str, replicates: int = 1000, seed: int = 0
) -> dict:
    """Least-squares and mean refits per replicate; writes weights, residuals and metrics."""
    train, test = train_rows(split), test_rows(split)
    drawn = bootstrap_weights(train, replicates, seed, KEYS, [*spec.features, spec.label])
    drawn.select("replicate", *KEYS, "weight").write.mode("overwrite").parquet(f"{out_dir}/weights")
    weights = spark.read.parquet(f"{out_dir}/weights")
    weighted = weighted_training_rows(train.select(*KEYS, *spec.features, spec.label), drawn, KEYS)
    ols, singular = replicate_ols(weighted, spec.features, spec.label)
    means = replicate_means(weighted, spec.label)
    resid = holdout_residuals(test, spec.features, spec.label, KEYS, ols, means)
    resid.write.mode("overwrite").parquet(f"{out_dir}/residuals")
    resid = spark.read.parquet(f"{out_dir}/residuals")
    metrics = metrics_from_residuals(resid).unionByName(singular_metrics(spark, ols))
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    spark.createDataFrame([(singular,)], "singular_replicates bigint").write.mode("overwrite").parquet(
        f"{out_dir}/singular"
    )
    return {"weights": weights, "residuals": resid, "metrics": spark.read.parquet(f"{out_dir}/metrics"),
            "singular": singular}


def run_bootstrap(
    spark: SparkSession,
    split: DataFrame,
    spec: ModelSpec,
    settings: ForestSettings,
    out_dir: str,
    replicates: int = 1000,
    forest_replicates: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """The full bootstrap comparison; writes per-replicate tables and the interval report.

    Forest refits use the same draws as the baselines, for replicates
    1..``forest_replicates`` (all replicates when None).
    """
    base = baseline_bootstrap(spark, split, spec, out_dir, replicates, seed)
    k = replicates if forest_replicates is None else min(forest_replicates, replicates)
    train, test = train_rows(split), test_rows(split)
    ens_resid, ens_imps = bootstrap_forests(
        train.select(*KEYS, *spec.features, spec.label), test, base["weights"], spec.features, spec.label, KEYS,
        settings, list(range(1, k + 1)), out_dir,
    )
    ens_metrics = metrics_from_residuals(ens_resid)
    metrics = base["metrics"].unionByName(ens_metrics)
    metrics.write.mode("overwrite").parquet(f"{out_dir}/all_metrics")
    metrics = spark.read.parquet(f"{out_dir}/all_metrics")
    residuals_all = base["residuals"].unionByName(ens_resid)
    report = interval_report(metrics, residuals_all, ens_imps)
    report.write.mode("overwrite").parquet(f"{out_dir}/intervals")
    return spark.read.parquet(f"{out_dir}/intervals")


def metric_intervals_of(metrics: DataFrame) -> DataFrame:
    """(model, statistic, lower, upper) of rmse and r2 across replicates; missing skipped."""
    long = metrics.unpivot(["model", "replicate"], ["rmse", "r2"], "statistic", "value")
    return percentile_interval(long, "value", by=["model", "statistic"])


def importance_intervals_of(importances: DataFrame, by: str = "feature") -> DataFrame:
    """(group_value, lower, upper) per feature (default) or per ensemble member."""
    df = importances.withColumn("group_value", F.col(by).cast("string"))
    return percentile_interval(df, "importance", by=["group_value"])


def interval_report(metrics: DataFrame, residuals_all: DataFrame, importances: DataFrame) -> DataFrame:
    """(model, statistic, feature, lower, upper) for metrics, pooled residuals and importances."""
    m = metric_intervals_of(metrics).select("model", "statistic", F.lit(None).cast("string").alias("feature"),
                                            "lower", "upper")
    r = distributed_percentile_interval(residuals_all, "residual", by=["model"]).select(
        "model", F.lit("residual").alias("statistic"), F.lit(None).cast("string").alias("feature"), "lower", "upper"
    )
    i = importance_intervals_of(importances).select(
        F.lit("ensemble").alias("model"), F.lit("importance").alias("statistic"),
        F.col("group_value").alias("feature"), "lower", "upper",
    )
    return m.unionByName(r).unionByName(i)


def return_bootstrap_baselines(spark: SparkSession, data_dir: str, replicates: int = 1000) -> dict:
    split = split_table(spark, data_dir)
    return baseline_bootstrap(spark, split, RETURN_MODEL, work_path(spark, "return_bootstrap"), replicates)


def bootstrap_weights_job(spark: SparkSession, data_dir: str, replicates: int = 1000) -> DataFrame:
    """(replicate, Date, Ticker, weight) for 1,000 resamples of the return model's training rows."""
    # The counts are checkpointed already, as one row per training row, so the long table is not saved a second time.
    return bootstrap_weights(train_rows(split_table(spark, data_dir)), replicates, 0, KEYS)


def bootstrap_ols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-replicate hold-out RMSE and R^2 of least squares (missing when singular)."""
    m = return_bootstrap_baselines(spark, data_dir)["metrics"]
    return m.filter(F.col("model") == "ols").select("replicate", "rmse", "r2")


def bootstrap_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-replicate hold-out RMSE and R^2 of the mean baseline."""
    m = return_bootstrap_baselines(spark, data_dir)["metrics"]
    return m.filter(F.col("model") == "mean").select("replicate", "rmse", "r2")


def baseline_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals of RMSE and R^2 of the least-squares and mean baselines."""
    return metric_intervals_of(return_bootstrap_baselines(spark, data_dir)["metrics"])


def baseline_residual_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals of hold-out residuals pooled over replicates, per baseline model."""
    resid = return_bootstrap_baselines(spark, data_dir)["residuals"]
    return distributed_percentile_interval(resid, "residual", by=["model"])


def bootstrap_return_ensemble(spark: SparkSession, data_dir: str, forest_replicates: int = 1000,
                              settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ensemble refits on bootstrap replicates: per-replicate hold-out metrics."""
    split = split_table(spark, data_dir)
    out = work_path(spark, "return_ensemble_bootstrap")
    weights = bootstrap_weights(train_rows(split), forest_replicates, 0, KEYS)
    weights.write.mode("overwrite").parquet(f"{out}/weights")
    resid, _ = bootstrap_forests(
        train_rows(split).select(*KEYS, *RETURN_MODEL.features, RETURN_MODEL.label), test_rows(split),
        spark.read.parquet(f"{out}/weights"), RETURN_MODEL.features, RETURN_MODEL.label, KEYS, settings,
        list(range(1, forest_replicates + 1)), out,
    )
    return metrics_from_residuals(resid)


def return_importance_intervals(spark: SparkSession, data_dir: str, by: str = "feature",
                                forest_replicates: int = 1000,
                                settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """95% intervals of ensemble importances over forest bootstrap replicates."""
    split = split_table(spark, data_dir)
    out = work_path(spark, "return_importance_bootstrap")
    weights = bootstrap_weights(train_rows(split), forest_replicates, 0, KEYS)
    weights.write.mode("overwrite").parquet(f"{out}/weights")
    _, imps = bootstrap_forests(
        train_rows(split).select(*KEYS, *RETURN_MODEL.features, RETURN_MODEL.label), test_rows(split),
        spark.read.parquet(f"{out}/weights"), RETURN_MODEL.features, RETURN_MODEL.label, KEYS, settings,
        list(range(1, forest_replicates + 1)), out,
    )
    return importance_intervals_of(imps, by)


def bootstrap_model(spark: SparkSession, data_dir: str, spec: ModelSpec, replicates: int = 1000,
                    forest_replicates: int | None = None, grid: dict | None = None,
                    params_path: str | None = None) -> DataFrame:
    """Tuned settings (loaded or tuned over ``grid``), then the bootstrap interval report."""
    split = split_table(spark, data_dir, spec)
    tuned = tuned_settings(spark, split, spec, grid, params_path)
    out = work_path(spark, f"{spec.name}_bootstrap")
    return run_bootstrap(spark, split, spec, tuned.settings, out, replicates, forest_replicates)


def bootstrap_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval report of the return model (1,000 baseline replicates)."""
    return bootstrap_model(spark, data_dir, RETURN_MODEL)


def bootstrap_eps_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval report of the earnings model (1,000 baseline replicates)."""
    return bootstrap_model(spark, data_dir, EPS_MODEL)


def write_model_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trained: dict[str, str] | None = None,
    replicates: int = 1000,
) -> DataFrame:
    """Store both models' hold-out metrics and the baselines' bootstrap intervals as report tables.

    Intervals of the ensembles take thousands of forest fits; ``bootstrap_return_model``
    and ``bootstrap_eps_model`` compute them.  ``trained`` names the output folder of
    each model's training (see ``trained_model`` for the default).

    Returns the listing (report, path, rows) of what was written.
    """
    out_dir = out_dir or work_path(spark, "reports")
    trained = trained or {s.name: trained_model(spark, data_dir, s) for s in (RETURN_MODEL, EPS_MODEL)}
    listing = []
    for spec in (RETURN_MODEL, EPS_MODEL):
        split = split_table(spark, data_dir, spec)
        metrics_path = f"{out_dir}/{spec.name}_metrics"
        measured = spark.read.parquet(f"{trained[spec.name]}/metrics")
        measured.write.mode("overwrite").parquet(metrics_path)
        baselines = baseline_bootstrap(spark, split, spec, f"{out_dir}/{spec.name}_bootstrap", replicates)
        intervals = metric_intervals_of(baselines["metrics"])
        intervals_path = f"{out_dir}/{spec.name}_intervals"
        intervals.write.mode("overwrite").parquet(intervals_path)
        for name, path in ((f"{spec.name}_metrics", metrics_path), (f"{spec.name}_intervals", intervals_path)):
            listing.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(listing, "report string, path string, rows bigint")
