"""Splits, bootstrap draws and refits, forest ensembles: laws and brute-force checks.

The tables here are small synthetic panels built by the tests.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelrank.operators.sampling import BLOCK_ROWS, DRAWS_PER_ROW, bootstrap_weights, packed_draws, split_train_test

KEYS = ["Date", "Ticker"]


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(240):
        a, b, c = rng.normal(size=3)
        y = 2.0 * a - 1.0 * b + 0.1 * rng.normal()
        rows.append((dt.date(2010 + i % 8, 12, 31), f"T{i // 8:03d}", float(a), float(b), float(c), float(y)))
    return spark.createDataFrame(rows, "Date date, Ticker string, a double, b double, c double, y double")


def flags(df):
    return {(r.Date, r.Ticker): r.is_test for r in df.select(*KEYS, "is_test").collect()}


def test_split_has_exact_size_and_ignores_layout(panel):
    a = split_train_test(panel, 0.2, 42)
    assert a.filter("is_test").count() == math.ceil(0.2 * 240)
    assert a.count() == 240
    b = split_train_test(panel.repartition(5).orderBy(F.rand(3)), 0.2, 42)
    assert flags(a) == flags(b)
    assert flags(a) != flags(split_train_test(panel, 0.2, 7))


def test_bootstrap_weights_laws(panel):
    split = split_train_test(panel, 0.2, 42)
    train = split.filter(~F.col("is_test"))
    n = train.count()
    w = bootstrap_weights(train, replicates=50, seed=1)
    sums = {r.replicate: r.s for r in w.groupBy("replicate").agg(F.sum("weight").alias("s")).collect()}
    assert set(sums) == set(range(1, 51)) and set(sums.values()) == {n}
    assert w.filter(F.col("weight") <= 0).count() == 0
    test_keys = split.filter("is_test").select(*KEYS)
    assert w.join(test_keys, on=KEYS, how="left_semi").count() == 0
    again = bootstrap_weights(train.repartition(7), replicates=50, seed=1)
    assert sorted(map(tuple, w.collect())) == sorted(map(tuple, again.collect()))
    mean_w = w.groupBy(*KEYS).agg((F.sum("weight") / 50).alias("m")).agg(F.avg("m")).first()[0]
    assert 0.8 < mean_w * (w.select(*KEYS).distinct().count() / n) < 1.2


def test_bootstrap_draws_are_not_shuffled_one_by_one(spark, panel, capsys):
    """Weights equal a plain count of all draws, and reading them moves no rows."""
    train = panel.select(*KEYS, "a").unionByName(panel.select("Date", F.concat("Ticker", F.lit("x")).alias("Ticker"), "a"))
    train = train.unionByName(train.withColumn("Ticker", F.concat("Ticker", F.lit("y"))))  # 960 rows: two blocks
    w = bootstrap_weights(train, replicates=7, seed=5, keys=KEYS)
    w.explain()
    assert "Exchange" not in capsys.readouterr().out
    order = sorted((r.Date, r.Ticker) for r in train.collect())
    n = len(order)
    draws = spark.range(7 * n).select(
        F.expr(f"id div {n} + 1").alias("r"),
        F.pmod(F.xxhash64(F.lit("bootstrap"), F.lit(5), F.col("id")), F.lit(n)).alias("i"),
    )
    direct = {(r.r, *order[r.i]): r["count"] for r in draws.groupBy("r", "i").count().collect()}
    assert {(r.replicate, r.Date, r.Ticker): r.weight for r in w.collect()} == direct


def test_draws_reach_python_many_to_a_row(spark, capsys):
    """Each place of each draw arrives once, from far fewer rows than there are draws."""
    n, replicates = 1030, 7  # three blocks of rows, and a last row of draws that is not full
    packed = packed_draws(spark, n, replicates, seed=5)
    packed.explain()
    assert f"Range (0, {n * replicates}, step={DRAWS_PER_ROW}" in capsys.readouterr().out
    got = sorted(
        (r.replicate, r["__block"] * BLOCK_ROWS + int(place)) for r in packed.collect() for place in np.frombuffer(r.places, "<u2")
    )
    index = F.pmod(F.xxhash64(F.lit("bootstrap"), F.lit(5), F.col("id")), F.lit(n))
    assert got == sorted(map(tuple, spark.range(n * replicates).select(F.expr(f"int(id div {n} + 1)"), index).collect()))
    assert packed_draws(spark, 0, replicates).count() == 0
    assert sum(len(r.places) // 2 for r in packed_draws(spark, 3, 2).collect()) == 6  # most tasks have no draws


def test_drawn_counts_are_saved_once(spark, small_dir, capsys):
    """The job's rows come from the saved counts, not from a second and longer table."""
    from panelrank.plans.models import bootstrap_weights_job

    w = bootstrap_weights_job(spark, small_dir, replicates=3)
    w.explain()
    plan = capsys.readouterr().out
    assert "Generate posexplode" in plan and "FileScan" not in plan
    assert dict(w.dtypes) == {"replicate": "int", "Date": "date", "Ticker": "string", "weight": "int"}
    assert w.groupBy("replicate").agg(F.sum("weight").alias("n")).select("n").distinct().count() == 1


def test_percentiles_of_many_values_sort_only_the_near_ones(spark, monkeypatch):
    from panelrank.operators import metrics

    sorted_values = []

    def spy(df, value, *args):
        sorted_values.append(df.select(value).distinct().count())
        return exact(df, value, *args)

    exact = metrics.exact_percentiles
    monkeypatch.setattr(metrics, "exact_percentiles", spy)
    df = spark.range(150_000).select(F.randn(3).alias("v")).checkpoint()
    got = metrics.distributed_percentile_interval(df, "v").first()
    assert tuple(got) == pytest.approx(tuple(np.percentile(df.toPandas()["v"], [2.5, 97.5])), rel=1e-12)
    assert sorted_values[0] < 1_000


def test_clean_panel_is_idempotent(spark, odd_dir):
    from panelrank.plans.history import clean_panel_frame
    from panelrank.plans.panel import clean_panel

    once = clean_panel_frame(spark, odd_dir).checkpoint()
    twice = clean_panel(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_baseline_bootstrap_report_is_exact_given_written_tables(spark, small_dir):
    from panelrank.plans import models

    out = models.return_bootstrap_baselines(spark, small_dir, replicates=200)
    resid = out["residuals"].toPandas()
    from panelrank.operators.metrics import distributed_percentile_interval

    got = {r.model: (r.lower, r.upper) for r in distributed_percentile_interval(out["residuals"], "residual", ["model"]).collect()}
    assert set(got) == {"ols", "mean"}
    for m in ("ols", "mean"):
        v = resid[resid.model == m].residual.to_numpy()
        assert got[m] == pytest.approx(tuple(np.percentile(v, [2.5, 97.5])), rel=1e-12)
    met = out["metrics"].toPandas()
    assert len(met[met.model == "mean"]) == 200 and (met[met.model == "mean"].r2 <= 1e-12).all()
    assert (met[met.model == "ols"].rmse.dropna() >= 0).all()
    for m in ("ols", "mean"):
        v = resid[resid.model == m].residual.to_numpy()
        assert len(v) == 200 * (len(resid) // 400)
    intervals = models.metric_intervals_of(out["metrics"]).toPandas()
    for _, r in intervals.iterrows():
        vals = met[met.model == r.model][r.statistic].dropna().to_numpy()
        assert (r.lower, r.upper) == pytest.approx(tuple(np.percentile(vals, [2.5, 97.5])), rel=1e-12)


def test_model_split_is_exact_on_the_largest_tables(spark):
    from conftest import data_root

    from panelrank.plans import models

    split = models.split_table(spark, f"{data_root()}/sf0.1")
    n = split.count()
    assert split.filter("is_test").count() == math.ceil(0.2 * n)
    assert split.select(*models.KEYS).distinct().count() == n
