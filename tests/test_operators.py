"""Hand-worked cases and properties of the individual operators."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrank.functions.columns import finite_or_null, qualified_symbol, snapshot_momentum, vendor_ticker
from panelrank.functions.columns import factor_columns
from panelrank.operators.cleaning import dedupe_keep_last, impute_group_mean, interpolate_linear, null_audit
from panelrank.operators.cross_section import zscore_by_group, zscore_global
from panelrank.operators.linear import SingularDesignError, fit_ols
from panelrank.operators.metrics import percentile_interval, regression_metrics
from panelrank.operators.ordering import row_positions
from panelrank.operators.sampling import split_train_test
from panelrank.operators.timeseries import forward_value, momentum
from panelrank.operators.winsorize import winsorize
from panelrank.plans.training import labelled_returns

D = [dt.date(2010 + i, 12, 31) for i in range(8)]


def col(df, name, order="Date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_finite_or_null(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(finite_or_null("x")).collect()] == [1.5, None, None, None, None]


def test_dedupe_keeps_last_row_with_its_missing_cell(spark):
    df = spark.createDataFrame(
        [(D[0], "A", 10.0, 1), (D[0], "A", None, 2), (D[0], "A", None, 2), (D[1], "A", 5.0, 3)],
        "Date date, Ticker string, PX_LAST double, ingest_seq long",
    )
    out = dedupe_keep_last(df).orderBy("Date").collect()
    assert [(r.PX_LAST, r.ingest_seq) for r in out] == [(None, 2), (5.0, 3)]
    assert dedupe_keep_last(dedupe_keep_last(df)).count() == 2


def test_interpolate_by_row_position(spark):
    vals = [None, 10.0, None, None, 40.0, None]
    dates = [dt.date(2010, 12, 31), dt.date(2011, 12, 31), dt.date(2015, 1, 1), dt.date(2015, 6, 1), dt.date(2019, 12, 31), dt.date(2020, 12, 31)]
    df = spark.createDataFrame(list(zip(dates, ["A"] * 6, vals)), "Date date, Ticker string, PX_LAST double")
    assert col(interpolate_linear(df, ["PX_LAST"]), "PX_LAST") == [None, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_impute_group_mean(spark):
    df = spark.createDataFrame(
        [(D[0], "A", 1.0), (D[0], "B", None), (D[0], "C", 5.0), (D[1], "A", None), (D[1], "B", None)],
        "Date date, Ticker string, x double",
    )
    out = {(r.Date, r.Ticker): r.x for r in impute_group_mean(df, ["x"], ["Date"]).collect()}
    assert out[(D[0], "B")] == 3.0 and out[(D[0], "A")] == 1.0
    assert out[(D[1], "A")] is None and out[(D[1], "B")] is None


@pytest.mark.parametrize(
    "values,expected",
    [([1.0, None, 3.0], [-1.0, 0.0, 1.0]), ([5.0, 5.0, None], [0.0, 0.0, 0.0]), ([7.0], [None]), ([None, None], [None, None])],
)
def test_zscore_fills_before_measuring_spread(spark, values, expected):
    rows = [(D[0], f"T{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "Date date, Ticker string, x double")
    got = col(zscore_by_group(df, ["x"], ["Date"]), "xNorm", "Ticker")
    assert got == pytest.approx(expected) if expected[0] is not None else got == expected
    glob = col(zscore_global(df, ["x"]), "xNorm", "Ticker")
    assert glob == pytest.approx(expected) if expected[0] is not None else glob == expected


def test_zscore_is_scale_and_shift_invariant(spark):
    rng = np.random.default_rng(1)
    rows = [(D[i % 3], f"T{i}", float(v) if i % 5 else None) for i, v in enumerate(rng.normal(size=30))]
    df = spark.createDataFrame(rows, "Date date, Ticker string, x double")
    moved = df.withColumn("x", F.col("x") * 3.0 + 7.0)
    a = col(zscore_by_group(df, ["x"]), "xNorm", "Ticker")
    b = col(zscore_by_group(moved, ["x"]), "xNorm", "Ticker")
    assert a == pytest.approx(b, abs=1e-9)


def test_winsorize_interpolates_percentiles(spark):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in [1, 2, 3, 4, 100, None]], "x double")
    out = [r.x for r in winsorize(df, ["x"], 0.01, 0.99).collect()]
    assert out[:5] == pytest.approx([1.04, 2, 3, 4, 96.16]) and out[5] is None


def test_forward_return_momentum_and_forward_eps(spark):
    df = spark.createDataFrame(
        [(D[i], "A", p, e) for i, (p, e) in enumerate(zip([100.0, 110.0, 99.0, 198.0], [1.0, 2.0, 4.0, 8.0]))],
        "Date date, Ticker string, PX_LAST double, IS_EPS double",
    )
    lab = labelled_returns(df)
    assert col(lab, "ForwardReturn") == pytest.approx([0.1, -0.1, 1.0])
    m = col(momentum(lab), "Momentum")
    assert m[0] is None and m[1:] == pytest.approx([0.1, -0.1])
    assert col(forward_value(df.limit(3), "IS_EPS", "ForwardEPS"), "ForwardEPS") == [2.0, 4.0, None]


def test_zero_price_gives_missing_return_and_value(spark):
    df = spark.createDataFrame([(D[0], "A", 0.0, 5.0, 1.0, 1.0, 2.0), (D[1], "A", 10.0, 5.0, 0.0, 1.0, 2.0)],
                               "Date date, Ticker string, PX_LAST double, BOOK_VAL_PER_SH double, CUR_MKT_CAP double, RETURN_COM_EQY double, CF_FREE_CASH_FLOW double")
    assert labelled_returns(df).count() == 0
    f = df.withColumns(factor_columns()).orderBy("Date").collect()
    assert f[0].Value is None and f[1].FCF is None


def test_ticker_forms(spark):
    df = spark.createDataFrame([("AAA UW",), ("BBB UN",), ("CCC UQ",)], "member string")
    assert [r[0] for r in df.select(vendor_ticker("member")).collect()] == ["AAA US Equity", "BBB US Equity", "CCC UQ"]
    # Made-up watchlist lines with tabs, carriage returns and no-break spaces.
    lines = spark.createDataFrame([("\tABC \r",), (" xyz ",), ("   ",), ("",), ("A B",)], "line string")
    got = [r[0] for r in lines.select(qualified_symbol("line")).collect()]
    assert got == ["ABC US Equity", "xyz US Equity", None, None, "A B US Equity"]


def test_snapshot_momentum(spark):
    df = spark.createDataFrame([(50.0, 10.0), (0.0, 1.0)], "PX_LAST double, HIST_TRR_PREV_1YR double")
    out = [r[0] for r in df.select(snapshot_momentum()).collect()]
    assert out[0] == pytest.approx(-0.2) and out[1] is None


def test_mean_baseline_example(spark):
    test = spark.createDataFrame([(3.0, 2.0), (5.0, 2.0)], "actual double, prediction double")
    m = regression_metrics(test).first()
    assert m.rmse == pytest.approx(math.sqrt(5)) and m.r2 == pytest.approx(-4.0)


def test_r2_edge_cases(spark):
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "actual double, prediction double")
    assert regression_metrics(const).first().r2 == 1.0
    off = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0)], "actual double, prediction double")
    assert regression_metrics(off).first().r2 == 0.0
    one = spark.createDataFrame([(2.0, 1.0)], "actual double, prediction double")
    assert regression_metrics(one).first().r2 is None


def test_ols_matches_numpy_and_rejects_singular(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4))
    y = x @ np.array([1.0, -2.0, 0.5, 3.0]) + rng.normal(size=200)
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    fit = fit_ols(df, ["a", "b", "c", "d"], "y")
    ref = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(fit.coefficients, ref, rtol=1e-10, atol=1e-12)
    with pytest.raises(SingularDesignError):
        fit_ols(df.withColumn("e", F.col("a") * 2.0), ["a", "e"], "y")


def test_percentile_interval(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]] + [(None,)], "v double")
    r = percentile_interval(df, "v").first()
    assert (r.lower, r.upper) == pytest.approx((1.1, 4.9))


def test_null_audit(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (3.0, 2.0)], "a double, b double")
    assert sorted((r.column_name, r.missing) for r in null_audit(df, ["a", "b"]).collect()) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_row_positions_are_a_total_order(spark, parts):
    rng = np.random.default_rng(parts)
    vals = rng.integers(0, 50, size=500)
    df = spark.createDataFrame([(int(v), f"k{i:04d}") for i, v in enumerate(vals)], "v int, k string").repartition(parts)
    out = row_positions(df, [F.col("v").desc(), F.col("k").asc()], partitions=parts).collect()
    got = sorted((r.position, -r.v, r.k) for r in out)
    assert [g[0] for g in got] == list(range(1, 501))
    assert [g[1:] for g in got] == sorted(g[1:] for g in got)


def test_shape_preview_and_dates(spark):
    from panelrank.operators.inspect import as_of_column, parse_as_of, preview, table_shape

    df = spark.createDataFrame([(i, f"k{i}") for i in range(9)], "v int, k string")
    r = table_shape(df).first()
    assert (r.rows, r.columns) == (9, 2)
    assert [x.v for x in preview(df, ["v"]).collect()] == [0, 1, 2, 3, 4]
    assert parse_as_of("20210630") == dt.date(2021, 6, 30)
    dates = spark.createDataFrame([("20210630",), ("bad",)], "s string").select(as_of_column("s")).collect()
    assert [d[0] for d in dates] == [dt.date(2021, 6, 30), None]


def test_distributed_percentiles_match_exact(spark):
    from panelrank.operators.metrics import distributed_percentile_interval

    rng = np.random.default_rng(9)
    rows = [("a" if i % 3 else "b", float(v)) for i, v in enumerate(rng.normal(size=2001))] + [("a", None)]
    df = spark.createDataFrame(rows, "model string, residual double").repartition(4)
    exact = {r.model: (r.lower, r.upper) for r in percentile_interval(df, "residual", by=["model"]).collect()}
    dist = {r.model: (r.lower, r.upper) for r in distributed_percentile_interval(df, "residual", by=["model"]).collect()}
    for m in ("a", "b"):
        assert dist[m] == pytest.approx(exact[m], rel=1e-12)
    one = distributed_percentile_interval(spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]], "v double"), "v").first()
    assert (one.lower, one.upper) == pytest.approx((1.1, 4.9))


def test_row_positions_and_split_are_exact_over_a_recomputed_plan(spark):
    # A plan with a shuffle under it is evaluated once per use unless materialised; the
    # numbering must not depend on how each evaluation cuts the ranges.
    base = spark.range(0, 40000).select(
        (F.col("id") % 997).cast("string").alias("k"), F.col("id").alias("v"), (F.col("id") % 13).alias("g")
    )
    sizes = base.groupBy("g").agg(F.count(F.lit(1)).alias("size"))
    df = base.join(sizes, on="g").select("k", "v").checkpoint()
    out = row_positions(df, [F.col("k"), F.col("v")], partitions=8)
    stats = out.agg(F.count(F.lit(1)), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(stats) == (40000, 40000, 1, 40000)
    split = split_train_test(df, 0.2, 42, keys=["k", "v"]).checkpoint()
    assert split.filter("is_test").count() == 8000


def test_membership_turnover_counts_joins_and_leaves(spark):
    from panelrank.operators.universe import membership_turnover

    rows = [(2010, "A"), (2010, "B"), (2011, "B"), (2011, "C"), (2011, "D"), (2013, "D")]
    members = spark.createDataFrame(rows, "year int, Ticker string")
    got = sorted(tuple(r) for r in membership_turnover(members, 2010, 2013).collect())
    # 2012 has an empty list: everyone from 2011 left, and 2013 re-adds D.
    assert got == [(2011, 3, 2, 1), (2012, 0, 0, 3), (2013, 1, 1, 0)]


def test_coverage_by_group(spark):
    from panelrank.operators.cleaning import coverage_by_group

    df = spark.createDataFrame(
        [("d1", 1.0, None), ("d1", None, None), ("d1", 2.0, 5.0), ("d2", None, 1.0)], "Date string, a double, b double"
    )
    got = sorted(tuple(r) for r in coverage_by_group(df, ["a", "b"], ["Date"]).collect())
    assert got == [("d1", "a", 3, 2, 2 / 3), ("d1", "b", 3, 1, 1 / 3), ("d2", "a", 1, 0, 0.0), ("d2", "b", 1, 1, 1.0)]


def test_select_features_attach_labels_and_rank(spark):
    from panelrank.operators.design import attach_labels, feature_names, select_features
    from panelrank.operators.ordering import rank_by_score

    df = spark.createDataFrame(
        [("2020-12-31", "A", 1.0, 2.0, 0.5, 9.0), ("2020-12-31", "B", 3.0, 4.0, 0.1, 8.0)],
        "Date string, Ticker string, xNorm double, yNorm double, LogReturnNorm double, raw double",
    )
    assert feature_names(df, "LogReturnNorm") == ["xNorm", "yNorm"]
    assert select_features(df, "LogReturnNorm").columns == ["Date", "Ticker", "xNorm", "yNorm", "LogReturnNorm"]
    assert select_features(df, "raw", ["yNorm"]).columns == ["Date", "Ticker", "yNorm", "raw"]
    with pytest.raises(ValueError):
        feature_names(df, "raw", ["nope"])
    labels = spark.createDataFrame([("2020-12-31", "B", 7.0), ("2021-12-31", "C", 1.0)], "Date string, Ticker string, y double")
    joined = attach_labels(df.select("Date", "Ticker", "xNorm"), labels).collect()
    assert [tuple(r) for r in joined] == [("2020-12-31", "B", 3.0, 7.0)]
    scores = spark.createDataFrame([("B", 1.0), ("A", 1.0), ("C", 2.0), ("D", None)], "Ticker string, Score double")
    assert [r.Ticker for r in rank_by_score(scores).collect()] == ["C", "A", "B", "D"]


def test_saved_extract_is_reused_and_never_removed(spark, small_dir, tmp_path):
    from panelrank.plans.history import saved_raw_extract

    path = str(tmp_path / "extract")
    first = sorted(map(tuple, saved_raw_extract(spark, small_dir, path).collect()))
    # A second run must not read the feed at all: point it at a folder with no tables.
    again = sorted(map(tuple, saved_raw_extract(spark, str(tmp_path / "no_tables"), path).collect()))
    assert first == again and len(first) > 0
    # An interrupted earlier write (no commit marker) is ignored and left in place.
    partial = tmp_path / "partial" / "v000000000-0badc0de"
    partial.mkdir(parents=True)
    (partial / "part-0.parquet").write_bytes(b"")
    rebuilt = sorted(map(tuple, saved_raw_extract(spark, small_dir, str(tmp_path / "partial")).collect()))
    assert rebuilt == first
    assert (partial / "part-0.parquet").exists()


def test_exact_percentiles_match_numpy_with_a_value_in_half_the_rows(spark):
    from panelrank.operators.metrics import exact_percentiles
    from panelrank.operators.winsorize import quantile_bounds

    rng = np.random.default_rng(5)
    rows = [(("a", "b")[i % 2], float(v) if i % 7 else None) for i, v in enumerate(rng.normal(size=3001))]
    rows += [("a", 0.25)] * 2000
    df = spark.createDataFrame(rows, "g string, x double")
    levels = {"p1": 0.01, "med": 0.5, "p99": 0.99}
    got = {r.g: r for r in exact_percentiles(df, "x", levels, by=["g"]).collect()}
    for g in ("a", "b"):
        vals = np.array([x for k, x in rows if k == g and x is not None])
        for name, q in levels.items():
            want = float(np.percentile(vals, 100 * q))
            assert got[g][name] == pytest.approx(want, rel=1e-12)
    wide = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None)], "u double, w double")
    assert quantile_bounds(wide, ["u", "w"], 0.25, 0.75) == {"u": (1.5, 3.0), "w": (None, None)}


def test_csv_panel_keeps_text_as_it_is(spark, tmp_path):
    from pyspark.sql import types as T

    from panelrank.sources.files import read_csv_panel, write_csv_panel

    schema = T.StructType([T.StructField("Ticker", T.StringType()), T.StructField("x", T.DoubleType())])
    rows = [(" AB US Equity ", 0.1), ("", None), (None, 2.0), ("two\nlines, \"quoted\"", -1e-300), ("back\\slash", 3.0)]
    write_csv_panel(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    got = read_csv_panel(spark, str(tmp_path / "csv"), schema).collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)


def test_an_empty_snapshot_field_is_named_alone(spark, small_dir):
    from panelrank import schema as S
    from panelrank.plans.linear_jobs import complete_snapshot_features, snapshot_job

    snapshot = snapshot_job(spark, small_dir)
    field = S.SNAPSHOT_FIELDS[2]
    with pytest.raises(ValueError, match=rf"missing: {field}$"):
        complete_snapshot_features(snapshot.withColumn(field, F.lit(None).cast("double")))
