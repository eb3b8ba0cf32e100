"""Hand-worked cases and laws of the feed audits and the model studies.

All securities, values and vendor errors here are made up for the tests.
"""

import datetime as dt
import math

import numpy as np
import pytest

from panelrank import schema as S
from panelrank.plans import audits

D = dt.date(2020, 3, 31)


def test_revisions_by_hand(spark):
    values = [10.0, 10.0, 12.0, None, 0.0, 5.0]
    rows = [("A", D, "PX_LAST", v, i) for i, v in enumerate(values)]
    rows += [rows[2]] * 3 + [("B", D, "PX_LAST", 1.0, 99), ("B", D, "IS_EPS", None, 100)]
    got = {r.field: r for r in audits.count_revisions(spark.createDataFrame(rows, S.OBSERVATIONS_SCHEMA)).collect()}
    px = got["PX_LAST"]
    # 10 -> 12, 12 -> missing, missing -> 0, 0 -> 5; the repeated 10 and the copies of 12 are no revisions.
    assert (px.deliveries, px.revised, px.to_missing, px.from_missing) == (7, 4, 1, 1)
    assert px.mean_abs_change == 3.5 and px.mean_rel_change == pytest.approx(0.2)
    eps = got["IS_EPS"]
    assert (eps.deliveries, eps.revised, eps.mean_abs_change) == (1, 0, None)


def test_revisions_shuffle_each_value_once_per_row(spark, capsys):
    """No copy of the value travels beside it, and missing values that follow each other are no revision."""
    rows = [("A", D, "PX", v, i) for i, v in enumerate([None, None, 1.0, 1.0, None])] + [("B", D, "PX", None, 9)] * 2
    found = audits.count_revisions(spark.createDataFrame(rows, S.OBSERVATIONS_SCHEMA))
    found.explain()
    assert "struct(" not in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [("PX", 2020, 6, 2, 1, 1, None, None)]
    assert audits.count_revisions(spark.createDataFrame([], S.OBSERVATIONS_SCHEMA)).count() == 0


def test_gap_reasons_by_hand(spark):
    universe = spark.createDataFrame([(t,) for t in ["OK US Equity", "bad US Equity", "Odd UQ", "GONE US Equity", "ERR"]], "Ticker string")
    feed = [(t, D, "PX_LAST", v, i) for i, (t, v) in enumerate(
        [("OK US Equity", 1.0), ("BAD US Equity", 2.0), ("ODD US Equity", 3.0), ("ODD LN Equity", 3.0), ("GONE US Equity", None)])]
    feed.append(("GONE US Equity", dt.date(2022, 1, 1), "PX_LAST", 4.0, 9))
    feed.append(("GONE US Equity", D, "NOT_ASKED_FOR", 4.0, 10))
    errors = spark.createDataFrame([("ERR", None, "made up"), ("ERR", None, "made up")], S.FETCH_ERRORS_SCHEMA)
    out = audits.explain_gaps(universe, spark.createDataFrame(feed, S.OBSERVATIONS_SCHEMA), errors, dt.date(2021, 6, 30))
    assert {tuple(r) for r in out.collect()} == {
        ("bad US Equity", "name mismatch", "BAD US Equity"),
        ("Odd UQ", "name mismatch", "ODD LN Equity"),
        ("GONE US Equity", "no data", None),
        ("ERR", "vendor error", None),
    }
