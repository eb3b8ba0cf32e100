"""Each table job against its reference SQL in DuckDB, on the small and the odd data."""

import pytest
from panelrank.plans import reference_sql as R

from helpers import assert_same_rows, sql_rows


def test_delivery_upsert_and_stream(spark, small_dir, tmp_path):
    from panelrank.plans.deliveries import merge_deliveries, merge_feed_in_batches
    from panelrank.sources.tables import read_observations
    from panelrank.streaming.latest_values import stream_latest_values

    cols, expected = sql_rows(small_dir, R.CURRENT_VALUES_SQL)
    table = str(tmp_path / "current")
    assert_same_rows(merge_feed_in_batches(spark, small_dir, table, batches=3), cols, expected)
    # Applying the whole feed again changes nothing.
    assert_same_rows(merge_deliveries(spark, table, read_observations(spark, small_dir)), cols, expected)
    cols, expected = sql_rows(small_dir, R.LATEST_KNOWN_VALUES_SQL)
    assert_same_rows(stream_latest_values(spark, small_dir), cols, expected)
