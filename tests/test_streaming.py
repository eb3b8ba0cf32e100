"""The latest-values stream resumes from its checkpoint without loss or double counting."""

import pyarrow.parquet as pq

from panelrank.plans import reference_sql as R
from panelrank.streaming.latest_values import read_latest_values, run_latest_values_stream, stream_latest_values

from helpers import assert_same_rows, sql_rows


def test_stream_resumes_after_stop(spark, small_dir, tmp_path):
    feed = pq.read_table(f"{small_dir}/observations.parquet")
    n = feed.num_rows
    src = tmp_path / "feed"
    src.mkdir()
    # Deliver the feed in three files; the stream is stopped after the first.
    cuts = [0, n // 3, 2 * n // 3, n]
    pq.write_table(feed.slice(cuts[0], cuts[1] - cuts[0]), src / "observations-0.parquet")
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    run_latest_values_stream(spark, str(src), table, ck, files_per_batch=1)
    for i in (1, 2):
        pq.write_table(feed.slice(cuts[i], cuts[i + 1] - cuts[i]), src / f"observations-{i}.parquet")
    run_latest_values_stream(spark, str(src), table, ck, files_per_batch=1)
    # A third run with nothing new leaves the table as it is.
    run_latest_values_stream(spark, str(src), table, ck, files_per_batch=1)
    cols, expected = sql_rows(small_dir, R.LATEST_KNOWN_VALUES_SQL)
    assert_same_rows(read_latest_values(spark, table), cols, expected)


def test_stream_reads_a_feed_stored_as_a_folder(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/observations.parquet").repartition(3).write.parquet(str(tmp_path / "observations.parquet"))
    cols, expected = sql_rows(small_dir, R.LATEST_KNOWN_VALUES_SQL)
    assert_same_rows(stream_latest_values(spark, str(tmp_path)), cols, expected)
