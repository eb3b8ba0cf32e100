"""Intermediate tables of the corpus jobs, written where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelrank.session import work_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BLOOM_SCAN_SIZE = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run a job under some SQL settings and put the session's own back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return the table read back.

    Cuts lineage, so a lost executor costs a reread and not the whole job.  The
    write's shuffle files are dropped as soon as it ends, and joins that keep
    few rows of a large table may filter it before its shuffle.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    with settings(spark, {SHUFFLE_CLEANUP: "true", BLOOM_SCAN_SIZE: "1MB"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
