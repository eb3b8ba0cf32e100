"""A Parquet table kept as a series of committed versions.

Each write goes to a new folder ``v<number>-<token>`` under the table path;
the folder counts once Spark's commit marker is in it.  Readers take the
highest committed version, so an interrupted write is simply ignored and the
rerun writes a higher version.  Nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelrank.sources.files import SUCCESS_MARKER, _fs_and_path

_VERSION = re.compile(r"^v(\d{9})-[0-9a-f]+$")


def committed_versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    fs, p = _fs_and_path(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), SUCCESS_MARKER)):
            out.append((int(m.group(1)), st.getPath().toString()))
    return sorted(out)


def all_version_numbers(spark: SparkSession, table: str) -> list[int]:
    fs, p = _fs_and_path(spark, table)
    if not fs.exists(p):
        return []
    return sorted(int(m.group(1)) for st in fs.listStatus(p) if (m := _VERSION.match(st.getPath().getName())))


def latest_version(spark: SparkSession, table: str) -> str | None:
    v = committed_versions(spark, table)
    return v[-1][1] if v else None


def read_latest(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    path = latest_version(spark, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def write_version(df: DataFrame, table: str, at_least: int = 0) -> str:
    """Write ``df`` as the next version (numbered at least ``at_least``); return its path."""
    spark = df.sparkSession
    nums = all_version_numbers(spark, table)
    n = max([at_least] + [x + 1 for x in nums])
    path = f"{table.rstrip('/')}/v{n:09d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path
