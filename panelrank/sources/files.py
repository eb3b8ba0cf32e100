"""File-level helpers: existence and commit checks, and CSV panels.

Everything goes through the Hadoop FileSystem of the session, so the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrank.sources.tables import sanitize

SUCCESS_MARKER = "_SUCCESS"
EMPTY_TEXT = "\ue000empty"  # stands for quoted empty text while a CSV file is parsed


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def path_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when the file or folder at ``path`` is replaced or written to."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    size, changed = fs.getContentSummary(p).getLength(), fs.getFileStatus(p).getModificationTime()
    return hashlib.md5(f"{p.toString()}|{size}|{changed}".encode()).hexdigest()[:16]


def read_csv_panel(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a header under an explicit schema.

    Empty cells, NaN and +/-Infinity become NULL; quoted empty text stays text,
    and quoted text may span lines.  A missing path is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nanValue", "NaN")
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", EMPTY_TEXT)
        .csv(path)
    )
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, F.lit("")).otherwise(F.col(c)) for c in texts})
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    return sanitize(df, doubles)


def write_csv_panel(df: DataFrame, path: str) -> None:
    """Write a panel as a CSV folder with a header line, replacing an earlier output.

    Doubles are written in Spark's shortest round-trip form, so reading the
    folder back under the same schema gives the exact values.  Text keeps its
    outer spaces, quotes and line breaks.
    """
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
