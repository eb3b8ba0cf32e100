"""Latest known value per security and field, maintained from the feed as a stream.

The feed is read with Structured Streaming's file source.  A streaming
aggregate keeps, per (Ticker, field), the non-missing delivery with the
greatest (Date, ingest_seq); its state lives in the checkpoint, so a stopped
query resumes from its last committed micro-batch without losing or
repeating input.  Late rows (an old Date arriving with a high ingest_seq)
simply lose to later dates, as they should; missing deliveries never enter
the state, so they cannot erase a value.

Each micro-batch's updated keys are upserted into a versioned Parquet table
(``foreachBatch``); upserting by key is idempotent, so a replayed micro-batch
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank import schema as S
from panelrank.functions.columns import finite_or_null
from panelrank.session import work_path
from panelrank.sources import versioned
from panelrank.sources.files import is_directory

LATEST_VALUES_SCHEMA = "Ticker string, field string, value_date date, value double, ingest_seq bigint"


def latest_values_aggregate(stream: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregate: per (Ticker, field) the best non-missing delivery."""
    clean = stream.withColumn("value", finite_or_null("value")).filter(F.col("value").isNotNull())
    order = F.struct(S.DATE, S.INGEST_SEQ)
    best = F.max_by(F.struct(F.col(S.DATE).alias("value_date"), "value", S.INGEST_SEQ), order).alias("b")
    return clean.groupBy(S.TICKER, "field").agg(best).select(
        S.TICKER, "field", "b.value_date", "b.value", f"b.{S.INGEST_SEQ}"
    )


def _upsert(table: str):
    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        current = versioned.read_latest(spark, table, LATEST_VALUES_SCHEMA)
        if current is None:
            merged = batch
        else:
            merged = current.join(batch.select(S.TICKER, "field"), on=[S.TICKER, "field"], how="left_anti").unionByName(
                batch
            )
        versioned.write_version(merged.select(*[c.split()[0] for c in LATEST_VALUES_SCHEMA.split(", ")]), table, epoch)

    return apply


def run_latest_values_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    file_glob: str = "observations*.parquet",
    files_per_batch: int | None = None,
) -> None:
    """Process every feed file available under ``source_dir`` and stop (restartable)."""
    reader = spark.readStream.schema(
        "Ticker string, Date date, field string, value double, ingest_seq bigint"
    ).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    query = (
        latest_values_aggregate(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_latest_values(spark: SparkSession, table: str) -> DataFrame:
    df = versioned.read_latest(spark, table, LATEST_VALUES_SCHEMA)
    if df is None:
        return spark.createDataFrame([], "Ticker string, field string, value_date date, value double")
    return df.select(S.TICKER, "field", "value_date", "value")


def stream_latest_values(spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the stream over the feed in ``data_dir`` and return the resulting table."""
    base = work_path(spark, "latest_values")
    table = table or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    feed = f"{data_dir}/observations.parquet"
    if is_directory(spark, feed):
        run_latest_values_stream(spark, feed, table, checkpoint, file_glob="*.parquet")
    else:
        run_latest_values_stream(spark, data_dir, table, checkpoint, file_glob="observations.parquet")
    return read_latest_values(spark, table)
