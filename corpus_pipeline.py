"""From raw documents to a searchable store of token ids, in five stages.

Every stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  :func:`run` writes each stage's result and
reads it again, so a stage that fails is repeated from a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.decontamination import find_benchmark_items
from panelrank.llm.intermediate import saved
from panelrank.llm.mixing import mix_sources
from panelrank.llm.ngram_join import similar_documents
from panelrank.llm.quality_rules import judge
from panelrank.llm.token_store import read_token_shards, tokenizer_path, write_token_shards
from panelrank.session import work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and rows without a ``doc_id``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.join(judge(docs, labels).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word sequences, keep the one with the smallest ``doc_id``."""
    others = similar_documents(docs, n=5, percent=80).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def order_by_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort all documents so that the sources follow their target weights from the first row on."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return mix_sources(rows).orderBy("position").select("document.*")


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents in the order of their files, and report what the token shards hold."""
    path = work_path(spark, "mixed-shards")
    order = F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    write_token_shards(docs, path, tokenizer_path(), order)
    return read_token_shards(spark, path)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", order_by_mixture),
    ("token ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
