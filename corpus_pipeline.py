"""From raw documents to a sharded training corpus, one stage after the other.

Every stage takes (spark, documents, folder of tables), works on all rows that
the stage before it kept, and returns the next table of documents. ``run`` writes
each as Parquet under the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.decontamination import without_benchmark
from tarmac.llm.jobs import sharded_documents
from tarmac.llm.mixing import mixed
from tarmac.llm.near_duplicates import keep_one_of_each_group
from tarmac.llm.quality import keep_good
from tarmac.sources.storage import fresh_path, write_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixed(docs)


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents into 16 even shards, repeated texts together."""
    return sharded_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mix", mix),
    ("shards", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), fresh_path(spark, f"corpus-{name}"))
    return docs
