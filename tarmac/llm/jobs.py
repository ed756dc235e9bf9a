"""Corpus jobs over a folder of tables: one function a job, taking (spark, tables_dir).

Tables: ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (decontamination, exact_duplicates, filter_audit, html_text, language, mixing, near_duplicates,
                        quality, repeated_passages, sharding, toxicity, url_filter)
from tarmac.sources.storage import fresh_path, write_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page and its length."""
    return html_text.extract_main_text(_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of edits and the passage."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is worth training on."""
    scored = quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of 16 and a place in it for every document; equal texts stay together where they fit."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    slim = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("digest"))
    placed = sharding.assign_shards(slim, F.struct("size", "text_crc32", "digest"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every group of equal texts, after following the files as a stream."""
    docs = _table(spark, tables_dir, "documents")
    # As a pattern, the path lets a stream read a table that is one file as well as one that is a folder.
    arrivals = spark.readStream.schema(docs.schema).parquet(f"{tables_dir}/documents.parque[t]")
    index = fresh_path(spark, "text_index")
    exact_duplicates.follow_texts(arrivals, fresh_path(spark, "text_stream"), index)
    found = exact_duplicates.find_duplicates(docs, spark.read.parquet(index))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = language.in_language_test(_table(spark, tables_dir, "documents"))
    model = language.fit_languages(docs.where(~F.col("held_out")))
    return language.identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic."""
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def sharded_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; the texts are written once with a row number, which finds them again."""
    spark = docs.sparkSession
    own = docs.drop("shard", "slot")
    numbered = write_table(own.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("digest")),
                           fresh_path(spark, "documents"))
    placed = sharding.assign_shards(numbered.select("row", "digest"), F.col("digest"), shards)
    return numbered.join(placed.select("row", "shard", "slot"), "row").select("doc.*", "shard", "slot")


def filter_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order they could run."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier documents have too, in passages of 50 bytes or more."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
