"""Named text jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import (
    bpe,
    collocations,
    contamination,
    licenses,
    lm,
    merge_queue,
    minhash,
    passages,
    quality,
    sharding,
    suffixes,
    warc,
)
from ridepulse.llm.tables import read_texts
from ridepulse.session import new_work_dir

RANKS, TOKENIZER = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licenses(read_texts(spark, tables_dir))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded bytes.

    The rank file is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return _digests(bpe.round_trip(read_texts(spark, tables_dir), ranks))


def merged_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`token_round_trip`, by the merges of a tokenizer file from the same folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return _digests(merge_queue.round_trip(read_texts(spark, tables_dir), path))


def _digests(coded: DataFrame) -> DataFrame:
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives, and the records read back."""
    folder = new_work_dir(spark, "warc")
    return warc.read_archives(warc.write_archives(read_texts(spark, tables_dir, "pages"), folder), folder)


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_documents(read_texts(spark, tables_dir))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of nearly equal bytes."""
    return sharding.assign_shards(read_texts(spark, tables_dir)).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages of earlier ones."""
    left = suffixes.remove_repeats(read_texts(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model of the training documents."""
    return lm.score_documents(read_texts(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return minhash.group_documents(read_texts(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, edited copies included."""
    return contamination.find_leaks(read_texts(spark, tables_dir), read_texts(spark, tables_dir, "benchmark"))


def repeated_fuzzy_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds in the same or an edited form."""
    return passages.find_repeats(read_texts(spark, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language."""
    return collocations.find_collocations(read_texts(spark, tables_dir))
