"""From raw documents to token ids: the corpus pipeline.

Each stage takes (spark, docs, tables_dir), works on all documents that the
stage before kept, and returns a DataFrame. All but the last return the columns
of ``documents``. Between stages the documents are written as Parquet and read
again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import bpe, contamination, minhash, quality, suffixes
from ridepulse.llm.jobs import RANKS
from ridepulse.llm.tables import read_texts
from ridepulse.session import written


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among those of ``rejected``.

    The ids are written first. Spark then knows their size, and while they are few it
    sends them to the documents instead of shuffling all texts.
    """
    ids = written(rejected.select("doc_id").distinct(), "rejected-ids")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; a null or empty text doesn't.

    Rows of one id share its fate; rows without an id can't be told apart and stay.
    """
    return without(docs, quality.judge_documents(docs).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id of each near-duplicate group.

    Rows of one id share its fate; rows without an id and empty texts stay.
    """
    return without(docs, minhash.group_documents(docs).where("NOT kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; a document with nothing left goes.

    Cuts are widened to whole characters, and ``n_chars`` follows the new text. Rows
    of one id don't cut each other, and a row without an id counts as the first of all.
    """
    carried = [name for name in docs.columns if name not in ("doc_id", "text")]
    left = suffixes.remove_repeats(docs.withColumn("is_null", F.isnull("text")), *carried, "is_null", whole_characters=True)
    text = F.when(~F.col("carried.is_null"), F.col("kept").cast("string"))
    left = left.select("doc_id", text.alias("text"), *(F.col(f"carried.`{name}`") for name in carried), "n_removed")
    if "n_chars" in carried:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.where("n_removed = 0 OR text RLIKE '[^ \\\\t-\\\\r]'").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table. Rows without an id can't be told apart and stay."""
    return without(docs, contamination.find_leaks(docs, read_texts(spark, tables_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return bpe.round_trip(docs, ranks).select("doc_id", "n_tokens", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_texts(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
