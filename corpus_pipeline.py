"""Preparation of a text corpus for training, stage by stage.

Every stage takes the session, the documents that the stage before it kept, and the tables directory.  All but
the last return documents with the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.jobs import vocabulary_file
from basketry.llm.language import UNDETERMINED, fit_language_model, has_letter, identify_language
from basketry.llm.line_dedup import drop_repeated_lines
from basketry.llm.near_duplicates import near_duplicates
from basketry.llm.packing import pack_documents
from basketry.llm.substring_dedup import cut_repeated_passages
from basketry.sources.tables import read_table, shared_root, write_dataset


def _with_text(result: DataFrame, docs: DataFrame, removed: str) -> DataFrame:
    """The columns of ``docs`` with new texts and lengths, without documents of which nothing is left."""
    left = result.where((F.col(removed) == 0) | F.col("text").rlike("\\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told, with the prediction where ``lang`` is null.

    If no document has a label to learn from, all that have a letter are kept as they are.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(has_letter(F.col("text")))
    named = identify_language(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_seen_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones have."""
    return _with_text(drop_repeated_lines(docs), docs, "n_dropped")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of the smallest id from each group of near duplicates."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_seen_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return _with_text(cut_repeated_passages(docs), docs, "n_removed")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences with the mixture of sources."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_seen_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("passages", cut_seen_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored in the shared work folder."""
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        write_dataset(stage(spark, docs, tables_dir), f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
