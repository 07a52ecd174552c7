"""Corpus jobs ``job(spark, tables_dir)`` over whole source tables.

Each job applies one operator of this package and returns a digest of its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bpe import encode_and_decode
from basketry.llm.embedding_links import near_duplicate_vectors
from basketry.llm.importance_sampling import rank_by_importance
from basketry.llm.language import fit_language_model, identify_language
from basketry.llm.licenses import scan_licenses
from basketry.llm.line_dedup import drop_repeated_lines
from basketry.llm.near_duplicates import near_duplicates
from basketry.llm.packing import pack_documents
from basketry.llm.ranked_search import search_ranked
from basketry.llm.source_mix import mix_sources
from basketry.llm.substring_dedup import cut_repeated_passages
from basketry.llm.url_filter import filter_urls
from basketry.llm.vector_search import top_matches
from basketry.sources.tables import read_table


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words kept of each document once passages of 13 words seen in earlier documents are cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", " "))
    return cut_repeated_passages(docs).select("doc_id", "n_words", "n_removed", text_digest(words).alias("kept_sha256"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines kept of each document once lines of earlier documents are dropped."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", text_digest(F.col("text")).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2,048 tokens with the corpus's source mixture."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    pieces = pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, vocabulary_file("byte_bpe_50k.tiktoken"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def exact_top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product of weights floor(64 x)."""
    rows = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    weights = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = rows.where(finite).select(F.col("vec_id").alias("id"), weights.alias("weights"))
    found = top_matches(vectors, vectors.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return filter_urls(read_table(spark, tables_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings of one label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every document in a sample of a quarter of the corpus towards the benchmark's word statistics."""
    return rank_by_importance(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_ranked(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take of every document so that sources weigh 3, 1, 2, 3, ... in a mixture of 1.5 times the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    own = F.col("sources")[0]
    return mix_sources(docs).select("doc_id", "size", own["size"].alias("source_size"), own["target"].alias("target"), "taken")
