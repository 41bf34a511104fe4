"""Jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.byte_bpe import decode_tokens, encode_texts
from cartlens.llm.compression_quality import fit_quality, score_quality
from cartlens.llm.language_model import score_texts, train
from cartlens.llm.mixing import mixing_rates
from cartlens.llm.quality_rules import POLICIES, passes, rule_ledger
from cartlens.llm.simhash import near_duplicates
from cartlens.llm.token_counts import count_tokens
from cartlens.llm.vector_search import top_k, usable, whole_steps
from cartlens.llm.word_bpe import decoded_words, encode_words
from cartlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def document_tokens_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to, to verify a tokenized copy."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return decode_tokens(encoded, ranks).withColumn("decoded_sha256", F.sha2("bytes", 256)).drop("bytes")


def document_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids under the lower-case word vocabulary, and of the text they decode to."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    return encode_words(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded_words(F.col("tokens"), vocabulary), 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules, and whether the strict policy keeps it."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(POLICIES["length-and-repetition"])).alias("base_failed"), passes(POLICIES["strict"]).alias("kept"),
        "failed", "n_capitals", "n_lines")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of a good quality label; a third of the ids is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate group it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the largest inner product for each hundredth id, over components in steps of 1/1024."""
    rows = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding"))) \
        .select("vec_id", whole_steps(F.col("embedding")).alias("vector"))
    return top_k(rows, F.col("vec_id") % 100 == 0, k=10, id_col="vec_id") \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 chance by word counts and by the context model; a fifth of the ids is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(docs, train(docs.where(~held_out))).withColumn("held_out", held_out)


#: Shares of languages wanted in a training mix.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of the documents that people have looked at."""
    return read_table(spark, data_dir, "documents").select("doc_id", F.col("lang").alias("domain")) \
        .join(read_table(spark, data_dir, "labels").select("doc_id").distinct(), "doc_id", "left_semi")


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that the languages have their shares of the tokens."""
    return mixing_rates(read_table(spark, data_dir, "documents"), language_labels(spark, data_dir), LANGUAGE_SHARES, least_rate=1.0)
