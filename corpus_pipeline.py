"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, sf_dir), with the data folder for its labels, and
works on all documents that the stage before it has kept.  All but the last
return the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.byte_bpe import encode_texts
from cartlens.llm.compression_quality import fit_quality, score_quality
from cartlens.llm.jobs import LANGUAGE_SHARES, language_labels, tokenizer_file
from cartlens.llm.mixing import mixing_rates, repeat_documents
from cartlens.llm.quality_rules import POLICIES, keep_passing, rule_ledger
from cartlens.llm.simhash import drop_near_duplicates
from cartlens.sources.store import table_root, write_new
from cartlens.sources.tables import read_table


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every rule of the strict policy."""
    ledger = rule_ledger(docs.select("text", F.struct(*docs.columns).alias("_row")))
    return keep_passing(ledger, POLICIES["strict"]).select("_row.*")


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than bad; learnt from all labelled documents, rejected ones included."""
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, score_col="_quality").where("_quality >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once or more, so that the languages have their shares of the tokens."""
    return repeat_documents(docs, mixing_rates(docs, language_labels(spark, sf_dir), LANGUAGE_SHARES, least_rate=1.0))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", keep_one_of_each_group),
    ("language mix", mix_languages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored, so a later stage never repeats an earlier one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_new(stage(spark, docs, sf_dir), table_root(spark, "corpus", name.replace(" ", "-"))))
    return docs
