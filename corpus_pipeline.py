"""Prepare a text corpus: one stage after another, each over all that the one before kept.

Each stage takes ``(spark, docs, sf_dir)`` and returns documents with the columns they came with;
the last adds token ids.  ``run`` writes every stage's result to the session's shared folder and
reads it back for the next, so that a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeed.llm.bpe import encode_texts
from aerofeed.llm.decontaminate import find_benchmark_text
from aerofeed.llm.jobs import tokenizer_file
from aerofeed.llm.language import fit_languages, identify_languages
from aerofeed.llm.simhash import near_duplicates
from aerofeed.llm.suffix_dedup import remove_repeats
from aerofeed.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; the labels among them teach the languages.

    Without any label, every document with a letter stays.
    """
    model = fit_languages(docs)
    return identify_languages(docs, model).filter("not rejected").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Ids may be missing or repeated: documents are told apart by id and text, and one without an
    id is kept only if its whole group has none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5("text").alias("digest"))
    docs = docs.withColumn("_key", key)
    groups = near_duplicates(docs, "_key")
    first = groups.filter(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return docs.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def without_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that an earlier document holds; a document made of them alone goes.

    Shorter repeats are turns of phrase that unrelated documents share.
    """
    done = remove_repeats(docs, min_bytes=200, whole_characters=True)
    done = done.filter((F.size("spans") == 0) | (F.octet_length("kept") > 0))
    done = done.withColumn("text", F.when(F.size("spans") == 0, F.col("text")).otherwise(F.col("kept").cast("string")))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(F.size("hits") == 0).select(docs.columns)


def with_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_text", without_repeated_text),
    ("benchmark_text", without_benchmark_text),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the last one's result."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
