"""Ready-made jobs over a data folder's text tables, each ``(spark, data_dir) -> DataFrame``.

They run an operator over a whole table and report digests of what it made.  Tokenizer files
come from the folder that ``TOKENIZER_DIR`` names, and files are written to the session's
shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeed.llm import chat, warc
from aerofeed.llm.bpe import encode_texts
from aerofeed.llm.centroids import cluster_vectors
from aerofeed.llm.decontaminate import find_benchmark_text
from aerofeed.llm.infill import fill_in_middle, original_text
from aerofeed.llm.language import fit_languages, identify_languages
from aerofeed.llm.passage_dedup import remove_repeated_passages
from aerofeed.llm.personal_data import find_personal_data
from aerofeed.llm.quality import judge_quality
from aerofeed.llm.simhash import near_duplicates
from aerofeed.llm.suffix_dedup import remove_repeats
from aerofeed.llm.token_store import read_tokens, write_tokens
from aerofeed.session import run_dir


def documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", *more)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in a 50-byte string of an earlier one, and a digest of the rest."""
    done = remove_repeats(documents(spark, data_dir))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return done.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in 20 words which occur earlier, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a store, and report each document's place and checksum in it."""
    folder = run_dir(spark, "tokens")
    write_tokens(documents(spark, data_dir), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(spark, folder).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                             F.crc32("ids").alias("ids_crc32"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the formatted text."""
    done = chat.format_conversations(turns)
    text, learned = chat.formatted_text(F.col("segments")), chat.learned_text(F.col("segments"))
    done = done.select("conv_id", "valid", text.alias("formatted"), learned.alias("learned"))
    done = done.withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's word-level token ids and of the text decoded from them."""
    done = encode_texts(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), decode=True)
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that belong to passages of benchmark items, and which items."""
    found = find_benchmark_text(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir, "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                                           "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether quality rules keep it."""
    return judge_quality(documents(spark, data_dir, "lang", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and report each record as read back."""
    folder = run_dir(spark, "warc")
    pages = warc.mark_revisits(spark.read.parquet(f"{data_dir}/pages.parquet"))
    whole = warc.write_archives(pages, f"{folder}/whole")
    files = [f"{folder}/{name}" for name in ("whole-files", "files")]
    whole.write.parquet(files[0])
    n = max(1, spark.read.parquet(files[0]).count())
    warc.normalise_archives(spark.read.parquet(files[0]).repartition(n, "file"), f"{folder}/records").write.parquet(files[1])
    return warc.read_archives(spark.read.parquet(files[1]).repartition(n, "file")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the first document of its group of near duplicates."""
    return near_duplicates(documents(spark, data_dir))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in 16 clusters after three rounds, with distances, inertia and a digest of each centroid."""
    vectors, clusters = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding", size=64)
    total = sum(row.inertia for row in clusters.select("inertia").collect())
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"),
                               F.lit(total).cast("long").alias("inertia"), centroid.alias("centroid_sha256"))
    return vectors.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                    "centroid_sha256")


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents rearranged for filling in their middle, and digests of output and restored text."""
    done = fill_in_middle(documents(spark, data_dir))
    return done.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: how many items of the four plain kinds, and where all items are."""
    done = find_personal_data(documents(spark, data_dir)).select("doc_id", "spans")
    plain = ["email", "ip", "card", "phone"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return done.select("doc_id", *map(count, plain), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(plain))), 256)
                       .alias("base_sha256"), listed(F.col("spans")).alias("spans"))
