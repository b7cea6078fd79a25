"""Jobs over a folder of corpus tables, one for each operator of this package.

Each takes a session and the folder that holds the tables as Parquet
(``documents``, ``pages``, ``benchmark``) and returns a row for each input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.llm import (
    chat,
    decontamination,
    main_text,
    near_duplicates,
    personal_data,
    quality,
    repeated_text,
    secret_scan,
    source_divergence,
    url_filter,
)
from retailcast.llm.bpe import Codec
from retailcast.llm.language import LanguageModel

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers; TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode the ids again, with
    digests of both to compare runs and tokenizers by."""
    codec = Codec(spark, vocabulary_path())
    encoded = table(spark, folder, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def held_out() -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from four fifths of the labelled documents and predict
    the language of all."""
    docs = table(spark, folder, "documents")
    model = LanguageModel.learn(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), model.predict(F.col("text"), spark).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.unknown", "p.languages"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return near_duplicates.classes(table(spark, folder, "documents")).select("doc_id", "class_id", "class_size", "n_links")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data, by form and by learned patterns."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", *personal_data.report(F.col("base"), F.col("learned")))


# Host, path and verdict of each rule.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its address or its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(table(spark, folder, "pages"), rules)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether it is kept."""
    return quality.judge(table(spark, folder, "documents"))


def format_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Format conversations for training and read turns and loss text back from the
    result, as digests that show that nothing was lost."""
    vocabulary = vocabulary_path()
    done = chat.format_conversations(spark, turns, vocabulary).select(
        "*", chat.read_turns(F.col("text")).alias("turns"),
        chat.read_loss(spark, vocabulary, F.col("ids"), F.col("loss")).alias("learned"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"), F.size("ids").cast("long").alias("n_tokens"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets, by form and by linked parts."""
    found = table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    return found.select("doc_id", *secret_scan.report(F.col("found")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge, and the words that set each apart."""
    return source_divergence.divergence(table(spark, folder, "documents")).select(
        "lang", "source", "part", "item", "value", "rank")


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that stand elsewhere before."""
    found = repeated_text.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
