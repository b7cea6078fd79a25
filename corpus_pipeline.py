"""From raw documents to token ids, in five stages.

Documents in no known language, near duplicates and documents with benchmark
passages go; secrets are masked; what remains is encoded. Each stage reads what
the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.llm import decontamination, near_duplicates, secret_scan
from retailcast.llm.bpe import Codec
from retailcast.llm.corpus_jobs import table, vocabulary_path
from retailcast.llm.language import UNDETERMINED, LanguageModel
from retailcast.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains;
    give the others a language where they lack one."""
    name = "language"
    while name in docs.columns:
        name += "_"
    found = LanguageModel.learn(docs).predict(F.col("text"), spark)
    known = (F.col(f"{name}.lang") != UNDETERMINED) & (F.col(f"{name}.unknown") <= 0.5)
    return docs.withColumn(name, found).where(known).withColumn(
        "lang", F.coalesce("lang", f"{name}.lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; no document goes."""
    return secret_scan.mask_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ids take the place of text."""
    codec = Codec(spark, vocabulary_path())
    return docs.select("doc_id", "lang", "source", codec.encode(F.col("text")).alias("ids")).withColumn(
        "n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop contaminated", drop_contaminated),
    ("mask secrets", mask_secrets),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
