"""Benchmark decontamination by a positional inverted index.

Every ten consecutive words of a benchmark item are a phrase; an item of fewer
words is one phrase. For each phrase the two terms that the fewest training texts
hold are looked up: the index has the positions of these terms in the training
texts. Position lists, shifted by the terms' places in the phrase, are
intersected from the rarest term on. What remains is compared with the text word
by word, which tells exact matches from near ones (eight of ten words in place).

Words are runs of letters and digits; A to Z are taken as a to z. Null texts have
no words, items without words match nothing, and repeated items count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.columns import let, text_key
from retailcast.operators.joins import bounded_broadcast
from retailcast.session import materialize

# All but ASCII letters and digits separates words; what is not ASCII belongs to them.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHRASE = 10
NEAR_SHARE = 0.8
BROADCAST_ROWS = 1_000_000


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def phrases(benchmark: DataFrame, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Distinct phrases: ``phrase`` (a number), ``terms`` and the ``items`` with it."""
    def cut(words: Column) -> Column:
        return F.when(F.size(words) == 0, F.array().cast("array<array<string>>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - PHRASE + 1, F.lit(1))), lambda i: F.slice(words, i, PHRASE)))

    every = benchmark.select(F.col(item_id).cast("string").alias("item"), F.explode(let(split_words(F.col(text)), cut)).alias("terms"))
    return materialize(every.groupBy("terms").agg(F.collect_set("item").alias("items"))
                       .withColumn("phrase", F.monotonically_increasing_id()), "phrases")


def rarest_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """The one or two rarest terms of each phrase: ``phrase``, ``term``, ``place``
    (from 0) and ``rank``. Rarity is the number of texts in ``texts`` (a column
    ``words``) that hold the term."""
    terms = materialize(found.select("phrase", F.posexplode("terms").alias("place", "term"))
                        .groupBy("phrase", "term").agg(F.min("place").alias("place")), "phrase-terms")
    known = bounded_broadcast(terms.select("term").distinct(), BROADCAST_ROWS)
    counts = texts.select(F.explode(F.array_distinct("words")).alias("term")).join(known, "term").groupBy("term").agg(
        F.count("*").alias("n"))
    # A phrase with a term that no text holds cannot occur.
    ranked = terms.join(counts, "term", "left").groupBy("phrase").agg(
        F.slice(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place"))), 1, 2).alias("best"))
    return materialize(ranked.where(F.col("best")[0]["n"] > 0).select("phrase", F.posexplode("best").alias("rank", "t"))
                       .select("phrase", "rank", "t.term", "t.place"), "rarest-terms")


def positional_index(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of the wanted terms: ``term``, ``text_key`` and ``position`` (from
    0), once per distinct text."""
    wanted = bounded_broadcast(terms.select("term").distinct(), BROADCAST_ROWS)
    return materialize(texts.select("text_key", F.posexplode("words").alias("position", "term"))
                       .join(wanted, "term").distinct(), "postings")


def matches(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Per distinct training text with a match: ``text_key``, ``hits`` (start and
    end of each exact phrase, in words), ``items`` (those whose phrases occur) and
    ``near_items`` (those with a near match only)."""
    texts = documents.select(text_key(F.col(text)).alias("text_key"), split_words(F.col(text)).alias("words"))
    found = phrases(benchmark)
    terms = rarest_terms(found, texts)
    index = positional_index(texts, terms)
    placed = index.join(terms, "term").select(
        "text_key", "phrase", (F.col("position") - F.col("place")).alias("start"), "rank").where("start >= 0")
    rarest = placed.where("rank = 0").drop("rank")
    second = placed.where("rank = 1").drop("rank")
    single = terms.groupBy("phrase").agg(F.max("rank").alias("last")).where("last = 0").select("phrase")
    both = rarest.join(second, ["text_key", "phrase", "start"]).union(
        rarest.join(single, "phrase", "left_semi").select("text_key", "phrase", "start"))
    places = materialize(both.join(found, "phrase").groupBy("text_key").agg(
        F.collect_set(F.struct("start", "terms", "items")).alias("places")), "phrase-places")
    wanted = bounded_broadcast(places.select("text_key"), BROADCAST_ROWS)
    bodies = texts.join(wanted, "text_key").groupBy("text_key").agg(F.first("words").alias("words"))

    def check(words: Column) -> Column:
        return F.transform("places", lambda p: let(F.slice(words, p["start"] + 1, F.size(p["terms"])), lambda here: F.struct(
            p["start"].alias("start"), (p["start"] + F.size(p["terms"])).alias("end"), p["items"].alias("items"),
            (here == p["terms"]).alias("exact"),
            (F.size(F.filter(F.arrays_zip(here.alias("a"), p["terms"].alias("b")), lambda z: z["a"] == z["b"]))
             >= NEAR_SHARE * PHRASE).alias("near"))))

    checked = places.join(bodies, "text_key").select("text_key", let(F.col("words"), check).alias("c"))
    exact, near = F.filter("c", lambda x: x["exact"]), F.filter("c", lambda x: x["near"] & ~x["exact"])
    items = F.array_distinct(F.flatten(F.transform(exact, lambda x: x["items"])))
    return materialize(checked.select(
        "text_key", F.sort_array(F.array_distinct(F.transform(exact, lambda x: F.struct(x["start"], x["end"])))).alias("hits"),
        F.sort_array(items).alias("items"),
        F.sort_array(F.array_except(F.flatten(F.transform(near, lambda x: x["items"])), items)).alias("near_items"))
        .where("size(hits) > 0 or size(near_items) > 0"), "phrase-matches")


def covered(hits: Column) -> Column:
    """How many words lie in at least one of the sorted intervals."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(hits, start, lambda done, hit: F.struct(
        F.greatest(done["end"], hit["end"]).alias("end"),
        (done["total"] + F.greatest(hit["end"] - F.greatest(hit["start"], done["end"]), F.lit(0))).alias("total")),
        lambda done: done["total"])


def contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """A row per document: the columns in ``keep``, ``n_words``, ``n_hit`` (words
    in exact matches), ``items``, ``near_items`` and ``contaminated``."""
    found = matches(documents, benchmark, text)
    none = F.array().cast("array<string>")
    # Counting needs no list of words: each becomes one character that no
    # separator is.
    marks = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), ANY_CASE_WORD, "0")
    n_words = F.length(marks) - F.length(F.replace(marks, F.lit("0"), F.lit("")))
    return (documents.select(*keep, text_key(F.col(text)).alias("text_key"), n_words.cast("long").alias("n_words"))
            .join(found, "text_key", "left")
            .select(*keep, "n_words", F.coalesce(covered(F.col("hits")), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
                    F.coalesce(F.size("hits") > 0, F.lit(False)).alias("contaminated")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without a phrase of a benchmark item."""
    found = matches(documents, benchmark, text).where(F.size("hits") > 0).select(F.col("text_key").alias("hit_key"))
    return documents.join(bounded_broadcast(found, BROADCAST_ROWS), text_key(F.col(text)) == F.col("hit_key"), "left_anti")
