"""Language identification of documents that may mix languages.

Every language is a distribution over hashed character n-grams, learned from
labelled documents. A document is a mixture of languages: each of its words
comes from one of them, with a likelihood from the word's n-grams, and
expectation-maximisation estimates the shares. A further component, the same
for all n-grams, takes words that no learned language explains. Of the
languages, a document keeps the set with the best penalised likelihood:
removing a language must cost more than half the logarithm of the number of
words.

Words are runs of letters; case is ignored. A document that is null or has no
letter gets the language ``und`` and score 0.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm import textscan as scan

UNDETERMINED = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
ORDERS = (1, 2, 3)
BLOCK_BYTES = 1 << 17
EM_ROUNDS = 10
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Labelled characters per language that a model is learned from, about.
SAMPLE_CHARS = 6_000_000
PIECE_CHARS = 10_000


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    """The lower case of every letter that has a single one, else itself."""
    table = np.arange(0x110000, dtype=np.uint32)
    for code in np.flatnonzero(scan.character_classes() == scan.LETTER):
        low = chr(code).lower()
        if len(low) == 1:
            table[code] = ord(low)
    return table


def _grams(data: np.ndarray, offsets: np.ndarray):
    """The words of a block of texts as runs of letters with one space on each
    side: text and position of each word, and the n-gram buckets that end at
    each character, one row per order (-1 where a gram would leave the word)."""
    points = scan.code_points(data)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    classes = scan.character_classes()[np.minimum(points, 0x10FFFF)]
    text_starts = np.searchsorted(lead, offsets[:-1])
    begin, end = scan.word_spans(classes, text_starts, lambda c: c == scan.LETTER)
    sizes = end - begin
    padded = np.full(int(sizes.sum()) + 2 * len(sizes), 0x20, np.uint32)
    starts = np.cumsum(sizes + 2) - (sizes + 2)
    padded[scan.ranges(starts + 1, sizes)] = _lower()[points[scan.ranges(begin, sizes)]]
    buckets = np.full((len(ORDERS), len(padded)), -1, np.int32)
    place = np.arange(len(padded)) - np.repeat(starts, sizes + 2)
    code = np.zeros(len(padded), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        # ``code`` holds the last ``order`` characters before each position.
        shifted = np.zeros_like(code)
        shifted[order - 1:] = padded[:len(padded) - order + 1]
        code = code * np.uint64(0x110001) + shifted
        if order in ORDERS:
            hashed = ((code + np.uint64(order)) * SPREAD >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            buckets[ORDERS.index(order)] = np.where(place >= order - 1, hashed, -1)
    text = np.searchsorted(text_starts, begin, "right") - 1
    return text, starts, buckets


def _count(batches):
    """Per batch of labelled texts, the number of each n-gram per language."""
    for batch in batches:
        langs, which = np.unique(np.array(batch.column(1).to_pylist(), object).astype(str), return_inverse=True)
        totals = np.zeros((len(langs), BUCKETS), np.int64)
        data, offsets = scan.text_buffers(batch.column(0))
        for first, last in scan.blocks(offsets, BLOCK_BYTES):
            text, starts, buckets = _grams(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            lang = np.repeat(which[first + text], np.diff(np.append(starts, buckets.shape[1])))
            for row in buckets:
                seen = row >= 0
                totals += np.bincount(lang[seen] * BUCKETS + row[seen], minlength=totals.size).reshape(totals.shape)
        lang, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs[lang].tolist(), pa.string()), pa.array(bucket.astype(np.int32)), pa.array(totals[lang, bucket])],
            ["lang", "bucket", "n"])


class LanguageModel:
    """Log probabilities of n-gram buckets for each learned language."""

    def __init__(self, langs: list[str], logs: np.ndarray):
        self.langs, self.logs = langs, logs

    @classmethod
    def learn(cls, labelled: DataFrame, text: str = "text", lang: str = "lang",
              sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
        """Learn from a table of texts and their languages; rows where either is
        null teach nothing.

        From each language come about ``sample_chars`` characters, so the work and
        the model are bounded. They are drawn in pieces of texts, by a hash of the
        piece and its position, so that a language with a few very long texts is
        learned too. The model has one number per language and bucket and is held
        by the driver.
        """
        rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
        volume = {r["lang"]: r["n"] for r in
                  rows.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect() if r["n"]}
        if not volume:
            return cls([], np.zeros((0, BUCKETS), np.float32))
        share = F.create_map(*[F.lit(x) for k, n in volume.items() for x in (k, min(1.0, sample_chars / n))])
        pieces = F.when(F.length("text") <= PIECE_CHARS, F.array("text")).otherwise(
            F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0)))
        draw = F.pmod(F.xxhash64("text", "position"), F.lit(1_000_000)) / 1e6
        counts = (rows.select(F.posexplode(pieces).alias("position", "text"), "lang")
                  .where(draw < share[F.col("lang")]).select("text", "lang")
                  .mapInArrow(_count, "lang string, bucket int, n long")
                  .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
        table = counts.toPandas()
        langs = sorted(table["lang"].unique())
        totals = np.zeros((len(langs), BUCKETS))
        totals[np.searchsorted(langs, table["lang"]), table["bucket"]] = table["n"]
        totals += 0.01
        return cls(langs, np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32))

    def predict(self, text: Column, spark) -> Column:
        """A struct for each text: ``lang``, the language with the largest share;
        ``score``, that share among the words (0 to 1); ``languages``, the chosen
        set with its shares; and ``unknown``, the share that no language explains."""
        model = spark.sparkContext.broadcast((self.langs, self.logs))
        return F.arrow_udf(_predicting(model), PREDICTION)(text)


PREDICTION = "lang string, score double, unknown double, languages array<struct<lang:string,share:double>>"


def _predicting(model):
    def predict(texts: pa.Array) -> pa.Array:
        return predict_batch(texts, *model.value)
    return predict


def _mixture(likes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray):
    """Shares and log likelihood of each text's mixture over its allowed
    components. Arrays have a row for each component."""
    shares = allowed / allowed.sum(axis=0)
    # With one component left there is nothing to estimate.
    for step in range(EM_ROUNDS + 1):
        total = np.zeros(likes.shape[1], np.float32)
        for like, share in zip(likes, shares):
            total += like * np.repeat(share, sizes)
        if step == EM_ROUNDS or allowed.sum(axis=0).max() == 1:
            return shares, np.add.reduceat(np.log(total), starts)
        total = 1 / total
        shares = np.stack([share * np.add.reduceat(like * total, starts) / sizes
                           for like, share in zip(likes, shares)])


def _choose(likes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The shares of the components that each text keeps (the last component is
    the unexplained rest). The smallest go as long as the likelihood lost is
    below the penalty for the shares saved."""
    k, n = likes.shape[0], len(starts)
    shares, fit = _mixture(likes, starts, sizes, np.ones((k, n), np.float32))
    todo = np.arange(n)
    while len(todo := todo[(shares[:, todo] > 0).sum(axis=0) > 1]):
        now, size = shares[:, todo], sizes[todo]
        small = np.where(now > 0, now, 2)
        # Shares of less than a word, or of a hundredth, go together.
        drop = small < np.maximum(0.01, np.minimum(0.5 / size, 0.5 / k))
        drop[small.argmin(axis=0), np.arange(len(todo))] = True
        kept = ((now > 0) & ~drop).astype(np.float32)
        fewer, fit_fewer = np.zeros_like(now), np.zeros(len(todo))
        for part in (np.flatnonzero(kept.sum(axis=0) == 1), np.flatnonzero(kept.sum(axis=0) > 1)):
            if len(part):
                rows = scan.ranges(starts[todo[part]], size[part])
                begins = np.cumsum(size[part]) - size[part]
                fewer[:, part], fit_fewer[part] = _mixture(likes[:, rows], begins, size[part], kept[:, part])
        better = fit[todo] - fit_fewer < 0.5 * np.log(size + 1) * (drop & (now > 0)).sum(axis=0)
        todo, fewer, fit_fewer = todo[better], fewer[:, better], fit_fewer[better]
        shares[:, todo], fit[todo] = fewer, fit_fewer
    return shares


def predict_batch(texts: pa.Array, langs: list[str], logs: np.ndarray) -> pa.Array:
    """The prediction of each text of an Arrow array."""
    n, k = len(texts), len(langs)
    found = np.zeros((n, k + 1))
    data, offsets = scan.text_buffers(texts)
    # The rest's n-grams are a tenth as likely as in an even spread.
    table = np.vstack([logs, np.full((1, BUCKETS), -np.log(BUCKETS) - 2.3, np.float32)]) / len(ORDERS)
    table = np.hstack([table, np.zeros((k + 1, 1), table.dtype)]).astype(np.float32)  # for index -1
    for first, last in scan.blocks(offsets, BLOCK_BYTES):
        text, starts, buckets = _grams(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        if not len(starts):
            continue
        # The overlapping n-grams of a word are no independent evidence: their
        # log probabilities count by the number of orders.
        words = np.stack([np.add.reduceat(sum(logs_of[row] for row in buckets), starts) for logs_of in table])
        likes = np.exp(np.maximum(words - words.max(axis=0), -60.0))
        owner, begins = np.unique(text, return_index=True)
        sizes = np.diff(np.append(begins, len(text)))
        found[first + owner] = _choose(likes, begins, sizes).T
    has = found.sum(axis=1) > 0
    best = found[:, :k].argmax(axis=1) if k else np.zeros(n, int)
    lang = [langs[b] if ok and k else UNDETERMINED for b, ok in zip(best, has)]
    score = found[np.arange(n), best] if k else np.zeros(n)
    which, column = np.nonzero(found[:, :k])
    upto = np.searchsorted(which, np.arange(n + 1)).astype(np.int32)
    parts = pa.StructArray.from_arrays(
        [pa.array([langs[c] for c in column], pa.string()), pa.array(found[which, column])], ["lang", "share"])
    return pa.StructArray.from_arrays(
        [pa.array(lang, pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(np.clip(found[:, k], 0, 1)),
         pa.ListArray.from_arrays(pa.array(upto), parts)],
        ["lang", "score", "unknown", "languages"])
