"""How far the sources of a language diverge in the words they use.

Words are runs of letters (any character beyond ASCII counts as one), with A-Z in
lower case. A language keeps the words that at least thirty of its documents hold.
Each source of a language, and the language itself, gives every kept word a
smoothed share, in billionths: 1 + floor(10^9 (count + 5) / (total + 5 words)).

``pair`` rows compare two sources of a language: the differences of their shares,
summed over all kept words. ``term`` rows name the fifty words that a source uses
most beyond its language.

Those fifty need no sort of a source's whole vocabulary. The lead of a word grows
with its count in the source and falls with its count in the language; on ties the
word first in UTF-8 order wins. A word that fifty others beat in all three cannot
be among the first fifty, whatever the totals are. So every partition keeps only
its skyband, the words with fewer than fifty such rivals, the skybands of all
partitions are merged into one, and only what is left is ranked exactly.

Null languages, sources and texts count as empty. Repeated rows count each time.
A source without words takes part in the pairs. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailcast.llm import textscan as scan
from retailcast.operators.joins import bounded_broadcast
from retailcast.session import materialize

MIN_DOCUMENTS = 30
TOP = 50
PRIOR = 5
SCALE_STEPS = 3  # shares are in thousandths of thousandths of thousandths
BROADCAST_ROWS = 100_000
# Texts are split into words in blocks of about this many bytes.
BLOCK_BYTES = 2 << 20
# Rows that a task sums up before it passes them on.
HELD_ROWS = 500_000
# Words compared at once with those kept before them.
BLOCK = 256

_LETTERS = bytes(b if b >= 0x80 or bytes([b]).isalpha() else 0x20 for b in range(256)).lower()


def word_counts(groups: np.ndarray, texts: pa.Array) -> Iterator[pa.Table]:
    """``group``, ``term``, ``n`` (occurrences) and ``docs`` of the words of each
    block of texts; ``groups`` numbers the group of each text."""
    data, offsets = scan.text_buffers(texts)
    for first, last in scan.blocks(offsets, BLOCK_BYTES):
        letters = data[offsets[first]:offsets[last]].tobytes().translate(_LETTERS)
        part = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(offsets[first:last + 1] - offsets[first]), pa.py_buffer(letters))
        words = pc.ascii_split_whitespace(part)
        flat = words.flatten().dictionary_encode()
        text = np.repeat(np.arange(first, last), words.value_lengths().to_numpy())
        terms = max(len(flat.dictionary), 1)
        in_text, n = np.unique(text * terms + flat.indices.to_numpy(), return_counts=True)
        key = groups[in_text // terms] * terms + in_text % terms
        order = np.argsort(key, kind="stable")
        begins = np.flatnonzero(np.diff(key[order], prepend=-1))
        if len(begins):
            key = key[order][begins]
            found = pa.table({"group": key // terms, "term": flat.dictionary.take(pa.array(key % terms)),
                              "n": np.add.reduceat(n[order], begins), "docs": np.diff(begins, append=len(order))})
            yield found.filter(pc.not_equal(found["term"], ""))


def _summed(parts: list[pa.Table], keys: list[str]) -> pa.Table:
    table = pa.concat_tables(parts).group_by(keys).aggregate([("n", "sum"), ("docs", "sum")])
    return table.rename_columns([*keys, "n", "docs"]) if table.column_names[0] == keys[0] else \
        table.rename_columns(["n", "docs", *keys])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word of a language that the task meets: its documents, and its
    count in every source."""
    numbers: dict[tuple[str, int], int] = {}
    held: list[pa.Table] = []

    def listed(table: pa.Table) -> Iterator[pa.RecordBatch]:
        langs, places = pa.array([lang for lang, _ in numbers]).dictionary_encode(), np.array([p for _, p in numbers], np.int32)
        group, terms = table["group"].to_numpy(), table["term"].combine_chunks().dictionary_encode()
        key = langs.indices.to_numpy()[group].astype(np.int64) * len(terms.dictionary) + terms.indices.to_numpy()
        order = np.argsort(key, kind="stable")
        begins = np.flatnonzero(np.diff(key[order], prepend=-1))
        key, upto = key[order][begins], pa.array(np.append(begins, len(order)).astype(np.int32))
        yield from pa.table({
            "lang": langs.dictionary.take(pa.array(key // len(terms.dictionary))),
            "term": terms.dictionary.take(pa.array(key % len(terms.dictionary))),
            "docs": np.add.reduceat(table["docs"].to_numpy()[order], begins),
            "places": pa.ListArray.from_arrays(upto, pa.array(places[group[order]])),
            "n": pa.ListArray.from_arrays(upto, pa.array(table["n"].to_numpy()[order]))}).to_batches(max_chunksize=50_000)

    for batch in batches:
        owners = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        groups = np.array([numbers.setdefault(o, len(numbers)) for o in owners], np.int64)
        for found in word_counts(groups, batch.column(2)):
            held.append(found)
            if sum(map(len, held)) > 2 * HELD_ROWS:
                held = [_summed(held, ["group", "term"])]
                if len(held[0]) > HELD_ROWS:
                    yield from listed(held.pop())
    if held:
        yield from listed(_summed(held, ["group", "term"]))


def keep_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a partition that enough documents of their language hold,
    each with its count in every source that uses it."""
    held: list[pa.Table] = []
    keys = ["lang", "term", "place"]
    for batch in batches:
        sizes = batch.column("places").value_lengths().to_numpy()
        owner = pa.array(np.repeat(np.arange(len(batch)), sizes))
        docs = np.zeros(len(owner), np.int64)
        docs[np.cumsum(sizes) - sizes] = batch.column("docs").to_numpy()
        held.append(pa.table({"lang": batch.column("lang").take(owner), "term": batch.column("term").take(owner),
                              "place": batch.column("places").flatten(), "n": batch.column("n").flatten(), "docs": docs}))
        if sum(map(len, held)) > 2 * max(HELD_ROWS, len(held[0])):
            held = [_summed(held, keys)]
    if not held:
        return
    rows = _summed(held, keys)
    common = _summed([rows], ["lang", "term"]).filter(pc.field("docs") >= MIN_DOCUMENTS).select(["lang", "term", "n"]).rename_columns(
        ["lang", "term", "lang_n"])
    rows = rows.join(common, ["lang", "term"], join_type="inner").sort_by([("lang", "ascending"), ("term", "ascending")])
    if not len(rows):
        return
    word = pc.binary_join_element_wise(rows["lang"], rows["term"], "\0").combine_chunks().dictionary_encode().indices.to_numpy()
    begins = np.flatnonzero(np.diff(word, prepend=-1))
    upto, one = pa.array(np.append(begins, len(rows)).astype(np.int32)), rows.take(pa.array(begins)).combine_chunks()
    lists = [pa.ListArray.from_arrays(upto, rows[c].combine_chunks()) for c in ("place", "n")]
    yield from pa.table([one["lang"], one["term"], one["lang_n"], *lists], ["lang", "term", "lang_n", "places", "n"]).to_batches()


def shares(counts: np.ndarray, totals: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The smoothed share of each count in billionths, 1 + floor(10^9 (count + 5) /
    (total + 5 words)), by long division: exact up to 9 * 10^15 words."""
    whole = totals + PRIOR * words
    share, rest = np.divmod(counts + PRIOR, whole)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def skyband(group: np.ndarray, lang: np.ndarray, terms: np.ndarray, k: int = TOP) -> np.ndarray:
    """Indexes of the words that fewer than ``k`` others beat: a word beats another
    with a count in the group no lower, one in the language no higher, and an
    earlier place in UTF-8 order (``terms`` are distinct)."""
    place = np.empty(len(terms), np.int64)
    place[np.argsort(terms)] = np.arange(len(terms))
    # In this order all rivals of a word come before it. Those kept suffice to
    # count: a rival that is not kept has k kept rivals, which beat the word too.
    order = np.lexsort((place, lang, -group))
    lang, place = lang[order], place[order]
    kept_lang, kept_place, kept, n = np.empty(len(order), np.int64), np.empty(len(order), np.int64), [], 0
    for first in range(0, len(order), BLOCK):
        last = min(first + BLOCK, len(order))
        rivals = ((kept_lang[:n] <= lang[first:last, None]) & (kept_place[:n] < place[first:last, None])).sum(axis=1)
        before = n
        for i in first + np.flatnonzero(rivals < k):
            own = (kept_lang[before:n] <= lang[i]) & (kept_place[before:n] < place[i])
            if rivals[i - first] + np.count_nonzero(own) < k:
                kept_lang[n], kept_place[n] = lang[i], place[i]
                kept.append(order[i])
                n += 1
    return np.array(kept, np.int64)


def _retain(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """The skyband of every language and source. From one table to the next only
    skybands are held, and at most twice as many rows not yet compared."""
    held: dict[tuple, list[pa.Table]] = {}

    def merged(parts: list[pa.Table]) -> pa.Table:
        rows = pa.concat_tables(parts)
        band = skyband(rows["n"].to_numpy(), rows["lang_n"].to_numpy(), np.array(rows["term"].to_pylist(), object))
        return rows.take(pa.array(band)).combine_chunks()

    for table in tables:
        table = table.sort_by([("lang", "ascending"), ("place", "ascending")])
        langs, places = table["lang"].to_pylist(), table["place"].to_pylist()
        starts = [i for i in range(len(langs)) if not i or (langs[i], places[i]) != (langs[i - 1], places[i - 1])]
        for first, last in zip(starts, [*starts[1:], len(langs)]):
            parts = held.setdefault((langs[first], places[first]), [])
            parts.append(table.slice(first, last - first))
            if sum(map(len, parts)) > 3 * max(len(parts[0]), 10_000):
                parts[:] = [merged(parts)]
    for parts in held.values():
        yield from merged(parts).to_batches()


_BAND = pa.schema([("lang", pa.string()), ("place", pa.int32()), ("term", pa.binary()),
                   ("n", pa.int64()), ("lang_n", pa.int64()), ("value", pa.int64())])
_BAND_SQL = "lang string, place int, term binary, n long, lang_n long, value long"


def retain_leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the words of a partition that a source uses more than its language, the
    skyband of each source."""
    def leads(batch: pa.RecordBatch) -> pa.Table:
        places = batch.column("places").flatten().to_numpy()
        word = np.repeat(np.arange(len(batch)), batch.column("places").value_lengths().to_numpy())
        totals, begins = batch.column("totals").flatten().to_numpy(), np.cumsum(batch.column("totals").value_lengths().to_numpy())
        begins = np.append(0, begins)[word]
        n, lang_n, words, lang_total = batch.column("n").flatten().to_numpy(), *[
            batch.column(c).to_numpy()[word] for c in ("lang_n", "words", "lang_total")]
        lead = shares(n, totals[begins + places], words) - shares(lang_n, lang_total, words)
        at = pa.array(word)
        return pa.table([batch.column("lang").take(at), pa.array(places), batch.column("term").take(at).cast(pa.binary()),
                         pa.array(n), pa.array(lang_n), pa.array(lead)], schema=_BAND).filter(pc.field("value") > 0)

    yield from _retain(map(leads, batches))


def merge_skybands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One skyband for each source from those of several partitions."""
    yield from _retain(pa.Table.from_batches([b]).cast(_BAND) for b in batches)


def sum_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two sources of a language, the differences of their shares summed
    over the words of a partition. A task holds a number for each pair, as many as the
    result has rows."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in dict.fromkeys(langs):
            rows = batch.filter(pa.array(langs == lang))
            totals, words = np.array(rows.column("totals")[0].as_py(), np.int64), rows.column("words")[0].as_py()
            total = sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
            step = max(1, 1_000_000 // len(totals))
            for first in range(0, len(rows), step):
                part = rows.slice(first, step)
                counts = np.zeros((len(part), len(totals)), np.int64)
                word = np.repeat(np.arange(len(part)), part.column("places").value_lengths().to_numpy())
                counts[word, part.column("places").flatten().to_numpy()] = part.column("n").flatten().to_numpy()
                share = np.ascontiguousarray(shares(counts, totals, np.int64(words)).T)
                for a in range(len(totals)):
                    total[a] += np.abs(share - share[a]).sum(axis=1)
    for lang, total in sums.items():
        for a, row in enumerate(total):
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([a], pa.int32()), pa.array([row])], ["lang", "place", "sums"])


def divergence(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item`` (the other source
    or the word), ``value`` (billionths) and ``rank`` within source and part."""
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = materialize(texts.select("lang", "source").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")
    numbered = texts.join(bounded_broadcast(names, BROADCAST_ROWS), ["lang", "source"]).select("lang", "place", "text")
    counts = numbered.mapInArrow(count_words, "lang string, term string, docs long, places array<int>, n array<long>")
    words = materialize(counts.repartition("lang", "term").mapInArrow(
        keep_common, "lang string, term string, lang_n long, places array<int>, n array<long>"), "common-words")

    used = words.select("lang", F.explode(F.arrays_zip("places", "n")).alias("u")).groupBy("lang", F.col("u.places").alias("place")).agg(
        F.sum("u.n").alias("total"))
    totals = names.join(used, ["lang", "place"], "left").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct(
        "place", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
    langs = materialize(totals.join(words.groupBy("lang").agg(F.count("*").alias("words"), F.sum("lang_n").alias("lang_total")), "lang")
                        .select("lang", F.col("sources.total").alias("totals"), "words", "lang_total"), "language-totals")
    rows = words.join(bounded_broadcast(langs, BROADCAST_ROWS, names), "lang")

    band = rows.mapInArrow(retain_leading, _BAND_SQL).repartition("lang", "place").mapInArrow(merge_skybands, _BAND_SQL)
    terms = band.select("lang", "place", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    sums = rows.mapInArrow(sum_differences, "lang string, place int, sums array<long>").select(
        "lang", "place", F.posexplode("sums").alias("other", "value")).groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    # Every two sources have a row, also where the language keeps no word.
    others = names.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = names.join(others, "lang").where("place <> other").join(sums, ["lang", "place", "other"], "left").select(
        "lang", "place", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return _ranked(terms).where(F.col("rank") <= TOP).union(_ranked(pairs)).join(
        bounded_broadcast(names, BROADCAST_ROWS), ["lang", "place"]).select("lang", "source", "part", "item", "value", "rank")


def _ranked(rows: DataFrame) -> DataFrame:
    """Rows with their rank by value; Spark orders strings by their UTF-8 bytes."""
    order = Window.partitionBy("lang", "place", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))
