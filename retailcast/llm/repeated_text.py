"""Repeated passages, found by a radix sort of text suffixes to limited depth.

A byte is removed if it lies in a string of a hundred bytes that also starts
earlier, in a document of smaller id or further up in the same document. Strings
are judged on the texts as given, so overlapping ones count, and matches never run
from one document into the next.

Only the first hundred bytes of a suffix matter. A radix sort to that depth, most
significant digit first, puts suffixes with the same hundred bytes into one group
and all others apart; suffixes that are alone after a digit take no part in later
passes. It runs twice:

* First whole runs of suffixes are sorted. In every window of a hundred bytes one
  place is its anchor, the 32 bytes with the smallest hash. Equal windows have equal
  anchors, so the anchor is the first digit; a run of windows that share one anchor
  moves as one row. Runs whose anchor is found nowhere else are unique and drop out.
  The second digit is the content of the whole run: later copies are removed.
* What is left are runs that agree in part. Their suffixes are sorted one by one,
  by the first fifty bytes and then by the last fifty.

Digits are fingerprints, 96 bits or more a suffix. Tasks sort what they hold and
pass on only the first of equal suffixes, so a passage in a third of all documents
reaches the next task once from each.

Null texts count as empty. Documents without an id come last. Documents of equal id
have the same place in that order: what stands at the same place in two of them is
earlier in neither.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm import textscan as scan
from retailcast.session import materialize

DEPTH = 100
ANCHOR = 32
HALF = DEPTH // 2
LAST = 2**63 - 1


@dataclass(frozen=True)
class Memory:
    """How much a task holds. Results do not depend on it."""

    # Texts are scanned in blocks of about this many bytes, longer ones in pieces.
    block_bytes: int = 1 << 19
    # Suffixes that a task sorts before it passes them on.
    suffixes: int = 2_000_000
    # Runs with one anchor but different content that a task passes on for comparison;
    # all others are sorted suffix by suffix.
    runs_of_anchor: int = 256



# A run of ``size`` suffixes from place ``at`` of a text with its two digits. ``doc``
# orders texts and ``key`` tells texts of equal ``doc`` apart.
SUFFIX = np.dtype([("doc", "i8"), ("key", "i8"), ("at", "i4"), ("size", "i4"), ("high", "u8"), ("low", "u4")])
PLACE = ("doc", "key", "at", "size")
# Still to sort, sorted as runs but not yet one by one, and found to stand earlier too.
WAITING, OPEN, REMOVED = 0, 1, 2
DEALT = "block int, fate int, n int, first long, doc binary, key binary, at binary, size binary, high binary, low binary"
FOUND = "doc long, key long, at array<int>, size array<int>"


def anchors(data: np.ndarray) -> np.ndarray:
    """The place of the anchor of each window: the leftmost of its smallest hashes."""
    hashes = scan.window_hashes(data, ANCHOR)
    least = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, DEPTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & np.uint64(0xFFFFFF)).astype(np.int64)


def pieces(offsets: np.ndarray, block_bytes: int) -> Iterator[tuple[int, int, int, int]]:
    """Blocks of texts as first and last text, first and last byte. A text longer than
    a block comes in pieces that share the bytes of all windows between them."""
    for first, last in scan.blocks(offsets, block_bytes):
        begin, end = int(offsets[first]), int(offsets[last])
        while end - begin > 2 * block_bytes:
            yield first, last, begin, begin + block_bytes + DEPTH - 1
            begin += block_bytes
        yield first, last, begin, end


def runs(docs: np.ndarray, keys: np.ndarray, texts: pa.Array, block_bytes: int) -> Iterator[np.ndarray]:
    """The runs of suffixes of each block of texts, by anchor and content."""
    data, offsets = scan.text_buffers(texts)
    for first, last, begin, end in pieces(offsets, block_bytes):
        if end - begin < DEPTH:
            continue
        block = data[begin:end]
        anchor = anchors(block)
        text = np.repeat(np.arange(first, last), np.diff(np.clip(offsets[first:last + 1], begin, end)))[:len(anchor)]
        whole = np.arange(len(anchor)) + begin + DEPTH <= offsets[text + 1]
        new = whole.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        if not len(at):
            continue
        size = np.add.reduceat(whole, at)
        out = np.zeros(len(at), SUFFIX)
        out["doc"], out["key"], out["at"], out["size"] = docs[text[at]], keys[text[at]], at + begin - offsets[text[at]], size
        out["high"] = scan.span_hashes(block, anchor[at], anchor[at] + ANCHOR)
        out["low"] = scan.span_hashes(block, at, at + size + DEPTH - 1) >> np.uint64(32)
        yield out


def single_suffixes(docs: np.ndarray, keys: np.ndarray, texts: pa.Array, ats: pa.Array, sizes: pa.Array,
                    block_bytes: int) -> Iterator[np.ndarray]:
    """The suffixes of given runs, each by itself, with its two halves as digits."""
    data, offsets = scan.text_buffers(texts)
    owner = np.repeat(np.arange(len(texts)), ats.value_lengths().to_numpy())
    begin, size = offsets[owner] + ats.flatten().to_numpy(), sizes.flatten().to_numpy()
    order = np.argsort(begin, kind="stable")
    owner, begin, size = owner[order], begin[order], size[order]
    for _, _, low, high in pieces(offsets, block_bytes):
        part = slice(*np.searchsorted(begin, [low, max(high - DEPTH + 1, low)]))
        if part.start == part.stop:
            continue
        # A run may reach beyond its piece.
        reach = int((begin[part] + size[part]).max()) + DEPTH - 1
        halves, at = scan.window_hashes(data[low:reach], HALF), scan.ranges(begin[part], size[part])
        text = np.repeat(owner[part], size[part])
        out = np.zeros(len(at), SUFFIX)
        out["doc"], out["key"], out["at"], out["size"] = docs[text], keys[text], at - offsets[text], 1
        out["high"], out["low"] = halves[at - low], halves[at - low + HALF] >> np.uint64(32)
        yield out


def radix_sort(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by digits, the most significant first, and within equal ones by place.
    Returns the order of all suffixes that share their first digit with another, and
    where groups of equal first digits and of equal content start in it."""
    order = np.argsort(suffixes["high"], kind="stable")
    high = suffixes["high"][order]
    same = high[1:] == high[:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    rest = suffixes[order]
    order = order[np.lexsort((rest["key"], rest["at"], rest["doc"], rest["low"], rest["high"]))]
    high, low = suffixes["high"][order], suffixes["low"][order]
    first = np.ones(len(order), bool)
    first[1:] = high[1:] != high[:-1]
    equal = first.copy()
    equal[1:] |= low[1:] != low[:-1]
    return order, first, equal


def later(suffixes: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """Which of the sorted suffixes start later than the first of their group."""
    first = np.maximum.accumulate(np.where(equal, np.arange(len(equal)), 0))
    return (suffixes["doc"] != suffixes["doc"][first]) | (suffixes["at"] != suffixes["at"][first])


def _deal(suffixes: np.ndarray, fate: int, blocks: int, by_content: bool = False) -> pa.RecordBatch:
    """Suffixes as rows of packed columns, one row for each block they are dealt to:
    those still to sort by their digits, all others by their text."""
    digit = suffixes["high"] if fate == WAITING else suffixes["key"].view(np.uint64)
    if by_content and fate == WAITING:
        digit = digit + suffixes["low"] * np.uint64(0x9E3779B97F4A7C15)
    block = (scan.mix(digit) % np.uint64(blocks)).astype(np.int32)
    order = np.lexsort((suffixes["at"], suffixes["key"], suffixes["doc"], block))
    suffixes, block = suffixes[order], block[order]
    # Steps from place to place are small numbers, which compress well.
    suffixes["at"] = np.diff(suffixes["at"], prepend=np.int32(0))
    begins = np.flatnonzero(np.diff(block, prepend=-1))
    parts = np.split(suffixes, begins[1:]) if len(begins) else []
    used = SUFFIX.names if fate == WAITING else PLACE
    packed = [pa.array([np.ascontiguousarray(p[c]).tobytes() if c in used else None for p in parts], pa.binary()) for c in SUFFIX.names]
    first = np.cumsum(suffixes["at"])[begins] - suffixes["at"][begins] if len(begins) else begins
    return pa.RecordBatch.from_arrays(
        [pa.array(block[begins], pa.int32()), pa.array([fate] * len(parts), pa.int32()), pa.array(map(len, parts), pa.int32()),
         pa.array(first, pa.int64()), *packed], ["block", "fate", "n", "first", *SUFFIX.names])


def _unpack(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The fate and the suffixes of each row."""
    columns = {c: batch.column(c) for c in SUFFIX.names}
    for row, (fate, n, first) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("fate", "n", "first")])):
        suffixes = np.zeros(n, SUFFIX)
        for c, values in columns.items():
            if values[row].is_valid:
                suffixes[c] = np.frombuffer(values[row].as_buffer(), SUFFIX[c])
        suffixes["at"] = np.cumsum(suffixes["at"], dtype=np.int64) + first
        yield fate, suffixes


def sort_here(found: Iterable[np.ndarray], blocks: int, by_content: bool, memory: Memory) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a task and deal them out: later copies are settled, of equal
    ones the first goes on."""
    def passed_on(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        suffixes = np.concatenate(held)
        order, first, equal = radix_sort(suffixes)
        ranked = suffixes[order]
        gone = later(ranked, equal)
        fate = np.zeros(len(suffixes), np.int8)
        fate[order[gone]] = REMOVED
        if not by_content:
            number = np.cumsum(~gone)
            group = np.maximum.accumulate(np.where(first, number, 0))
            fate[order[~gone & (number - group >= memory.runs_of_anchor)]] = OPEN
        for value in (WAITING, OPEN, REMOVED):
            if (fate == value).any():
                yield _deal(suffixes[fate == value], value, blocks, by_content)
        held.clear()

    held: list[np.ndarray] = []
    for suffixes in found:
        held.append(suffixes)
        if sum(map(len, held)) > memory.suffixes:
            yield from passed_on(held)
    if held:
        yield from passed_on(held)


def settling(blocks: int, by_content: bool):
    """Sort all suffixes dealt to a partition. Later copies are removed. Runs that share
    an anchor but not their content stay open."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            fates = batch.column("fate").to_numpy()
            if (fates != WAITING).any():
                yield batch.filter(pa.array(fates != WAITING))
            waiting += [suffixes for _, suffixes in _unpack(batch.filter(pa.array(fates == WAITING)))]
        if not waiting:
            return
        suffixes = np.concatenate(waiting)
        waiting.clear()
        order, first, equal = radix_sort(suffixes)
        suffixes = suffixes[order]
        gone = later(suffixes, equal)
        yield _deal(suffixes[gone], REMOVED, blocks)
        if not by_content and len(order):
            contents = np.add.reduceat(equal, np.flatnonzero(first))
            yield _deal(suffixes[~gone & (contents[np.cumsum(first) - 1] > 1)], OPEN, blocks)
    return settle


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text with its runs; runs that follow one another become one."""
    parts = [suffixes[list(PLACE)] for batch in batches for _, suffixes in _unpack(batch)]
    if not parts:
        return
    runs = np.concatenate(parts)
    runs = runs[np.lexsort((runs["at"], runs["key"], runs["doc"]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs["doc"][1:] != runs["doc"][:-1]) | (runs["key"][1:] != runs["key"][:-1])
    end = runs["at"] + runs["size"]
    start = new.copy()
    start[1:] |= runs["at"][1:] > end[:-1]
    at, texts = np.flatnonzero(start), np.flatnonzero(new)
    size = np.maximum.reduceat(end, at) - runs["at"][at]
    upto = np.append(np.searchsorted(at, texts), len(at)).astype(np.int32)
    for first in range(0, len(texts), 10_000):
        last = min(first + 10_000, len(texts))
        lists = [pa.ListArray.from_arrays(pa.array(upto[first:last + 1] - upto[first]), pa.array(v[upto[first]:upto[last]].astype(np.int32)))
                 for v in (runs["at"][at], size)]
        yield pa.RecordBatch.from_arrays([*[pa.array(runs[c][texts[first:last]]) for c in ("doc", "key")], *lists], ["doc", "key", "at", "size"])


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch.column("doc").to_numpy(), batch.column("key").to_numpy()


def repeated_runs(texts: DataFrame, memory: Memory = Memory()) -> DataFrame:
    """``at`` and ``size`` of the suffixes of each text (``doc``, ``key``, ``text``) whose
    first hundred bytes also start earlier."""
    blocks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sort_here((r for b in batches for r in runs(*_ids(b), b.column("text"), memory.block_bytes)),
                         blocks, False, memory)

    def sort_singles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sort_here((s for b in batches for s in single_suffixes(
            *_ids(b), *[b.column(c) for c in ("text", "at", "size")], memory.block_bytes)), blocks, True, memory)

    def by_text(dealt: DataFrame) -> DataFrame:
        return dealt.repartition(blocks, "block").mapInArrow(gather, FOUND)

    sorted_runs = materialize(texts.mapInArrow(sort_runs, DEALT).repartition(blocks, "block")
                              .mapInArrow(settling(blocks, False), DEALT), "text-runs")
    still_open = texts.join(by_text(sorted_runs.where(F.col("fate") == OPEN)), ["doc", "key"])
    singles = still_open.mapInArrow(sort_singles, DEALT).repartition(blocks, "block").mapInArrow(settling(blocks, True), DEALT)
    return by_text(sorted_runs.where(F.col("fate") == REMOVED).union(singles))


CLEANED = "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>"


def _without(texts: pa.Array, ats: pa.Array, sizes: pa.Array) -> pa.Array:
    data, offsets = scan.text_buffers(texts)
    removed, spans, kept = [], [], []
    for i, (at, size) in enumerate(zip(ats, sizes)):
        body = data[offsets[i]:offsets[i + 1]]
        change = np.zeros(len(body) + 1, np.int32)
        if at.is_valid and len(at):
            begin = at.values.to_numpy()
            np.add.at(change, begin, 1)
            np.add.at(change, begin + size.values.to_numpy() + DEPTH - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed.append(int(gone.sum()))
        spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
        kept.append(body[~gone].tobytes())
    return pa.StructArray.from_arrays([pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                       pa.array(kept, pa.binary())], ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", memory: Memory = Memory()) -> DataFrame:
    """A row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed stretches) and ``kept``, the bytes that stay. A cut may fall inside a
    character."""
    body = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("doc"),
                             F.xxhash64(body).alias("key"), body.alias("text"))
    found = repeated_runs(texts, memory)
    cleaned = F.arrow_udf(_without, CLEANED)("text", "at", "size")
    return texts.join(found, ["doc", "key"], "left").select("doc_id", cleaned.alias("c")).select("doc_id", "c.*")
