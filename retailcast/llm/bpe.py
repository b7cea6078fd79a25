"""Byte-level BPE encoding and decoding of text columns.

Encoding looks up in two tiers. A minimal perfect hash over the vocabulary
resolves whole pre-tokens, for a batch of texts at once. Pre-tokens that are no
vocabulary entry are merged by rank with a heap over linked bytes; results are
remembered in a table of bounded size.

Null texts encode to no ids, as empty texts do. Ids outside the vocabulary are
an error in decoding; null id lists decode to null.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from retailcast.llm import textscan as scan

# Texts are scanned in blocks of about this many bytes, longer ones in pieces.
BLOCK_BYTES = 1 << 17
REMEMBERED = 150_000
# Between these characters a pre-token always ends: a longer text is cut there.
SAFE_CUT = regex.compile(r"(?<=\S)(?= \p{L})")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 bytes and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash of byte strings: n keys to the slots 0 to n - 1.

    Keys are dealt to buckets. Each bucket stores the first seed that sends all
    its keys to free slots; a bucket with one key stores its slot. A stored
    64-bit fingerprint and the length tell keys from other strings.
    """

    def __init__(self, keys: list[bytes], values: np.ndarray):
        lengths = np.array([len(k) for k in keys])
        ends = np.cumsum(lengths)
        hashes = scan.span_hashes(np.frombuffer(b"".join(keys), np.uint8), ends - lengths, ends)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("the vocabulary holds an entry twice")
        self.size, self.n_buckets = len(keys), max(1, len(keys) // 4)
        self.seeds = np.zeros(self.n_buckets, np.int64)
        bucket = (hashes % np.uint64(self.n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        taken, slot_of = np.zeros(self.size, bool), np.zeros(self.size, np.int64)
        tries = np.arange(1, 257, dtype=np.uint64)
        singles = []
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                singles.append(group[0])
                continue
            base = np.uint64(0)
            while True:
                slots = self._slots(hashes[group][None, :], (tries + base)[:, None])
                free = ~taken[slots].any(axis=1)
                for row in np.flatnonzero(free):
                    if len(set(slots[row].tolist())) == len(group):
                        break
                else:
                    base += np.uint64(256)
                    continue
                break
            self.seeds[bucket[group[0]]] = int(tries[row] + base)
            taken[slots[row]], slot_of[group] = True, slots[row]
        for key, slot in zip(singles, np.flatnonzero(~taken)):
            self.seeds[bucket[key]], slot_of[key] = -1 - slot, slot
        self.prints, self.lengths = np.zeros(self.size, np.uint64), np.zeros(self.size, np.int64)
        self.values = np.zeros(self.size, np.int32)
        self.prints[slot_of], self.lengths[slot_of], self.values[slot_of] = hashes, lengths, values

    def _slots(self, hashes, seeds):
        return (scan.mix(hashes + seeds * np.uint64(0xA0761D6478BD642F)) % np.uint64(self.size)).astype(np.int64)

    def lookup(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The value of each string given by hash and length; -1 if it is no key."""
        seeds = self.seeds[(hashes % np.uint64(self.n_buckets)).astype(np.int64)]
        slots = np.where(seeds < 0, -1 - seeds, self._slots(hashes, seeds.astype(np.uint64)))
        found = (self.prints[slots] == hashes) & (self.lengths[slots] == lengths)
        return np.where(found, self.values[slots], -1)


class Merger:
    """Merges one pre-token by rank, with a heap of candidate pairs over a
    doubly linked list of its bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = [ranks[bytes([a])] for a in range(256)]
        self.double = [ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)]

    def merge(self, word: bytes) -> list[int]:
        """Its ids: join the neighbours of lowest rank, leftmost first, until no
        neighbours form an entry."""
        n, get, double = len(word), self.ranks.get, self.double
        ids = [self.single[a] for a in word]
        best = [double[a << 8 | b] for a, b in zip(word, word[1:])]
        best.append(-1)
        heap = [rank * n + i for i, rank in enumerate(best) if rank >= 0]
        heapify(heap)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while heap:
            top = heappop(heap)
            i = top % n
            if best[i] != top // n:  # the pair has changed since
                continue
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            ids[i], ids[gone], best[gone] = best[i], -1, -1
            best[i] = -1
            if end < n:
                rank = get(word[i:after[end]])
                if rank is not None:
                    best[i] = rank
                    heappush(heap, rank * n + i)
            left = before[i]
            if left >= 0:
                rank = get(word[left:end])
                if rank is None:
                    best[left] = -1
                else:
                    best[left] = rank
                    heappush(heap, rank * n + left)
        return [x for x in ids if x >= 0]


def pretoken_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pre-tokens start, as code point indexes.

    A pre-token is an English contraction ending, a run of letters, of numbers
    or of other characters with at most one space before it, or white space
    (whose last character is left to the next run if one follows).
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    classes = scan.character_classes()[np.minimum(points, 0x10FFFF)]
    first = np.zeros(n + 1, bool)
    first[text_starts[text_starts <= n]] = True
    first[n] = True
    start = first[:n].copy()
    start[1:] |= classes[1:] != classes[:-1]
    white = classes == scan.SPACE
    # Runs that follow white space in the same text.
    follows = np.flatnonzero(start[1:] & ~white[1:] & white[:-1] & ~first[1:n]) + 1
    start[follows - 1] = True
    start[follows[points[follows - 1] == 0x20]] = False
    # Contraction endings: a lone apostrophe that starts a pre-token, and letters.
    quote = np.flatnonzero(start[:-1] & (points[:-1] == 0x27) & (classes[1:] == scan.LETTER) & ~first[1:n])
    if len(quote):
        one = points[quote + 1]
        second = np.minimum(quote + 2, n - 1)
        two = np.where((quote + 2 < n) & ~first[np.minimum(quote + 2, n)], points[second], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        pairs = [("r", "e"), ("v", "e"), ("l", "l")]
        long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in pairs])
        for at, size in ((quote[short], 1), (quote[long], 2)):
            start[at + 1] = False
            rest = at + 1 + size
            rest = rest[rest < n]
            start[rest[classes[rest] == scan.LETTER]] = True
    return np.flatnonzero(start)


class Decoder:
    """Turns Arrow arrays of ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = np.empty(max(ranks.values()) + 1, object)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids; null for null."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        missing = ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array([None if gone else b"".join(self.bytes_of[flat[end - size:end]])
                         for end, size, gone in zip(ends, lengths, missing)], pa.binary())


class Encoder(Decoder):
    """Encodes Arrow arrays of texts by one vocabulary; one per Python worker."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.merger = Merger(ranks)
        keys = list(ranks)
        self.whole = PerfectHash(keys, np.fromiter(ranks.values(), np.int32, len(keys)))
        self.merged: dict[bytes, bytes] = {}
        self.sizes = np.array([len(b) if b is not None else 0 for b in self.bytes_of])

    def _merge(self, word: bytes) -> bytes:
        """The ids of one pre-token as the bytes of 32-bit integers."""
        ids = self.merged.get(word)
        if ids is None:
            if len(self.merged) >= REMEMBERED:
                self.merged.clear()
            ids = array("i", self.merger.merge(word)).tobytes()
            if len(word) <= 64:
                self.merged[word] = ids
        return ids

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        starts = pretoken_starts(scan.code_points(data), np.searchsorted(lead, offsets[:-1]))
        starts = lead[starts]
        ends = np.append(starts[1:], len(data))
        hashes = scan.span_hashes(data, starts, ends)
        whole = self.whole.lookup(hashes, ends - starts)
        counts = np.ones(len(starts), np.int64)
        missed = np.flatnonzero(whole < 0)
        if len(missed):
            _, at, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            raw = data.tobytes()
            parts = [self._merge(raw[starts[i]:ends[i]]) for i in missed[at]]
            sizes = np.array([len(p) for p in parts]) // 4
            counts[missed] = sizes[which]
            places = np.cumsum(counts) - counts
            ids = np.empty(int(counts.sum()), np.int32)
            ids[places[whole >= 0]] = whole[whole >= 0]
            begins = np.cumsum(sizes) - sizes
            ids[scan.ranges(places[missed], sizes[which])] = \
                np.frombuffer(b"".join(parts), np.int32)[scan.ranges(begins[which], sizes[which])]
        else:
            ids = whole.astype(np.int32)
        upto = np.append(0, np.cumsum(counts))
        return ids, np.diff(upto[np.searchsorted(starts, offsets)])

    def _encode_long(self, text: str) -> np.ndarray:
        """The ids of one long text, cut where pre-tokens always end."""
        out, begin = [], 0
        while begin < len(text):
            cut = SAFE_CUT.search(text, min(begin + BLOCK_BYTES, len(text)))
            end = cut.start() if cut else len(text)
            data = np.frombuffer(text[begin:end].encode(), np.uint8)
            out.append(self._encode_block(data, np.array([0, len(data)]))[0])
            begin = end
        return np.concatenate(out)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; an empty list for null."""
        data, offsets = scan.text_buffers(texts)
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for first, last in scan.blocks(offsets, BLOCK_BYTES):
            part = data[offsets[first]:offsets[last]]
            if last == first + 1 and len(part) > BLOCK_BYTES:
                ids.append(self._encode_long(part.tobytes().decode("utf-8", "replace")))
                counts.append(np.array([len(ids[-1])]))
            else:
                found, each = self._encode_block(part, offsets[first:last + 1] - offsets[first])
                ids.append(found)
                counts.append(each)
        upto = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(upto), pa.array(np.concatenate(ids)))


class Codec:
    """Column functions that encode and decode by the vocabulary at ``path``.

    The driver reads the rank file once and broadcasts it (a vocabulary has a
    fixed size); each Python worker builds its tables from that on first use.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ranks = spark.sparkContext.broadcast(read_ranks(path))
        # Non-deterministic only to keep Spark from running an encoder twice
        # where its result is used twice.
        self._encode = F.arrow_udf(_encoding(self.ranks), "array<int>").asNondeterministic()
        self._decode = F.arrow_udf(_decoding(self.ranks), "binary")

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)


@lru_cache(maxsize=2)
def worker_encoder(ranks) -> Encoder:
    """The encoder of this Python worker for a broadcast vocabulary."""
    return Encoder(ranks.value)


@lru_cache(maxsize=2)
def worker_decoder(ranks) -> Decoder:
    """The decoder of this Python worker, without the tables for encoding."""
    return Decoder(ranks.value)


def _encoding(ranks):
    def encode(texts: pa.Array) -> pa.Array:
        return worker_encoder(ranks).encode(texts)
    return encode


def _decoding(ranks):
    def decode(ids: pa.Array) -> pa.Array:
        return worker_decoder(ranks).decode(ids)
    return decode
