r"""Chat formatting for training: one text per conversation, encoded once, with
a mask of the tokens that carry loss.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. These control
strings are single tokens beyond the vocabulary. Inside roles and texts every
``<|`` gets a backslash in its middle (``<\|``), and one that has backslashes gets
one more; so contents never form a control string and can be read back exactly.

Turns are ordered by their number, equal numbers by role and text; repeated rows
are repeated turns. Null roles and texts count as empty. Only texts of the
assistant carry loss, without the control strings around them.
"""

from __future__ import annotations

import re
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.llm.bpe import Codec, worker_decoder, worker_encoder
from retailcast.llm.columns import let

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL = re.compile(f"({'|'.join(map(re.escape, (START, SEP, END)))})")
LEARNED_ROLE = "assistant"
ENCODED = "struct<ids:array<int>,loss:array<boolean>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and
    ``text``: the formatted ``text``, and in ``spans`` start and end (code points)
    of the texts that carry loss, in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(SEP)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == LEARNED_ROLE).alias("learn")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def place(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        return F.struct((end + len(END)).alias("at"), F.when(piece["learn"], F.array_append(
            done["spans"], F.struct(begin.alias("start"), end.alias("end")))).otherwise(done["spans"]).alias("spans"))

    def write(parts: Column) -> Column:
        return F.struct(
            F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
            F.aggregate(parts, start, place, lambda done: done["spans"]).alias("spans"))

    return ordered.select("conv_id", let(pieces, write).alias("w")).select("conv_id", "w.text", "w.spans")


def encode_batch(encoder, texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Ids and loss mask of each formatted text.

    A token's extent follows from the lengths of the tokens before it. Binary
    search over the sorted ends of the loss spans finds the one it may lie in.
    """
    first_control = len(encoder.bytes_of)
    ids, counts, loss = [], [], []
    for text, wanted in zip(texts.to_pylist(), spans.to_pylist()):
        parts = CONTROL.split(text or "")
        encoded = encoder.encode(pa.array(parts[::2], pa.string()))
        flat, sizes = encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy()
        # Control tokens stand between the parts.
        controls = np.array([first_control + (START, SEP, END).index(p) for p in parts[1::2]], np.int32)
        own = np.insert(flat, np.cumsum(sizes)[:-1], controls)
        lengths = np.insert(encoder.sizes[flat], np.cumsum(sizes)[:-1], [len(p) for p in parts[1::2]])
        ends = np.cumsum(lengths)
        data = np.frombuffer((text or "").encode(), np.uint8)
        lead = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # bytes of code points
        begins = lead[[s["start"] for s in wanted or []]] if wanted else np.zeros(0, int)
        stops = lead[[s["end"] for s in wanted or []]] if wanted else np.zeros(0, int)
        near = np.searchsorted(stops, ends - lengths, "right")
        inside = np.append(begins, len(data) + 1)[near] < ends
        ids.append(own)
        loss.append(inside)
        counts.append(len(own))
    upto = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(upto, pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]).astype(np.int32))),
         pa.ListArray.from_arrays(upto, pa.array(np.concatenate([*loss, np.zeros(0, bool)]).astype(bool)))], ["ids", "loss"])


def _encoding(ranks):
    def encode(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return encode_batch(worker_encoder(ranks), texts, spans)
    return encode


def format_conversations(spark: SparkSession, turns: DataFrame, vocabulary: str) -> DataFrame:
    """One training example per conversation: ``conv_id``, ``text``, ``ids`` and
    ``loss``, a boolean per id."""
    encode = F.arrow_udf(_encoding(Codec(spark, vocabulary).ranks), ENCODED).asNondeterministic()
    return render(turns).select("conv_id", "text", encode("text", "spans").alias("e")).select(
        "conv_id", "text", "e.ids", "e.loss")


def read_turns(text: Column) -> Column:
    """The turns in a formatted text, as an array of role and text."""
    turns = F.slice(F.split(text, re.escape(START), -1), F.lit(2), F.size(F.split(text, re.escape(START), -1)))
    return F.transform(turns, lambda t: let(F.split(t, re.escape(SEP), -1), lambda p: F.struct(
        unescape(p[0]).alias("role"), unescape(F.substring(p[1], F.lit(1), F.length(p[1]) - len(END))).alias("text"))))


def _reading(ranks):
    def read(ids: pa.Array, loss: pa.Array) -> pa.Array:
        decoder, out = worker_decoder(ranks), []
        for own, learn in zip(ids.to_pylist(), loss.to_pylist()):
            pieces = [b"".join(decoder.bytes_of[i] for i, _ in run)
                      for wanted, run in groupby(zip(own, learn), itemgetter(1)) if wanted]
            out.append([piece.decode() for piece in pieces])
        return pa.array(out, pa.list_(pa.string()))
    return read


def read_loss(spark: SparkSession, vocabulary: str, ids: Column, loss: Column) -> Column:
    """The text that carries loss, read back from ids and mask. Each run of tokens
    with loss is one turn's text and is unescaped by itself."""
    pieces = F.arrow_udf(_reading(Codec(spark, vocabulary).ranks), "array<string>")(ids, loss)
    return F.array_join(F.transform(pieces, unescape), "")
