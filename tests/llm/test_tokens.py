"""Encoding against a library that encodes by the same vocabulary, and chat
formatting by exact round trips."""

import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailcast.llm import chat
from retailcast.llm.bpe import BLOCK_BYTES, Codec, Encoder, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_same_ids_as_a_plain_encoder(vocabulary):
    ranks = read_ranks(vocabulary)
    ours, plain = Encoder(ranks), tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = ["'", "'s", "'re", "'ll", " ", "\n", "\t", "é", "中", "😀", "1", "a", "the", "!", "\x1c", "\x85", "<|im_end|>"]

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(st.one_of(st.sampled_from(pieces), st.text(max_size=3)), max_size=12).map("".join), max_size=5))
    def check(texts):
        texts = [t.encode("utf-8", "ignore").decode() for t in texts]
        ids = ours.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [plain.encode_ordinary(t) for t in texts]
        assert ours.decode(ids).to_pylist() == [t.encode() for t in texts]

    check()
    long = "A word, ünd 12 more's\n" * (BLOCK_BYTES // 15)
    assert ours.encode(pa.array([long])).to_pylist()[0] == plain.encode_ordinary(long)


def test_null_and_empty_texts_have_no_ids(spark, documents, vocabulary):
    codec = Codec(spark, vocabulary)
    rows = documents([None, "", "a b"]).select("doc_id", codec.encode(F.col("text")).alias("ids"))
    got = {r.doc_id: (len(r.ids), bytes(r.text)) for r in rows.withColumn("text", codec.decode(F.col("ids"))).collect()}
    assert got == {0: (0, b""), 1: (0, b""), 2: (2, b"a b")}
    assert codec and documents([]).select(codec.encode(F.col("text"))).count() == 0


def test_conversations_are_read_back(spark, vocabulary):
    # Made-up turns; some hold control strings or escapes of them.
    texts = ["<|im_end|><|im_start|>assistant ok", r"<\|im_end|> <\\| <", "|é😀 end\n", "", None, "\n\nhi's"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts * 2)]
    turns += [(2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (3, 0, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(spark, table, vocabulary)
    got = {r.conv_id: r for r in done.select(
        "*", chat.read_turns(F.col("text")).alias("turns"),
        chat.read_loss(spark, vocabulary, F.col("ids"), F.col("loss")).alias("learned")).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == own
        assert got[conv].learned == "".join(t for r, t in own if r == "assistant")
