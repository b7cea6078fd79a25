"""The prefix trie against a plain dictionary of all prefixes; the turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

from retailcast.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turns array<struct<role:string,text:string>>"


def plain(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in rows:
        turns = [(r or "", t or "") for r, t in turns or []]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def least(node):
        return min((c for c in members[node] if c is not None), default=None)

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below(c) for c in children[node]]
        return own + sum(p[0] for p in parts), sum(p[1] for p in parts) or 1

    out = []
    for node in members:
        saved, leaves = below(node)
        ids = ",".join(map(str, sorted(c for c in ends[node] if c is not None)))
        out.append((least(node), len(node), least(node[:-1]) if node else None, len(members[node]), len(children[node]), leaves,
                    saved, sha256(ids.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_matches_plain_trie(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        turns = [(rng.choice(["user", None, "assistant"]), "é" * rng.randint(0, 2)) for _ in range(rng.randint(0, 5))]
        rows.append((i * 7 % 300, [("system", "be kind")] * rng.randint(0, 1) + turns))
    common = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows += [(1000 + i, common) for i in range(200)] + [(2000 + i, common + [("user", str(i))]) for i in range(60)]
    rows += [(5, common), (5, common), (None, common), (None, [("user", "only here")]), (77, None), (78, [("user", "x")] * 400)]
    rng.shuffle(rows)
    for parts in (1, 3, 40):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        table = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as part", "2 as node")
        got = sorted((tuple(r) for r in prefix_trie(table).collect()), key=repr)
        assert got == plain(rows)
    spark.conf.set("spark.sql.shuffle.partitions", 4)


def test_few_conversations(spark):
    for rows in ([], [(1, [])], [(1, []), (2, None)], [(3, [("user", "a")]), (4, [])]):
        got = sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()), key=repr)
        assert got == plain(rows)
