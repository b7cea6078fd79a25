"""The divergence report against a plain count of all words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from retailcast.llm import source_divergence as sd


def plain(rows):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang].update(set(found))
        counts[lang, source].update(found)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 30]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q, own = shares(whole), {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(own[s][t] - q[t], t) for t in kept if counts[lang, s][t] and own[s][t] > q[t]]
            for part, found, top in (("pair", pairs, None), ("term", terms, 50)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_matches_plain_counts(spark):
    rng = random.Random(5)
    words = [f"w{a}{b}É" if a == "q" else f"W{a}{b}" for a in "abcdefghiq" for b in "klmnopqrstuvwx"]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["xx", "xx", "yy", None]), rng.choice(["a", "b", "c", None])
        own = words[:90] if source == "a" else words
        rows.append((lang, source, " ".join(rng.choices(own, k=rng.randint(0, 60))) + "don't 5stop_it"))
    rows += [("xx", "silent", None), ("zz", "lone", "few words"), ("xx", "a", rows[0][2]), ("xx", "a", "long " * 50_000)]
    table = spark.createDataFrame(rows, "lang string, source string, text string").repartition(5).selectExpr(
        "*", "1 as n", "'x' as term", "2 as value")
    got = [tuple(r) for r in sd.divergence(table).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)
    assert sd.divergence(table.limit(0)).count() == 0


def test_skyband_keeps_all_but_the_often_beaten():
    rng = np.random.default_rng(3)
    group, lang = rng.integers(0, 9, 300), rng.integers(0, 9, 300)
    terms = np.array([b"%d" % i for i in rng.permutation(300)], object)
    want = [i for i in range(300) if sum(
        group[j] >= group[i] and lang[j] <= lang[i] and terms[j] < terms[i] for j in range(300)) < 4]
    assert sorted(sd.skyband(group, lang, terms, 4)) == want
