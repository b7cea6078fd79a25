"""Repeated passages against a plain search for every string of a hundred bytes."""

import random

import pytest

from retailcast.llm import repeated_text


def plain(rows):
    seen, out = {}, []
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    for i in order:
        data = (rows[i][1] or "").encode()
        for at in range(len(data) - 99):
            place = (rows[i][0] is None, rows[i][0] or 0, at)
            seen[data[at:at + 100]] = min(seen.get(data[at:at + 100], place), place)
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if seen[data[at:at + 100]] < (doc is None, doc or 0, at):
                gone[at:at + 100] = [True] * 100
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("memory", [repeated_text.Memory(), repeated_text.Memory(700, 100, 2)])
def test_matches_plain_search(spark, memory):
    rng = random.Random(7)

    def words(n):
        return " ".join("".join(rng.choices("abcdeéж", k=rng.randint(2, 8))) for _ in range(n))

    passage, base = words(30), words(300)
    texts = [words(rng.randint(1, 40)) + passage[rng.randint(0, 60):] + words(rng.randint(0, 40)) for _ in range(25)]
    for _ in range(6):
        at = rng.randrange(len(base))
        texts.append(base[:at] + "X" + base[at + 1:])
    texts += [base, base, base[:101], base[7:106], base[7:107], "a" * 99, "a" * 100, "a" * 150, "ab" * 400, None, "", words(900) * 2]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + [(3, base), (3, base), (None, base), (None, words(3) + passage)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).selectExpr("*", "1 as doc", "2 as key", "3 as at")
    got = sorted((tuple(r[:4]) + (bytes(r.kept),) for r in repeated_text.remove_repeats(table, memory=memory).collect()), key=repr)
    assert got == plain(rows)


def test_empty_table(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
