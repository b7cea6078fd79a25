"""Document operators against plain versions on small texts made for the test."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from retailcast.llm import (components, decontamination, language, main_text, personal_data, quality,
                            secret_scan, url_filter)
from retailcast.llm.columns import spans_text
from retailcast.llm.components import connected_components
from retailcast.session import materialize


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def test_languages_and_mixtures(spark, documents):
    rng = random.Random(1)
    known = {"xx": "abcde", "yy": "vwxyz"}
    train = None
    for lang, letters in known.items():
        part = documents([" ".join(words(rng, 60, letters)) for _ in range(30)], lang=lang)
        train = part if train is None else train.union(part)
    model = language.LanguageModel.learn(train)
    texts = [" ".join(words(rng, 40, known["xx"])), " ".join(words(rng, 30, known["yy"]) + words(rng, 10, known["xx"])),
             None, "", "12 !?", "ABC bad", "жук жаба " * 20]
    got = [r.p for r in documents(texts).select("doc_id", model.predict(F.col("text"), spark).alias("p")).orderBy("doc_id").collect()]
    assert [p.lang for p in got[:6]] == ["xx", "yy", "und", "und", "und", "xx"]
    assert 0.6 < got[1].score < 0.9 and len(got[1].languages) == 2
    assert got[6].unknown > 0.9
    assert language.LanguageModel.learn(train.limit(0)).predict(F.col("text"), spark) is not None


def test_a_language_in_one_long_text_is_learned(spark, documents):
    rng = random.Random(7)
    table = documents([" ".join(words(rng, 60, "abcde")) for _ in range(300)], lang="xx")
    for i, letters in enumerate(("vwxyz", "klmno", "fghij")):
        table = table.union(documents([" ".join(words(rng, 40_000, letters))], ids=[1000 + i], lang=f"long{i}"))
    model = language.LanguageModel.learn(table, sample_chars=40_000)
    assert model.langs == ["long0", "long1", "long2", "xx"]


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randint(0, 200), rng.randint(0, 200)) for _ in range(130)] + [(5, 5), (None, 7)]
    group = {n: n for e in edges[:-2] if e[0] != e[1] for n in e}
    for a, b in edges[:-2]:
        if a != b and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == group


def test_component_search_ends_once_all_hang_on_their_smallest_node(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    got = connected_components(spark.createDataFrame([(1, 0), (0, 2), (9, 7)], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {0: 0, 1: 0, 2: 0, 7: 7, 9: 7}
    assert len(written) == 1


def test_benchmark_passages(spark, documents):
    rng = random.Random(4)
    item, short = words(rng, 14), ["Short", "item"]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, "short, ITEM"), (3, None), (4, "")],
                                      "item_id long, text string")
    filler = words(rng, 30, "xyz")
    changed = item[:4] + ["other"] + item[5:10]
    texts = [" ".join(filler), " ".join(filler[:5] + item[2:13] + filler[5:]), " - ".join(w.upper() for w in item[:10]),
             " ".join(item[:9]), " ".join(changed), "a " + " ".join(short), None, ""]
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated)
           for r in decontamination.contamination(documents(texts), benchmark).collect()}
    assert got == {0: (30, 0, [], False), 1: (41, 11, ["1"], True), 2: (10, 10, ["1"], True), 3: (9, 0, [], False),
                   4: (10, 0, [], False), 5: (3, 2, ["2"], True), 6: (0, 0, [], False), 7: (0, 0, [], False)}
    assert decontamination.drop_contaminated(documents(texts), benchmark).count() == 5


def test_page_text():
    # Made-up page with parts that are no article.
    page = """<body class="has-sidebar"><nav><a href=/>Home</a></nav><div id=cookie-notice>We use cookies, please accept.</div>
      <div class="content with-sidebar"><h1>Head</h1><p>A <b>long</b> text of an article &amp; more,
      long enough to count as the main text of a page.<p>Short.<script>var t = "</p>";</script></div>
      <section class=comments><p>A comment by a reader that is as long as the article, but is no part of it.</section></body>"""
    assert main_text.main_text(page) == ("Head A long text of an article & more, long enough to count as the main text "
                                         "of a page. Short.")
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<p>Hi", "a < b", "<div")] == ["", "", "", "Hi", "a < b", "<div"]


def test_parts_inside_an_article_do_not_divide_it():
    # Made-up page with a button, an advert and a form between short blocks.
    long = "A sentence that is repeated to be long enough for the main text of a page. " * 3
    page = f"""<body><nav>Home</nav><article><h1>Short headline</h1><button>Share</button><p>{long}</p>
      <div class="advert"><p>Buy now</p></div><p>Short end.</p><form>Your address</form></article>
      <p>Outside.</p><footer>Imprint</footer></body>"""
    assert main_text.main_text(page) == f"Short headline {long}Short end."


LONG = "A sentence that is repeated to be long enough for the main text of a page. " * 3


def test_page_text_without_marked_article():
    # Made-up pages: menus and notices without names, a button below a short headline.
    menu = "".join(f"<li><a href=/{i}>Menu entry {i} of the page</a> |" for i in range(6))
    page = f"""<body><div>My site</div><ul>{menu}</ul><div><h1>Short headline</h1><button>Share</button><p>{LONG}</p>
      <div class="advert"><p>Buy now</p></div><p>See <a href=/x>this</a>.</p></div><ul>{menu}</ul><div>Imprint</div></body>"""
    assert main_text.main_text(page) == f"Short headline {LONG}See this."


def test_the_surge_threshold_decides(monkeypatch):
    menu = "<li><a href=/>Home</a>" * 4
    page = f"<body><p>{LONG}</p><ul>{menu}</ul><p>All rights reserved.</p></body>"
    assert main_text.main_text(page) == LONG.strip()
    monkeypatch.setattr(main_text, "SURGE", 0)
    assert main_text.main_text(page) == f"{LONG}All rights reserved."


def test_sections_named_like_link_lists_stay_if_they_hold_text():
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        page = f"""<body>{start}<h1>Head</h1><p>{LONG}</p><section class="related-work"><h2>Related work</h2><p>{LONG}</p></section>
          <p>The end.</p><div class="related"><a href=/1>Another article of this site</a><a href=/2>{LONG}</a></div>{end}</body>"""
        assert main_text.main_text(page) == f"Head {LONG}Related work {LONG}The end."


def test_secrets_need_their_complements(spark, documents):
    # Made-up credentials.
    weak = "Qm9vVGhpczEyMzQ1Njc4OTAxAa"
    texts = [f"account = joe99 https://db.example.org/x {weak}", f"account = joe99 {weak}", weak, None, "",
             "é token: abcdef, api_key=abc", "f" * 24 + " AKIA" + "B" * 16]
    found = documents(texts).select("doc_id", F.col("text"), secret_scan.find_secrets(F.col("text")).alias("f"))
    rows = {r.doc_id: r for r in found.select(
        "doc_id", spans_text(F.concat("f.base", "f.linked")).alias("spans"), secret_scan.mask(F.col("text"), F.col("f")).alias("m")).collect()}
    assert [rows[i].spans for i in range(7)] == ["linked:41:67", "", "", "", "", "assign:2:15", "hex:0:24,access:25:45"]
    assert rows[0].m == "account = joe99 https://db.example.org/x [secret]" and rows[3].m is None
    assert rows[5].m == "é [secret], api_key=abc"


def test_personal_data_learns_patterns(spark, documents):
    # Made-up numbers. Calls go to numbers with and without a plus sign.
    texts = [f"please call +1 555 010 {i:04d} today" for i in range(12)]
    texts += ["please call 1 555 010 9999 today", "order 20240101 came", None, "", "a@b.org 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111"]
    texts += [f"ring {i:03d}-555-0100 or ask" for i in range(3)]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(texts)).select(
        "doc_id", spans_text(F.col("base")).alias("base"), "learned").collect()}
    assert rows[0].base == "phone:12:27" and rows[16].base == "email:0:7,ip:19:28,card:32:51"
    assert [rows[i].base for i in (13, 14, 15)] == ["", "", ""] and not rows[13].learned
    assert [(s.kind, s.start, s.end) for s in rows[12].learned] == [("learned_phone", 12, 26)]


def test_personal_data_learns_from_what_it_learned(spark, documents):
    # Made-up numbers. National forms follow a known word; another word only stands before these.
    texts = [f"please call +1 (555) 010-{i:04d} today" for i in range(100)]
    texts += [f"please call 555-010-{i:04d} today" for i in range(6)]
    texts += [f"or ring 555-010-{i:04d} today" for i in range(7)]
    texts += [f"order 555-010-{i:04d} came" for i in (1, *range(50, 60))]
    rows = personal_data.find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.learned] for r in rows] == (
        [[]] * 100 + [[("learned_phone", 12, 24)]] * 6 + [[("learned_phone", 8, 20)]] * 7 + [[]] * 11)


def test_url_aliases(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("good.bad.org", "/", "allow")], "host string, path string, verdict string")
    pages = [(1, "http://bad.org/1", None), (2, "https://a.org/x?utm_source=q#t", '<link href="http://bad.org/1/" rel=canonical>'),
             (3, "http://b.org/", '<meta http-equiv="refresh" content="0; url=https://a.org/x">'), (4, "http://GOOD.bad.org/", ""),
             (5, None, None), (6, "none", ""), (7, "http://c.org/y", '<link rel="canonical" href="http://good.bad.org/">'), (7, "http://c.org/y", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = sorted((r.page_id, r.verdict, r.by_alias) for r in url_filter.judge(table, rules).collect())
    assert got == [(1, "block", False), (2, "block", True), (3, "block", True), (4, "allow", False), (5, "allow", False),
                   (6, "allow", False), (7, "allow", False), (7, "allow", False)]


def test_relative_links(spark):
    cases = [("http://a.org/news/today?x=1", "story.html", "http://a.org/news/story.html"), ("http://a.org", "s", "http://a.org/s"),
             ("http://a.org/news/today", "?id=3", "http://a.org/news/today?id=3"), ("http://a.org/a/b/c", "../../../d", "http://a.org/d"),
             ("http://a.org/a/b", "/d?u=http://x", "http://a.org/d?u=http://x"), ("http://a.org/a/", "./d", "http://a.org/a/d"),
             ("https://a.org/a", "//b.org/c", "http://b.org/c"), ("http://a.org/a", "mailto:x", None), ("http://a.org/a", "https://b.org", "https://b.org")]
    table = spark.createDataFrame(cases, "url string, link string, want string")
    rows = table.select("want", url_filter.resolve(F.col("url"), F.col("link")).alias("got")).collect()
    assert [r.got for r in rows] == [r.want for r in rows]


def test_documents_of_small_groups_are_compared_too(spark, documents):
    rng = random.Random(6)
    table = documents([" ".join(words(rng, 60)) for _ in range(90)], lang="xx")
    for i, (lang, source) in enumerate([("xx", "small"), ("yy", "s"), (None, None)]):
        odd = " ".join(w + "***" for w in words(rng, 60))
        table = table.union(documents([" ".join(words(rng, 60)), odd], ids=[100 + 2 * i, 101 + 2 * i], lang=lang, source=source))
    rows = {r.doc_id: r for r in quality.judge(table).collect()}
    assert len(rows) == 96 and all(r.distance is not None for r in rows.values())
    assert [i for i, r in rows.items() if not r.kept and i >= 90] == [101, 103, 105]
    few = quality.judge(table.where("doc_id > 90")).collect()
    assert len(few) == 6 and all(r.kept and r.distance is None for r in few)


def test_quality_statistics_and_outliers(spark, documents):
    rng = random.Random(5)
    good = [" ".join(words(rng, rng.randint(40, 90))) for _ in range(120)]
    odd = [" ".join(w + "***" for w in words(rng, 60)) for _ in range(4)]
    line = " ".join(words(rng, 9))
    rows = {r.doc_id: r for r in quality.judge(documents([*good, *odd, f"{line}\n{line}\n\nx", None, ""])).collect()}
    assert all(rows[i].kept for i in range(120)) and not any(rows[i].kept for i in range(120, 127))
    assert (rows[124].n_words, rows[124].n_dup_lines, rows[124].n_repeat_words) == (19, 1, 18)
    assert rows[125].n_words == rows[126].n_words == 0 and rows[125].base_failed
