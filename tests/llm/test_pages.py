"""Operators on web pages: HTML extraction, URL filter and archives. All pages are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticktape.llm import html_extraction, url_filter, warc
from ticktape.llm.html_text import common_lines, page_lines


def _page(body: str) -> str:
    return f"<html><head><title>t</title></head><body>{body}</body></html>"


FRAME = "<nav><a>Home</a></nav><div>Site of the year</div>{}<div>All rights reserved</div><footer>f</footer>"
PAGES = [
    (1, "http://A.org/x/1", _page(FRAME.format("<p>First &amp; own<br>story</p>"))),
    (2, "http://a.org/x/2?q", _page(FRAME.format("<p>Second <b>sto</b>ry"))),
    (3, "http://a.org/x/2", _page(FRAME.format("<p>Second <b>sto</b>ry"))),
    (4, "http://b.org/", _page("<header>H</header><article><header><h1>Title</h1></header>Text<div class='comments'>c</div></article><p>out")),
    (5, None, None), (6, "", ""), (7, "no url", "plain < text"), (8, "http://c.org/\n", "<p>" + "long " * 50_000),
]


@pytest.fixture(scope="module")
def pages(spark):
    df = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    return df.withColumns({name: F.lit("x") for name in ("id", "host", "path", "keys", "next", "digest", "first")})


def test_main_text(pages):
    got = {r.id: r.text for r in html_extraction.extract_text(pages).collect()}
    assert got == {1: "First & own story", 2: "Second story", 3: "Second story", 4: "Title Text out",
                   5: "", 6: "", 7: "plain < text", 8: " ".join(["long"] * 50_000)}


def test_copies_are_compared_with_other_content(spark):
    frame = "<div>Site of the year</div>{}<div>All rights reserved</div>"
    story = [f"<p>Part {i} of a long story that fills many lines" for i in range(12)]
    changed = ["".join([*story[:i], f"<p>Changed {i}", *story[i + 1:]]) for i in range(12)]
    bodies = [(f"/a/{i:02}?page={i}", x) for i, x in enumerate(changed)] + [("/b", "<p>Other"), ("/c", "<p>Third")]
    teasers = "<article>Teaser {}</article><div>The body of page {}</div><article>By our staff</article>"
    rows = [(i, f"http://a.org{path}", _page(frame.format(x))) for i, (path, x) in enumerate(bodies)]
    rows += [(100 + i, f"http://b.org/{i}", _page(frame.format(teasers.format(i, i)))) for i in range(3)]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    want = {i: " ".join(t for t in x.split("<p>") if t) for i, (_, x) in enumerate(bodies)}
    want |= {100: "Teaser 0 The body of page 0 By our staff", 101: "Teaser 1 The body of page 1", 102: "Teaser 2 The body of page 2 By our staff"}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (1, 8):  # the cuts between slabs must not matter
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert {r.id: r.text for r in html_extraction.extract_text(df).collect()} == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_articles_may_quote_the_same_sentence(spark):
    quote, credit = "A much quoted sentence.", "By our staff"
    bodies = [f"<p>Story {i}</p>" + f"<p>{quote}</p>" * (2 <= i < 5) + f"<p>{credit}</p>" for i in range(8)]
    rows = [(i, f"http://a.org/{i}", _page(f"<div>Site of the year</div><article>{x}</article>")) for i, x in enumerate(bodies)]
    rows += [(10 + i, f"http://b.org/{i}", _page(f"<article>Only {i}<p>{quote}</p></article>")) for i in range(2)]
    got = {r.id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    want = {i: f"Story {i}" + f" {quote}" * (2 <= i < 5) + f" {credit}" * (i in (0, 7)) for i in range(8)}
    assert got == want | {10 + i: f"Only {i} {quote}" for i in range(2)}


def test_no_page_gives_no_text(spark):
    empty = spark.createDataFrame([], "page_id int, url string, html string")
    assert html_extraction.extract_text(empty).count() == 0


def test_slabs_know_the_pages_beyond_them():
    draw = random.Random(3)
    page = lambda host, text: html_extraction.Page(host, "/", [text], [9], [])
    for _ in range(300):
        pages = sorted(page(draw.choice("ab"), draw.randint(0, 1)) for _ in range(draw.randint(1, 12)))
        draw.shuffle(pages)
        pages.sort(key=lambda x: x.host)
        cuts = sorted({0, len(pages), *(draw.randint(0, len(pages)) for _ in range(4))})
        slabs = {i: pages[a:b] for i, (a, b) in enumerate(zip(cuts, cuts[1:]))}
        other = html_extraction.other_content
        beyond = html_extraction._beyond({i: html_extraction.slab_ends(x) for i, x in slabs.items()})
        assert [y for i, x in slabs.items() for y in other(x, beyond[i][0])] == other(pages, None)
        assert [y for i, x in slabs.items() for y in other(x[::-1], beyond[i][1])[::-1]] == other(pages[::-1], None)[::-1]


def test_common_lines_are_longest():
    draw = random.Random(1)
    for _ in range(500):
        a, b = ([draw.randint(0, 4) for _ in range(draw.randint(0, 10))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        pairs = common_lines(a, b)
        assert len(pairs) == best[-1][-1] and all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_lines_of_odd_markup():
    assert [x.text for x in page_lines("<!-- a <p> --><script>'</p>'</script><p>a<p title='>'>b</i></div>c<li>d<!--")] == ["a", "bc", "d"]


def test_url_rules(spark):
    urls = ["http://www.EXAMPLE.com/en/1", "http://m.example.com/en/1", "x://shop.com/", "x://com", "http://a.net/es/2", "http://anet/es/", None, "a"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.id: r for r in url_filter.judge_urls(rows).collect()}
    assert [got[i].rule for i in range(8)] == ["www.example.com/en/", "example.com/en/", "com/", None, "net/es/", None, None, None]
    assert (got[0].host, got[0].path, got[6].host, got[6].path) == ("www.example.com", "/en/1", "", "")
    assert url_filter.judge_urls(rows.limit(0)).count() == 0


def test_url_models_tell_held_out_urls_apart(spark):
    draw = random.Random(6)
    url = lambda good: f"http://{draw.choice(['news', 'river', 'school'] if good else ['cheap', 'bets', 'pills'])}-{draw.choice(['one', 'town', 'blog'])}.org/{draw.randint(0, 999)}"
    rows = [(url(i % 2), bool(i % 2)) for i in range(3000)]
    urls = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id int, url string, accepted boolean")
    fitted = urls.where("id < 2000")
    counts = url_filter.url_counts(fitted.where(~url_filter.held_out_url()))
    scored = url_filter.with_url_scores(urls, counts).persist()
    threshold = url_filter.score_threshold(scored.where("id < 2000").where(url_filter.held_out_url()))
    assert sum((r.score >= threshold) == r.accepted for r in scored.where("id >= 2000").collect()) > 980


def test_url_scores_are_exact_for_many_contexts(spark):
    draw = random.Random(7)
    rows = [(i, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz/.-é", k=40)), bool(i % 2)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id int, url string, accepted boolean")
    got = {r.id: r.score for r in url_filter.with_url_scores(df, url_filter.url_counts(df)).collect()}
    seen = {False: Counter(), True: Counter()}
    grams = lambda url: [[(s[i - n:i], s[i:i + 1]) for n in range(min(i, 5) + 1)] for s in [b"\0" + url.encode()] for i in range(1, len(s))]
    for _, url, accepted in rows:
        for place in grams(url):
            for context, char in place:
                seen[accepted].update([(context, char), context])
    assert len(seen[True]) > 1 << 18
    for i, url, _ in rows[:100]:
        total = 0
        for place in grams(url):
            p = {False: 1 / 256, True: 1 / 256}
            for context, char in place:
                p = {m: (seen[m][context, char] + 2 * p[m]) / (seen[m][context] + 2) for m in p}
            total += math.log(p[True] / p[False])
        assert abs(got[i] - total / len(url.encode())) < 1e-9


def test_archives_round_trip(spark, pages, scratch):
    tricky = pages.unionByName(spark.createDataFrame([(9, "u", "a\r\n\r\nWARC/1.1\r\nb"), (10, "u", "é\n")], "page_id bigint, url string, html string"), True)
    warc.write_archives(tricky, f"{scratch}/warc")
    got = {int(r.capture): r for r in warc.assemble_captures(warc.read_records(spark, f"{scratch}/warc")).collect()}
    payloads = {r.page_id: (r.html or "").encode() for r in tricky.collect()}
    assert set(got) == set(payloads)
    for i, payload in payloads.items():
        first = min(j for j, other in payloads.items() if other == payload)
        found = got[i].response
        assert (found.kind, found.payload_bytes, found.digest) == ("response" if i == first else "revisit", len(payload), warc.payload_digest(payload))
        assert found.payload == (payload if i == first else None) and got[i].request.startswith("GET ")
        assert found.refers_to == (None if i == first else got[first].answer)
