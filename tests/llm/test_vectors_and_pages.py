"""Vector search against brute force, page texts, and span hashes. All input is made up for the tests."""

import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartsignal.llm import neighbours, span_hashes
from cartsignal.llm.neighbours import nearest
from cartsignal.llm.page_text import extract_pages, main_text
from cartsignal.llm.span_hashes import PrefixHashes, common_start, compare_texts, fingerprint, likeness


@pytest.mark.parametrize("block", [7, 2048])
def test_nearest_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(90, 12)).astype(np.float32)
    vectors[40:70] = vectors[3]  # many ties
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [(200, None, 1), (250, [0.0] * 12, 1), (300, [math.nan] * 12, 1), (350, [None] * 12, 1), (400, [], 1), (None, [1.0] * 12, 1), (450, [1.0, 2.0], 1), rows[8]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = nearest(table, F.coalesce(F.col("vec_id") % 5 == 0, F.lit(False)), 5).orderBy("query_id", "rank").collect()
    wide = vectors.astype(float)
    expected = []
    for q in range(0, 90, 5):
        score = (wide * wide[q]).sum(1) / np.sqrt((wide * wide).sum(1) * (wide[q] * wide[q]).sum())
        best = sorted((-round(score[k], 12), k) for k in range(90) if k != q)[:5]
        expected += [(q, n + 1, k, pytest.approx(-s)) for n, (s, k) in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert nearest(table.limit(0), F.lit(True), 5).count() == 0


PAGE = """<html><head><title>T</title></head><body><header><ul><li>Home<li>About us</ul></header>
<div class="cookie-notice">We use cookies, and this notice is about as long as a paragraph of the article.</div>
<div class="post"><h1>Caf&eacute; &amp; more</h1><p>A first paragraph that runs on for quite a while, as they do.
<p>No.<p>A third one with <b>bold</b> words and<br>a break, also of some length.</p></div>
<aside><p>You may also like this other article, which we describe here at length.</p></aside>
<div id="comments"><p>A reader says that all of this is known, and says so in many words.</p></div>
<form>Your name</form><script>var a = "<p>no</p>";</script><footer>Imprint</footer></body></html>"""


def test_main_text_leaves_out_everything_around_it():
    assert main_text(PAGE).split("\n\n") == [
        "Café & more",
        "A first paragraph that runs on for quite a while, as they do.",
        "No.",
        "A third one with bold words and a break, also of some length.",
    ]


def test_main_text_survives_open_heads_and_compound_names():
    text = "<h1>Title</h1><p>A first paragraph that runs on for quite a while.<p>And a second one of about that length."
    rest = "<div class='cookie-notice'>We use cookies.</div><footer>Imprint</footer>"
    expected = ["Title", "A first paragraph that runs on for quite a while.", "And a second one of about that length."]
    for start in ("<html><head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<head><title>T</title></head><body>"):
        for around in ("div", "div class='content with-sidebar'", "article class='post category-social'", "main id=page-widget"):
            page = f"{start}<{around}>{text}</{around.split()[0]}>{rest}"
            assert main_text(page).split("\n\n") == expected, page


@pytest.mark.parametrize("around", ["<body>{}</body>", "<div><div class=top><a href=/>Home</a> <a href=/b>News</a></div><div id=text>{}</div></div>"])
def test_short_parts_stay_in_the_main_text(around):
    long = "".join(f"<p>{'Some words of a long paragraph. ' * 14}" for _ in range(2))
    items = [f"Item {k} of a list with rather short items" for k in range(6)]
    parts = [
        "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>",
        "<table><tr><th>Year</th><td>1990</td><td><a href=/x>Ten</a></td></tr></table>",
        "<blockquote>Short.</blockquote>",
        "<section><h2>Part</h2><p>Brief.</p></section>",
    ]
    for inner in (long + long.join(parts) + long, f"<section>{long}</section>{parts[3]}<section>{long}</section>"):
        found = main_text(around.format(inner)).split("\n\n")
        assert "Home News" not in found and {"Part", "Brief."} <= set(found)
        assert parts[0] not in inner or {*items, "Year", "1990", "Ten", "Short."} <= set(found)


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "plain words"), (4, "u", "<p>a<p>b</div>c<"), (4, "u", "<script>x"), (None, "u", "<div>" * 3000 + "deep")]
    found = extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [(r.text, r.n_chars) for r in found] == [("", 0), ("", 0), ("plain words", 11), ("a\n\nb\n\nc<", 8), ("", 0), ("deep", 4)]


def test_prefix_hashes_answer_span_questions():
    rng = random.Random(4)
    for _ in range(150):
        a = "".join(rng.choices("ab", k=rng.randrange(50)))
        b = a[: rng.randrange(50)] + rng.choice("abc") * rng.randrange(4)
        assert common_start(a, b) == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        hashes = PrefixHashes(a)
        assert all(hashes.same(i, hashes, j, 4) == (a[i : i + 4] == a[j : j + 4]) for i in range(len(a) - 3) for j in range(len(a) - 3))


def test_fingerprints_show_shared_text(spark, monkeypatch):
    rng = random.Random(6)
    a, b = ("".join(rng.choices("abcdefgh é\U0001f600", k=3000)) for _ in range(2))
    edited = a[:2000] + b[:1000]
    assert likeness(fingerprint(a), fingerprint(a)) == 1 and likeness(fingerprint(a), fingerprint(b)) < 0.05
    assert 0.3 < likeness(fingerprint(a), fingerprint(edited)) < 0.7
    rows = spark.createDataFrame([(1, a, edited), (2, None, ""), (3, "x", "y")], "length long, text string, other string")
    found = compare_texts(rows, "text", ["other"]).collect()
    assert [r.other_common_start for r in found] == [2000, 0, 0] and found[1].other_likeness == 1
    spans = fingerprint(a)[16:]
    monkeypatch.setattr(span_hashes, "SEGMENT", 100)
    fingerprint.cache_clear()
    assert fingerprint(a)[16:] == spans and common_start(a, edited) == 2000
    fingerprint.cache_clear()


WORDS = "<p>Some words of a long paragraph that goes on for quite some time, as they do in articles.</p>" * 2


def test_sections_of_an_article_stay_whatever_their_ids():
    contents = "<div><h2>Contents</h2><ul><li><a href='#a'>First part</a><li><a href='#b'>Second part</a></ul></div>"
    parts = f"<h2 id='search'>Search</h2>{WORDS}<section id='login'><h2>Login</h2>{WORDS}</section><section id='discussion'><h2>Discussion</h2>{WORDS}</section>"
    around = "<section id='search'><form>Find</form>Type to find</section><section id='comments'><p>A reader says that all of this is known.</p></section>"
    blocks = main_text(f"<body><main><h1>Title</h1>{contents}{parts}{around}</main></body>").split("\n\n")
    assert [b for b in blocks if not b.startswith("Some words")] == ["Title", "Search", "Login", "Discussion"]
    assert len(blocks) == 10


def test_time_grows_with_the_length_of_unclosed_tables_and_lists():
    began = time.process_time()
    for row, name in (("<tr><td>cell", "table"), ("<li>item", "ul"), ("<div>a</b>", "div")):
        text = main_text(f"<main><{name}>{row * 50_000}")
        assert text.count("\n\n") == 49_999
    assert time.process_time() - began < 60
