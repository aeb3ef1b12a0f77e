"""Main text of pages whose markup says little, against the text that the test put there.

All pages are made up for these tests.
"""

from __future__ import annotations

import random

import pytest

from annospark.llm.page_text import blocks, main_text

WORDS = "stone river light winter garden letter music harbour engine paper silver travel market window forest".split()


def _line(dice: random.Random, n: int = 12) -> str:
    return " ".join(dice.choices(WORDS, k=n))


def _pages(spark, bodies: list[str], host: str = "site.example"):
    return spark.createDataFrame([(k, f"http://{host}/{k}", f"<html><head><title>t</title></head><body>{b}</body></html>")
                                  for k, b in enumerate(bodies)], "page_id long, url string, html string")


@pytest.mark.parametrize("article", ["article", "div", "section"])
def test_comments_links_and_notices_with_names_that_say_nothing(spark, article):
    dice, bodies, want = random.Random(7), [], []
    for k in range(24):
        title, text = _line(dice, 5), [_line(dice, 30) for _ in range(dice.randint(3, 6))]
        links = "".join(f'<li class="q4"><a href="/{i}">{_line(dice, 2)}</a></li>' for i in range(dice.randint(2, 5)))
        comments = "".join(f'<div class="q7"><b>{_line(dice, 1)} {i}</b><div class="q8">{_line(dice, 5)}</div></div>'
                           for i in range(dice.randint(1, 4)))
        bodies.append(f'<div class="q1"><div>Home page</div><div>All rights reserved</div></div><ul class="q3">{links}</ul>'
                      f'<{article} class="q5"><h1>{title}</h1>{"".join(f"<p>{t}</p>" for t in text)}</{article}>'
                      f'<div class="q6">{comments}</div><div class="q9">We use files to remember you</div>')
        want.append("\n".join([title, *text]))
    got = {r.page_id: r.text for r in main_text(_pages(spark, bodies)).collect()}
    assert [got[k] for k in range(24)] == want


def test_articles_of_equal_sections_stay_whole(spark):
    dice, bodies, want = random.Random(9), [], []
    for _ in range(12):
        parts = [(_line(dice, 3), _line(dice, 20)) for _ in range(dice.randint(2, 5))]
        bodies.append('<div class="a">' + "".join(f'<div class="b"><h2>{h}</h2><p>{t}</p></div>' for h, t in parts) + "</div>")
        want.append("\n".join(x for part in parts for x in part))
    got = {r.page_id: r.text for r in main_text(_pages(spark, bodies)).collect()}
    assert [got[k] for k in range(12)] == want


def test_host_with_one_page(spark):
    body = ('<nav>Home</nav><div class="page-sidebar">Old posts</div><h1>Title</h1><p>The story.</p><div class="google-ad">Buy</div>'
            '<div class="post-comments"><p>First!</p></div><footer>Imprint</footer>')
    assert main_text(_pages(spark, [body])).first().text == "Title\nThe story."


@pytest.mark.parametrize("page, text", [
    ('<p>One <svg class="icon"/>two</p><p>three</p>', ["One two", "three"]),
    ("<p>a<svg><text>x</text></svg>b</p>", ["ab"]),
    ("<p>Let <math><mi>x</mi></math> be even</p>", ["Let x be even"]),
    ('<p>one</p><math/><object data="x"/><p>two</p>', ["one", "two"]),
    ("<object data='film'><p>No film here</p></object><p>two</p>", ["No film here", "two"]),
    ('<div class="content-with-sidebar"><article class="post has-comments"><p>all</p></article></div>', ["all"]),
    ('<p>all</p><div class="reader-comments">c</div><div id="comment-thread">d</div><div class="ad-slot">e</div>', ["all"])])
def test_markup(page, text):
    assert [b for b in blocks(page) if b.strip()] == text
