"""Main text of made-up web pages."""

from __future__ import annotations

import html
import random
import time

import pytest

from ratecraft.llm.page_text import STOP_WORDS, extract_texts, judge, main_text

MENU = "<nav><ul>" + "".join(f"<li><a href='/{k}'>Item {k}</a>" for k in range(9)) + "</ul></nav>"
PROSE = "It was a bright day in the town, and all of the people who live there had come out to see what was new."


def test_articles_come_back_whole(spark):
    """Articles of odd words, among everything that is not article text."""
    rng, pages, want = random.Random(2), [], {}
    around = [MENU, "<header><p>Site of the year</p></header>", f"<aside><p>{PROSE}</p></aside>", "<!-- <p>old</p> -->",
              f"<div class='ad-slot'>{PROSE}</div>", f"<div id=cookie-notice><p>{PROSE}</p><button>Fine</button></div>",
              f"<form><p>{PROSE}</p><input></form>", "<script>var a = '</p><p>no';</script>", "<style>p{}</style>",
              f"<section id='comments'><article><p>{PROSE}</p></article></section>", "<footer>&copy; Someone</footer>",
              f"<div class='sidebar widget'><h2>More</h2><p>{PROSE}</p></div>"]
    for k in range(100):
        blocks = ["".join(rng.choice(["the ", "zq ", "& ", "< ", "é", "日本 ", "&amp; ", "%%% ", "A"]) for _ in range(rng.choice([1, 9, 90])))
                  for _ in range(rng.randrange(6))]
        inside = "".join(rng.choice(["<p>{}</p>", "<p class=x>{}", "<h2>{}</h2>", "<ul><li>{}</ul>", "<div><b>{}</b><br></div>"])
                         .format(html.escape(b).replace(" ", rng.choice([" ", "\n ", "&#32;", "<br>", "&nbsp; "])))
                         + rng.choice(["", "", f"<div class=advert>{PROSE}</div>", "<script>1 < 2</script>"]) for b in blocks)
        parts = rng.sample(around, 6)
        pages.append((k, None if k % 9 == 0 else f"http://a/{k}", "<!DOCTYPE html><html><head><title>T</title></head><body>"
                      + "".join(parts[:3]) + f"<article>{inside}</article>" + "".join(parts[3:]) + "</body></html>", "x"))
        want[k] = "\n".join(" ".join(b.split()) for b in blocks if b.split())
    pages += [(100, "u", None, "x"), (101, "u", "", "x"), (101, "u", "", "x")]
    got = extract_texts(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got)
    assert {r.page_id: r.text for r in got} == want | {100: "", 101: ""}
    assert {r.page_id: r.url for r in got} == {p[0]: p[1] for p in pages}


def test_blocks_are_judged_where_markup_says_nothing():
    links = "".join(f"<div><a href=/{k}>Another story of the week, number {k}</a></div>" for k in range(5))
    page = f"<div>{links}</div><div>A title</div><div>{PROSE}</div><div>Short.</div><div>{PROSE}</div>{links}<div>Top</div><div>© us</div>"
    assert main_text(page) == f"A title\n{PROSE}\nShort.\n{PROSE}"
    assert main_text("<main><h1>Title</h1><article><p>x</article></main><p>outside") == "Title\nx"


def test_block_rules():
    assert judge(PROSE, 0) is True
    assert judge(PROSE, len(PROSE)) is False
    assert judge("Short text", 0) is None
    assert judge("zq vx " * 40, 0) is None
    assert len(STOP_WORDS) < 200


@pytest.mark.parametrize("text, want", [
    ("<p>one<p>two", "one\ntwo"), ("a <b>b</b>c<br>d", "a bc d"), ("1 < 2 &lt; 3", "1 < 2 < 3"), ("<p>cut <a hre", "cut"),
    ("<p title=Don't>it's</p>", "it's"), ("<td>a<td>b", "a\nb"), ("<p>x<script>y", "x"), ("&#x41;&eacute;&nbsp;&nbsp;z", "Aé z"),
    ("<div class=with-sidebar><p>x</div>", "x"), ("<p>x <span class='share'>tweet</span> y", "x y"), ("<p hidden>x</p>y", "y")])
def test_markup(text, want):
    assert main_text(text) == want


def test_hostile_pages_take_little_time():
    began = time.time()
    for part in ("<a", "<!--", "<div>", "</div>", "<p title='", '<a b="', "<svg>", "<script>", "&", "<", "<li class=x>"):
        main_text(part * 50_000 + ">")
    assert time.time() - began < 30
