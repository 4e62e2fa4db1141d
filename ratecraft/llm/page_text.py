"""Main text of web pages, block by block, with two passes of rules.

Markup that never holds article text (menus, footers, asides, forms, scripts,
and elements whose class, id or role names an advert, a notice, a sidebar,
comments or the like) is left out first. The first pass then judges each block
of text by itself: running text has many stop words, a menu many links. In the
second pass a block that was too short to judge takes the label of its nearest
judged neighbour. Text inside ``<article>`` counts as main text whatever its
words are, so that tables, lists and odd languages stay whole; blocks outside
are then left out.

A null or empty page, and one without main text, has an empty text.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 70            # shorter blocks are judged by their neighbours
MAX_LINK_SHARE = 0.3
MIN_STOP_SHARE = 0.25

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about after all an and are as at be been but by can for from had has have he her his i if in into is it its more no
not of on one or our she so some than that the their them then there these they this to was we were what when which
who will with would you your
aber als am auch auf aus bei bis da das dass dem den der des die durch ein eine einem einen einer er es für hat ich
ihr im ist kann man mit nach nicht noch nur oder sich sie sind so über um und von vor war was wenn werden wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou où par pas plus
pour qu que qui sa se ses son sont sur un une vous
al como con cuando del desde donde el ella ellos entre era esta este fue ha hay la las lo los más me muy nos o para pero
por porque que se ser si sin sobre su sus también todo una y ya
""".split())

BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary
table tbody td tfoot th thead tr ul
""".split())
# Elements that end when one of the same group begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"tr", "td", "th"}, "option": {"option"}}
LEFT_OUT = frozenset("aside dialog footer form menu nav search".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in a class or id that mark text around an article.
NAMES = frozenset("""
ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices
notification pager pagination popup promo promotion recommended related replies share sharing sidebar signup skip social
sponsor sponsored sponsors subscribe subscription toolbar widget
""".split())
UNSAID = frozenset("has no with without".split())    # with-sidebar is not a sidebar
RAW = frozenset("""
audio button canvas iframe noembed noframes noscript object script select style svg template textarea title video xmp
""".split())
TO_THE_END = frozenset("script style textarea title".split())   # without an end tag they take the rest of the page

TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)|["'])*+)>
    |<[!?/][^>]*+>""", re.S | re.X)
NAMED = re.compile(r"""(?i)(?<![\w-])(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
WORD = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")


def _around(tag: str, attributes: str) -> bool:
    """Whether an element holds something else than article text."""
    for name, *values in NAMED.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" \
                or name == "style" and re.search(r"(?i)display\s*:\s*none", value):
            return True
        if name == "role" and ROLES & {*value.lower().split()}:
            return True
        if name in ("class", "id"):
            for part in value.split():
                words = [w.lower() for w in WORD.findall(part)]
                if tag in ("article", "body", "html", "main"):
                    words = words if len(words) == 1 else []
                if words and (words[0] in NAMES or words[-1] in NAMES and words[0] not in UNSAID):
                    return True
    return False


def text_blocks(page: str) -> list[tuple[str, int, str]]:
    """Blocks of text outside menus and the like: text, characters in links, and region.

    The region is ``article``, ``main`` or empty.
    """
    blocks, text, linked = [], [], 0
    stack, opened = [], {}               # (tag, left out, region)
    out, region, link, at = False, "", False, 0
    unended = set()

    def end_block():
        nonlocal linked
        if text:
            words = " ".join("".join(text).split())
            if words:
                blocks.append((words, linked, region))
            text.clear()
        linked = 0

    def close():
        nonlocal out, region
        opened[stack.pop()[0]] -= 1
        _, out, region = stack[-1] if stack else ("", False, "")

    def add(piece):
        nonlocal linked
        if piece and not out:
            piece = html.unescape(piece)
            text.append(piece)
            linked += len(piece) * link

    last = page.rfind(">") + 1
    while at < last:
        found = TAG.search(page, at, last)
        if not found:
            break
        add(page[at:found.start()])
        at = found.end()
        end, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not end and tag not in unended:
                ended = re.compile(rf"(?i)</{tag}(?=[\s/>])[^>]*>").search(page, at, last)
                if ended:
                    at = ended.end()
                elif tag in TO_THE_END:
                    at = last = len(page)
                else:
                    unended.add(tag)
        elif tag == "a":
            link = not end
        elif tag == "br":
            add(" ")
        elif end:
            if tag in BLOCKS:
                end_block()
            if opened.get(tag):
                while stack[-1][0] != tag:
                    close()
                close()
        elif tag in BLOCKS or attributes and _around(tag, attributes):
            if tag in BLOCKS:
                end_block()
                link = False
                while stack and (stack[-1][0] == "p" or stack[-1][0] in SIBLINGS.get(tag, ())):
                    close()
            if tag == "hr":
                continue
            out = out or tag in LEFT_OUT or tag == "header" and region != "article" \
                or bool(attributes) and _around(tag, attributes)
            region = "article" if tag == "article" else region or tag * (tag == "main")
            stack.append((tag, out, region))
            opened[tag] = opened.get(tag, 0) + 1
    add(re.split(r"<[a-zA-Z!?/]", page[at:], maxsplit=1)[0])
    end_block()
    return blocks


def judge(text: str, linked: int) -> bool | None:
    """Whether a block is running text; None if it is too short to tell."""
    if linked > MAX_LINK_SHARE * len(text) or "©" in text:
        return False
    if len(text) < MIN_CHARS:
        return None
    words = [w.strip(".,;:!?()\"'") for w in text.lower().split()]
    return sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words) or None


def main_text(page: str | None) -> str:
    """The page's article, one line per block."""
    blocks = text_blocks(page or "")
    if any(region for _, _, region in blocks):
        blocks = [b for b in blocks if b[2]]
    labels = [True if region == "article" else judge(text, linked) for text, linked, region in blocks]
    before, after, near = [], [], None
    for way, out in ((range(len(labels)), before), (reversed(range(len(labels))), after)):
        near = None
        for k in way:
            near = k if labels[k] is not None else near
            out.append(near)
    after.reverse()
    kept = []
    for k, (text, _, _) in enumerate(blocks):
        sides = [(abs(k - j), not labels[j]) for j in (before[k], after[k]) if j is not None]
        if not sides or not min(sides)[1]:
            kept.append(text)
    return "\n".join(kept)


def _extracted(batches):
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in characters."""
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long")
