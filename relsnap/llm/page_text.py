"""Extract the main text of web pages with rules for blocks of text, in two passes.

A page is cut into blocks at its block-level tags. Blocks inside navigation, headers, footers, forms and
the like are dropped by their tags or by what their class, id and role say, unless that names a wrapper of the article.
The first pass decides on each other block by its length, its share of link text, its density of stop words and, where the
page marks its article, by whether it lies in it. Short blocks stay undecided, and in the second pass take the label of the
nearest decided ones. Blocks in a marked article look for them in it only.

Null and empty pages, and pages without text, give an empty text. Unclosed tags are closed where their
parent ends. The text depends on the page alone, so repeated rows give the same text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

#: Tags whose content is not text for readers.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas video audio head textarea select".split())
#: Tags around what belongs to the site, not to the article.
FURNITURE = frozenset("nav footer aside form button menu dialog".split())
#: Words in class, id or role that mark such parts where the tags don't.
_FURNITURE_NAME = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav\w*|menu|"
    r"breadcrumbs?|sidebar|footer|masthead|site-header|comments?|replies|respond|disqus|related|share|sharing|social|widget|toolbar|"
    r"pagination|complementary|contentinfo|search)(?:$|[\s_-])")
#: Names that tell what a wrapper has beside its content, not what it is.
_STATE_NAME = re.compile(r"(?i)(?:^|(?<=[\s_-]))(?:has|with|without|no)[_-]\S*")
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hgroup hr html legend li main nav ol p pre section summary table tbody td tfoot th thead title tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that close an open one of the same kind.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Frequent words of some languages. Running text is full of them, menus are not.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has he in is it of on or that the this to was were with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du elle en est et la le les par pas pour que qui sur un une
    al como con del el es los las más no para por se su una y
    che di gli il non per sono da do não os um uma het een van
""".split())
LONG_CHARS = 140
SHORT_CHARS = 60
MAX_LINK_DENSITY = 0.4
MIN_STOP_DENSITY = 0.12
_SENTENCE_ENDS = tuple(".!?…。！？؟।")

#: Quotes in a tag count only where a value begins. A tag without an end goes on to the end of the page.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)|<[!?][^>]*>", re.S)
_NAMING = re.compile(r"(?i)(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")


class Block:
    __slots__ = ("parts", "heading", "article")

    def __init__(self, heading: bool, article: bool):
        self.parts: list[tuple[str, bool, int]] = []  # text, whether it is linked, and the number of the named part around it
        self.heading, self.article = heading, article


def blocks(html: str) -> Iterator[tuple[str, float, bool, bool]]:
    """(text, link density, is a heading, is inside an article) of each block outside the site's own parts."""
    opened: list[tuple[str, bool, int]] = []  # tag, whether it hides its content, and the named part around it
    hidden = links = articles = at = named_part = 0
    block = Block(False, False)
    found = [block]
    # Parts named like furniture, by number: the one around each, and its running text. Number 0 is the page.
    around, running = [0], [0]
    marked: list[list[int]] = []  # the named part around each outermost article, and the article's running text

    def close(down_to: int) -> None:
        nonlocal hidden, links, articles, named_part
        while len(opened) > down_to:
            tag, hides, named_part = opened.pop()
            hidden -= hides
            links -= tag == "a"
            articles -= tag in ("article", "main")

    def add(text: str) -> None:
        if not hidden and text:
            block.parts.append((text, links > 0, named_part))
            if not links:
                length = len(text.strip())
                running[named_part] += length
                if articles:
                    marked[-1][1] += length

    while match := _TOKEN.search(html, at):
        add(html[at:match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in BLOCKS or tag == "br":
            if tag == "br":
                add("\n")
            else:
                heading = not closing and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
                block = Block(heading, articles > 0)
                found.append(block)
        if closing:
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] == tag:
                    close(i)
                    break
                if opened[i][0] in ("article", "main", "nav", "footer", "aside", "body") and tag not in BLOCKS:
                    break
            block.article = articles > 0
            continue
        if tag in VOID or attributes.endswith("/"):
            continue
        if tag in _SELF_CLOSING:
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] == tag:
                    close(i)
                    break
                if opened[i][0] in BLOCKS:
                    break
        if tag in ("script", "style"):  # their content is not markup
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
        named = " ".join(filter(None, (x for m in _NAMING.findall(attributes) for x in m)))
        hides = tag in HIDDEN or tag in FURNITURE or tag == "header" and not articles
        opened.append((tag, hides, named_part))
        if named and tag not in ("html", "body", "main", "article") and _FURNITURE_NAME.search(_STATE_NAME.sub(" ", named)):
            around.append(named_part)
            running.append(0)
            named_part = len(around) - 1
        if tag in ("article", "main") and not articles:
            marked.append([named_part, 0])
        hidden += hides
        links += tag == "a"
        articles += tag in ("article", "main")
        block.article = articles > 0
    add(html[at:])

    # A part around the article, or without one around most of the running text, is a wrapper, whatever its name.
    shown = [True] + [False] * (len(around) - 1)
    if marked:
        part = max(marked, key=lambda m: m[1])[0]
        while part:
            shown[part], part = True, around[part]
    else:
        for part in range(len(around) - 1, 0, -1):
            running[around[part]] += running[part]
        shown[1:] = [2 * length > running[0] for length in running[1:]]
    for part in range(1, len(around)):
        shown[part] = shown[part] and shown[around[part]]
    for block in found:
        parts = [(text, linked) for text, linked, part in block.parts if shown[part]]
        text = " ".join(unescape("".join(text for text, _ in parts)).split())
        if text:
            yield text, min(1.0, sum(len(t) for t, linked in parts if linked) / len(text)), block.heading, block.article


def _stop_density(text: str) -> float:
    words = [w.strip(".,;:!?()\"'").lower() for w in text.split()]
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def _first_pass(found: list[tuple[str, float, bool, bool]], marks_article: bool) -> list[bool | None]:
    """Whether each block is text; None where it can't be told from the block alone."""
    # Stop words tell nothing about pages in other languages; there, length and whole sentences do.
    running = " ".join(text for text, link_density, _, _ in found if len(text) >= SHORT_CHARS and link_density <= MAX_LINK_DENSITY)
    listed = _stop_density(running) >= MIN_STOP_DENSITY
    labels: list[bool | None] = []
    for text, link_density, heading, in_article in found:
        if marks_article and not in_article:
            labels.append(False)
        elif link_density > MAX_LINK_DENSITY:
            # An article may list its sources; elsewhere links are menus.
            labels.append(None if marks_article else False)
        elif heading or len(text) < SHORT_CHARS:
            labels.append(None)
        elif len(text) >= 2 * LONG_CHARS or _stop_density(text) >= MIN_STOP_DENSITY:
            labels.append(True)
        elif listed:
            labels.append(None if len(text) < LONG_CHARS or marks_article else False)
        else:
            labels.append(True if len(text) >= LONG_CHARS or text.endswith(_SENTENCE_ENDS) else None)
    return labels


def _second_pass(labels: list[bool | None], places: list[int]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one in the same place; without one they are text.

    The one after wins a tie, as headings belong to what follows.
    """
    settled = []
    decided = [i for i, label in enumerate(labels) if label is not None]
    k = 0
    for i, label in enumerate(labels):
        while k < len(decided) and decided[k] < i:
            k += 1
        if label is None:
            near = [j for j in (*decided[k:k + 1], *decided[max(k - 1, 0):k]) if places[j] == places[i]]
            label = labels[min(near, key=lambda j: abs(j - i))] if near else True
        settled.append(bool(label))
    return settled


def main_text(html: str | None) -> str:
    found = list(blocks(html or ""))
    marks_article = any(in_article and not heading for _, _, heading, in_article in found)
    kept = _second_pass(_first_pass(found, marks_article), [marks_article and in_article for *_, in_article in found])
    return "\n".join(text for (text, *_), keep in zip(found, kept, strict=True) if keep)


def page_text(html: Column) -> Column:
    """The main text of each page: white space inside a block is one space, blocks are joined by a line feed."""
    @F.pandas_udf(StringType())
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)
