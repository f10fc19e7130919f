"""Extracts the main text of web pages by tag-path ratios.

Text without links and punctuation are added up per path of tags from the root
to a block, and divided by the path's blocks.  These ratios are smoothed over
neighbouring blocks and fused with each block's own text.  From the root, the
search goes down into a division as long as that one holds most of the score,
which leaves side columns behind; all that stands in the last one is the
article, and so are titles and introductions passed on the way.  Left out are
lists of links, and elements named like boilerplate unless they hold too much
of the text to be that.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Elements whose text never belongs to an article.
SKIPPED = frozenset("head nav header footer aside button select menu dialog iframe object svg math template noscript".split())
#: Elements whose content is not markup.
RAW = ("script", "style", "textarea", "title", "xmp", "noembed")
#: Words in a class, id or role that hint at boilerplate.
SIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                       "disqus footer header menu nav navbar navigation newsletter notice pagination popup promo related "
                       "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Side words that hold for article elements too.
COMMENT_WORDS = frozenset("comment comments disqus".split())
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 "
                   "h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()) | SKIPPED
CONTAINERS = frozenset("article main section div body td blockquote".split())
ARTICLES = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag ends an open element of these kinds, unless the second kind lies between.
IMPLIED_END = {"p": (("p",), ()), "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
               "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
#: The share of its surroundings' score that leads into a division.
MOST = 0.75
#: What elements named like boilerplate need of the best part's score, and how much more text in an article or main element weighs.
THRESHOLD, ARTICLE_WEIGHT = 0.25, 20
#: What text counts in an element named like boilerplate.
SIDE_WEIGHT = 0.05

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?。，！？]")


class Element(NamedTuple):
    tag: str
    skipped: bool
    words: set[str]
    #: Tells divisions apart; articles on the same path count as one, and other elements have none.
    key: str


class Block(NamedTuple):
    path: tuple[str, ...]
    divisions: tuple[str, ...]
    text: str
    linked: int
    marks: list[set[str]]


def _side_words(tag: str, attributes: str) -> set[str]:
    if tag == "form":
        return {tag}
    if not attributes or tag in ("html", "body"):
        return set()
    names = " ".join("".join(match) for match in _NAMES.findall(attributes)).lower()
    return set((COMMENT_WORDS if tag in ARTICLES else SIDE_WORDS).intersection(re.split(r"[^a-z]+", names)))


def _skipped(tag: str, stack: list[Element]) -> bool:
    """Whether an element's text is left out at once.  Headings in an article's own header are not."""
    if not (stack and stack[-1].skipped):
        return tag in SKIPPED
    causes = [element.tag for element in stack if element.tag in SKIPPED]
    return not (tag in HEADINGS and causes == ["header"] and any(element.tag in ARTICLES for element in stack))


def text_blocks(page: str) -> Iterator[Block]:
    """The blocks of text in page order, with the characters in links and the side words of each element around.

    Side words are final at the end of the page only: an element that turns
    out to hold the article loses them.
    """
    stack: list[Element] = []
    parts: list[str] = []
    linked = at = opened = 0

    def flush():
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        block = Block(tuple(element.tag for element in stack if element.tag in BLOCKS), tuple(element.key for element in stack if element.key),
                      text, linked, [element.words for element in stack if element.words])
        parts, linked = [], 0
        return [block] if text else []

    for match in _MARKUP.finditer(page):
        if at < match.start() and not (stack and stack[-1].skipped):
            text = html.unescape(page[at:match.start()])
            parts.append(text)
            linked += len(text) if any(element.tag == "a" for element in stack) else 0
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag in BLOCKS:
            yield from flush()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in VOID:
            continue
        if match["end"]:
            position = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if position is not None:
                del stack[position:]
            continue
        ended, limits = IMPLIED_END.get(tag, (("p",), ()) if tag in BLOCKS else ((), ()))
        for i in range(len(stack) - 1, -1, -1) if ended else ():
            if stack[i].tag in ended:
                del stack[i:]
                break
            if stack[i].tag in limits or stack[i].tag in CONTAINERS:
                break
        if not match["attributes"].endswith("/") or tag in BLOCKS:
            skipped, words, key = _skipped(tag, stack), _side_words(tag, match["attributes"]), ""
            if tag in ARTICLES and not skipped and not words and not any(element.tag in ARTICLES for element in stack):
                for element in stack:
                    if not element.words & COMMENT_WORDS:
                        element.words.clear()
            if tag == "div":
                opened += 1
                key = f"div {opened}"
            elif tag in ARTICLES:
                key = " ".join([tag, *sorted(words)])
            stack.append(Element(tag, skipped, words, key))
    if at < len(page) and not (stack and stack[-1].skipped):
        parts.append(html.unescape(page[at:]))
    yield from flush()


def _scores(blocks: list[Block]) -> list[float]:
    """Each block's text and punctuation, times the smoothed ratio of its tag path."""
    own = [(max(0, len(block.text) - 2 * block.linked) + 10 * len(_PUNCTUATION.findall(block.text)))
           * SIDE_WEIGHT ** sum(map(bool, block.marks)) for block in blocks]
    totals: dict[tuple[str, ...], float] = defaultdict(float)
    for block, score in zip(blocks, own, strict=True):
        totals[block.path] += score
    counts = Counter(block.path for block in blocks)
    ratios = [totals[block.path] / counts[block.path] for block in blocks]
    around = [ratios[0], *ratios, ratios[-1]] if ratios else []
    smooth = [(before + 2 * ratio + after) / 4 for before, ratio, after in zip(around, ratios, around[2:], strict=False)]
    return [score * ratio * (ARTICLE_WEIGHT if _article(block) else 1) for block, score, ratio in zip(blocks, own, smooth, strict=True)]


def _article(block: Block) -> bool:
    return any(key in ARTICLES for key in block.divisions)


def _content(blocks: list[Block], scores: list[float]) -> list[int]:
    """The numbers of the blocks that make up the article, boilerplate inside of it included."""
    inside, passed, depth = list(range(len(blocks))), [], 0
    while True:
        shares: dict[str, float] = defaultdict(float)
        for i in inside:
            if len(blocks[i].divisions) > depth:
                shares[blocks[i].divisions[depth]] += scores[i]
        best = max(shares, key=shares.get, default=None)
        if best is None or not shares[best] or shares[best] < MOST * sum(scores[i] for i in inside):
            return sorted(passed + inside)
        passed += [i for i in inside if len(blocks[i].divisions) == depth]
        inside = [i for i in inside if len(blocks[i].divisions) > depth and blocks[i].divisions[depth] == best]
        if best in ARTICLES:
            return inside
        depth += 1


def main_text(page: str | None) -> str:
    """The article of a page, a line for each block; empty for null, empty and text-free pages."""
    blocks = list(text_blocks(page or ""))
    scores = _scores(blocks)
    content = _content(blocks, scores)
    links: dict[tuple[str, ...], int] = defaultdict(int)
    parts: dict[tuple[frozenset[str], ...], float] = defaultdict(float)
    marks = {i: tuple(frozenset(words) for words in blocks[i].marks if words) for i in content}
    for i in content:
        links[blocks[i].divisions] += 2 * blocks[i].linked - len(blocks[i].text)
        parts[marks[i]] += scores[i]
    enough = THRESHOLD * max(parts.values(), default=0)
    return "\n".join(blocks[i].text for i in content
                     if (_article(blocks[i]) or not enough or links[blocks[i].divisions] <= 0) and (not marks[i] or parts[marks[i]] >= enough))


def with_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """`pages` with `text`, the main text of the `source` column; a column named `text` is replaced."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield series.map(main_text, na_action=None).astype(object)
    return pages.withColumn("text", extract(F.coalesce(F.col(source), F.lit(""))))
