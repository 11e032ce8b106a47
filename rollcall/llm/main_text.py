"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text at block-level tags.  The first pass decides
each block by what it is made of: blocks in navigation, footers, forms, adverts,
comments and the like, and blocks full of links, are boilerplate; long blocks
are content if stop words are dense enough for prose, or if they stand in the
page's marked article.  On pages in languages without known stop words, all long blocks
are content.  Other blocks, such as short ones and program code, stay undecided.  In the second pass an
undecided block takes the label of its nearest decided neighbours that are not
page furniture.  If they differ, it is content in an article; elsewhere a heading
follows what comes after it, other text what comes before.  Where a page marks its article, all else is boilerplate.

Forms and class names tell little when they enclose the page itself: a form or named
element that holds most of the page's prose is no furniture, and neither
applies inside the article that it encloses.

Null and empty pages give an empty text; broken markup never fails.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollcall.llm.batches import map_rows

STOP_WORDS = frozenset(
    # English
    "the of and to in is that it for on with as was be by this are from or an at which not a"
    # German
    " der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch"
    # French
    " de la le et les des en un une du dans est que pour qui pas sur au par avec"
    # Spanish
    " el los del las se por con para al lo como más su o y".split()
)
#: Blocks below this many characters are decided by their neighbours.
SHORT_CHARS = 70
#: Share of stop words from which a block reads like prose.
PROSE_DENSITY = 0.2
#: Share of linked characters from which a block is boilerplate.
LINK_DENSITY = 0.5

SKIPPED = frozenset("script style noscript template svg head title iframe object textarea select button".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
ARTICLE_TAGS = frozenset("article main".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags that a following tag of the same name closes.
UNNESTED = frozenset("p li dt dd tr td th option".split())

#: Words of class, id and role names that mark a page's furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disclaimer|disqus|"
    r"footer|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names of readers' comments, which may be longer than the text they follow.
REPLIES = re.compile(r"(?:^|\s)(?:comments?|replies|disqus\w*)(?:$|\s)", re.IGNORECASE)
#: Share of the page's prose above which a form or named element, or one of comments, encloses the page itself.
ENCLOSING, ENCLOSING_REPLIES = 0.5, 0.99
TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Block:
    """Text between two block-level tags and what is known of it."""

    text: str
    linked: int
    article: int
    heading: bool
    #: Numbers of the enclosing tags that look like furniture, outside the article and (or without one) inside.
    outer: list[int]
    inner: list[int]
    furniture: bool = False
    content: bool | None = None


def blocks(page: str) -> list[Block]:
    """Cut a page into blocks, in page order."""
    found: list[Block] = []
    open_tags: list[tuple[str, bool]] = []
    #: How often each name is open, and the marks of open tags that look like furniture.
    depth: Counter[str] = Counter()
    marks: list[int] = []
    #: For each tag that looks like furniture, the share of prose above which it is none.
    limits: list[float] = []
    pieces: list[str] = []
    linked, articles, at = 0, 0, 0
    #: How many of the marks are outside the article.
    outside = 0

    def in_article() -> bool:
        return any(depth[name] for name in ARTICLE_TAGS)

    def close_tag() -> str:
        name, marked = open_tags.pop()
        depth[name] -= 1
        if marked:
            marks.pop()
        return name

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            cut = outside if in_article() else 0
            heading = any(depth[name] for name in HEADINGS)
            found.append(Block(text, linked, articles if in_article() else 0, heading, marks[:cut], marks[cut:]))
        pieces.clear()
        linked = 0

    while at <= len(page):
        tag = TAG.search(page, at)
        text = html.unescape(page[at : tag.start() if tag else len(page)])
        pieces.append(text)
        if depth["a"]:
            linked += len("".join(text.split()))
        if tag is None:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in SKIPPED and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in INLINE_TAGS:
            close_block()
        if name in VOID_TAGS:
            continue
        if tag[1]:
            while depth[name] and close_tag() != name:
                pass
        else:
            if name in UNNESTED and open_tags and open_tags[-1][0] == name:
                close_tag()
            words = " ".join(filter(None, (part for m in NAMES.finditer(tag[3]) for part in m.groups())))
            if name in ARTICLE_TAGS:
                outside = outside if in_article() else len(marks)
                articles += 1
            marked = name in BOILERPLATE_TAGS or name == "form" or (name not in ("html", "body") and bool(FURNITURE.search(words)))
            if marked:
                marks.append(len(limits))
                limits.append(1.0 if name in BOILERPLATE_TAGS else ENCLOSING_REPLIES if REPLIES.search(words) else ENCLOSING)
            open_tags.append((name, marked))
            depth[name] += 1
    close_block()
    if limits:
        mark_furniture(found, limits)
    return found


def mark_furniture(found: list[Block], limits: list[float]) -> None:
    """Tell blocks in page furniture from those in elements that enclose the page's text."""
    certain = {mark for mark, limit in enumerate(limits) if limit == 1.0}
    held, total = [0] * len(limits), 0
    for block in found:
        marks = block.outer + block.inner
        if len(block.text) >= SHORT_CHARS and not is_linked(block) and certain.isdisjoint(marks):
            total += len(block.text)
            for mark in marks:
                held[mark] += len(block.text)
    real = certain | {mark for mark, limit in enumerate(limits) if held[mark] <= limit * total}
    # Articles in furniture beside one that stands free are teasers or comments.
    free = any(block.article and not block.outer and real.isdisjoint(block.inner) for block in found)
    for block in found:
        outside = real if not block.article else set(block.outer) if free else certain
        block.furniture = not (outside.isdisjoint(block.outer) and real.isdisjoint(block.inner))


def is_linked(block: Block) -> bool:
    """Whether most of a block is links."""
    return block.linked > LINK_DENSITY * len(block.text.replace(" ", ""))


def is_short(block: Block) -> bool:
    """Whether a block is too short to tell; scripts that say more in a character also have longer codes."""
    return len(block.text) < SHORT_CHARS and (block.text.isascii() or len(block.text.encode("utf-8", "replace")) < SHORT_CHARS)


def is_prose(block: Block) -> bool:
    """Whether a block has as many stop words as prose."""
    words = block.text.lower().split()
    return sum(word.strip(".,;:!?") in STOP_WORDS for word in words) >= PROSE_DENSITY * len(words)


def first_pass(found: list[Block]) -> None:
    """Decide the blocks that tell by themselves whether they are content."""
    long = []
    for block in found:
        short = is_short(block)
        # A long paragraph of an article may be one link.
        if block.furniture or (is_linked(block) and (short or not block.article)):
            block.content = False
        elif not short and block.article:
            block.content = True
        elif not short:
            long.append(block)
    prose = [is_prose(block) for block in long]
    known_language = any(prose)
    for block, reads_well in zip(long, prose, strict=True):
        block.content = True if reads_well or not known_language else None


def nearest_labels(found: list[Block]) -> list[bool | None]:
    """For each block, the label of the last decided one before it in the same article that is no furniture."""
    labels: list[bool | None] = []
    label, article = None, None
    for block in found:
        if block.article != article:
            label, article = None, block.article
        labels.append(label)
        if block.content is not None and not block.furniture:
            label = block.content
    return labels


def second_pass(found: list[Block]) -> None:
    """Give undecided blocks the label of their nearest decided neighbours."""
    before, after = nearest_labels(found), nearest_labels(found[::-1])[::-1]
    for block, earlier, later in zip(found, before, after, strict=True):
        if block.content is not None:
            continue
        if earlier == later:
            block.content = earlier is not False
        elif block.article:
            block.content = True
        else:
            block.content = bool(later if block.heading else earlier)


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by single spaces."""
    found = blocks(page or "")
    if any(block.article and not block.furniture for block in found):
        found = [block for block in found if block.article]
    first_pass(found)
    second_pass(found)
    return " ".join(block.text for block in found if block.content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``page_id, url, text, n_chars``."""

    def rows(columns: dict[str, list]) -> dict[str, list]:
        texts = [main_text(page) for page in columns["html"]]
        kept = {name: columns[name] for name in ("page_id", "url")}
        return kept | {"text": texts, "n_chars": [len(text) for text in texts]}

    pages = pages.selectExpr("cast(page_id as bigint) as page_id", "url", "html")
    return map_rows(pages, rows, "page_id bigint, url string, text string, n_chars bigint")
