"""Main text of web pages, by two passes over their blocks.

A page is cut into blocks at block-level tags.  The first pass classifies a
block by its length, the density of stop words and the share of its text
inside links; menus, footers, adverts, comments and the like are known by
their tags and class names.  Short blocks often can't be decided: the second
pass gives them the label of the nearest decided blocks.

Article elements are a hint, no more: where they hold most of a page's text,
a block inside them needs fewer stop words and one outside more text, and
undecided blocks look for neighbours on their own side of the article's edge.
There, a block without stop words, such as a table row, is left to its
neighbours too, unless it sells something.
Text in a language whose stop words are not known is judged by length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his if in is it its not of on or she that the their they this to was we "
    "were which will with you "
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qui que sa se ses son "
    "sur un une vous "
    "aber als am auch auf aus bei das dem den der die ein eine einer er es für hat ich im ist mit nach nicht noch oder sich sie sind und "
    "von war wie wir zu zum zur "
    "al como con del el ella era esta fue ha las lo los más no para pero por su sus todo y ya "
    "alla che ci come da della di gli ho i nel non per più sono una uno "
    "ao com da do dos e em foi mais mas na nas no nos não o os pela pelo são um uma "
    "dat de een het hij ik met naar niet ook op te van voor wordt ze zijn".split()
)
#: Elements whose text is never shown.
HIDDEN = frozenset("head script style template noscript iframe svg select option button textarea object canvas audio video title".split())
#: Elements around menus, notes and forms.
FRAME = frozenset("nav footer aside form dialog menu".split())
#: Whole names in class, id or role that mark such parts.
FRAME_NAMES = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent notice alert popup modal "
    "newsletter subscribe menu nav navbar navigation breadcrumb breadcrumbs sidebar footer header masthead comment comments disqus "
    "share sharing social related recommended widget toolbar login signup search pagination pager contentinfo complementary "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper banner-ad cookie-banner cookie-bar cookie-consent cookie-notice comment-body "
    "comment-form comment-list comments-area main-menu main-nav main-navigation nav-menu newsletter-signup post-navigation related-articles "
    "related-posts share-buttons sidebar-primary sidebar-secondary site-footer site-header site-nav site-navigation social-links "
    "social-share top-bar widget-area".split()
)
#: What a head can hold; any other element, and text, starts the body.
HEAD_PARTS = frozenset("title meta link base style script noscript template".split())
#: Elements that can hold blocks, and those that end one.
HOLDERS = frozenset("article main section div header ul ol dl table figure fieldset details center".split()) | FRAME | HIDDEN
BREAKS = HOLDERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre hr address figcaption caption body".split())
VOID = frozenset("br hr img input meta link source wbr area base col embed track".split())
#: Blocks that are no running text, so that their stop words say nothing.
LABELS = frozenset("h1 h2 h3 h4 h5 h6 pre dt th td caption figcaption".split())
#: Words of advertisements in the languages above; a block with few stop words and two of them is one.
SALES_WORDS = frozenset(
    "buy cheap cheapest click coupon deal deals discount free offer offers order price prices sale save shipping shop subscribe today worldwide "
    "achetez gratuit livraison promo promotion remise soldes "
    "angebot angebote bestellen gratis günstig kaufen kostenlos rabatt versand "
    "barato compra compre descuento envío oferta ofertas rebajas "
    "acquista offerta sconto spedizione desconto frete aanbieding bestel korting verzending".split()
)
_LETTERS = re.compile(r"[^\W\d_]+")
_LATIN = re.compile(r"[A-Za-z\u00C0-\u024F\u1E00-\u1EFF]")
#: Characters of scripts written without blanks, which say about as much as three Latin letters.
_DENSE_SCRIPT = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uAC00-\uD7AF]")

LONG = 140  # characters from which stop words decide alone
SHORT = 50  # below this a block without links is left to the second pass
DENSE = 0.25
SPARSE = 0.12
MOST_LINKS = 0.5


@dataclass
class Block:
    text: str
    link_chars: int
    framed: bool
    in_article: bool
    enclosed: bool  # its article lies inside a frame
    label: bool  # a heading, cell or the like

    def __post_init__(self):
        self.size = len(self.text) if self.text.isascii() else len(self.text) + 2 * len(_DENSE_SCRIPT.findall(self.text))
        self.linked = self.link_chars > MOST_LINKS * len(self.text)
        words = _LETTERS.findall(self.text.lower())
        self.words, self.stops = len(words), sum(w in STOP_WORDS for w in words)
        self.sells = len(SALES_WORDS.intersection(words)) > 1
        self.latin = 2 * len(_LATIN.findall(self.text)) >= sum(map(len, words))


class Place(NamedTuple):
    """What the open elements say about text at a place."""

    hidden: bool = False
    in_article: bool = False
    framed: bool = False  # in a frame inside the innermost article, if there is one
    any_frame: bool = False
    article_framed: bool = False
    in_main: bool = False

    def inside(self, tag: str, kind: str) -> Place:
        """The place inside a further element."""
        article, frame = kind == "article", kind == "frame"
        return Place(
            self.hidden or kind == "hidden", self.in_article or article, frame or self.framed and not article, self.any_frame or frame,
            self.any_frame if article else self.article_framed, self.in_main or tag == "main",
        )


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, Place]] = []  # holders around the current place
        self.count: Counter[str] = Counter()  # how many of them have each tag
        self.parts: list[str] = []
        self.links = self.link_chars = 0
        self.label = False

    @property
    def place(self) -> Place:
        return self.open[-1][1] if self.open else Place()

    def close_holder(self, tag: str):
        """Leave the innermost element ``tag`` and all that is open in it."""
        while self.count[tag]:
            name = self.open.pop()[0]
            self.count[name] -= 1
            if name == tag:
                return

    def end_block(self):
        if text := " ".join("".join(self.parts).split()):
            at = self.place
            self.blocks.append(Block(text, self.link_chars, at.framed, at.in_article, at.article_framed and not at.in_main, self.label))
        self.parts, self.link_chars = [], 0

    def end_head(self):
        """Leave the head, whose end tag is optional, and what is still open in it."""
        self.end_block()
        while self.count["head"]:
            self.close_holder("head")

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag, attrs):
        if self.in_head() and tag not in HEAD_PARTS or tag == "body" and self.count["head"]:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag in BREAKS:
            self.end_block()
            self.links, self.label = 0, tag in LABELS
        elif tag == "a":
            self.links = 1
        if tag not in HOLDERS or tag in VOID:
            return
        names = {name for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().replace("_", "-").split()}
        in_article = self.place.in_article
        if in_article:
            names.discard("header")  # the article's own, with its title
        named = bool(names & FRAME_NAMES)
        if tag in HIDDEN:
            kind = "hidden"
        elif tag == "main" or tag == "article" and not named:
            kind = "article"
        else:
            kind = "frame" if named or tag in FRAME or tag == "header" and not in_article else ""
        self.open.append((tag, self.place.inside(tag, kind)))
        self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag == "br" or tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        if tag in BREAKS:
            self.end_block()
            self.label = False
        self.close_holder(tag)

    def handle_data(self, data):
        if self.in_head() and data.strip():
            self.end_head()
        if not self.place.hidden:
            self.parts.append(data)
            self.link_chars += len(data.strip()) * self.links


def blocks_of(html: str) -> list[Block]:
    """The blocks of visible text of a page, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _first_pass(block: Block, led: bool, known: bool) -> bool | None:
    """Whether a block is main text; None if that is for its neighbours to say.

    ``led``: articles hold most of the page's text.  ``known``: the page is in
    a language whose stop words are known.
    """
    inside = led and block.in_article
    if block.framed or block.linked:
        return False
    if block.size < SHORT or block.label:
        return False if block.link_chars and not inside else None
    least = LONG if led and not inside else SHORT
    if not (known and block.latin):
        return True if block.size >= least else None
    density = block.stops / max(1, block.words)
    if density >= DENSE and block.size >= least or density >= SPARSE and (inside or block.size >= LONG):
        return True
    return None if density >= SPARSE or inside and not block.sells else False


def _second_pass(first: list[bool | None], default: bool) -> list[bool]:
    """Labels for all: those of the nearest decided blocks, main text if two are as near; ``default`` if none is decided."""
    sides = []
    for order in (range(len(first)), range(len(first) - 1, -1, -1)):
        label, at, seen = default, None, {}
        for i in order:
            if first[i] is not None:
                label, at = first[i], i
            seen[i] = (abs(i - at) if at is not None else len(first) + 1, not label, label)
        sides.append(seen)
    return [min(sides[0][i], sides[1][i])[2] for i in range(len(first))]


def main_text(html: str) -> str:
    """The blocks of main text, joined by one space; empty if there are none."""
    blocks = blocks_of(html)
    # Beside an article that stands free, those in frames are teasers or comments.
    if any(b.in_article and not b.framed and not b.enclosed for b in blocks):
        for b in blocks:
            b.framed |= b.enclosed
    free = [b for b in blocks if not b.framed and not b.linked]
    led = 2 * sum(b.size for b in free if b.in_article) > sum(b.size for b in free)
    latin = [b for b in free if b.latin]
    known = sum(b.stops for b in latin) >= SPARSE * sum(b.words for b in latin)
    kept = set()
    for inside in (True, False):
        # A share bar inside an article says nothing about the lines next to it.
        side = [b for b in blocks if (led and b.in_article) == inside and not (inside and b.framed)]
        labels = _second_pass([_first_pass(b, led, known) for b in side], inside)
        kept |= {id(b) for b, label in zip(side, labels) if label}
    return " ".join(b.text for b in blocks if id(b) in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and text.  A null or empty page has an empty text."""

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return pages.select("page_id", "url", extracted(html).alias("text"))
