"""Parse an HTML page into a list of text blocks and hash each subtree that contains them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# HTML elements grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
LIST_TAGS = frozenset("blockquote dl figure li ol ul".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        """address article body caption center dd details div dl dt fieldset figcaption figure hgroup hr html legend li
    main ol section summary table tbody td tfoot th thead tr ul""".split()
    )
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies search share sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A header whose name also contains one of these keywords belongs to the article.
ARTICLE_KEYWORDS = frozenset("article content entry post section story".split())
# Modifier classes such as "has-sidebar" describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,}")


def replace_oversized_char_refs(html: str) -> str:
    """Map numeric character references too long for Python to parse to U+FFFD, like any out-of-range reference."""
    return _OVERSIZED_CHAR_REF.sub("&#65533", html)


@dataclass
class Subtree:
    """A block-level element spanning the page's text blocks from `first` (inclusive) to `end` (exclusive).

    `kind` is its depth, tag and class. `prose_chars` counts the non-link characters in its own paragraphs and lists.
    """

    tag: str
    first: int
    kind: tuple[int, str, str | None] = (0, "", None)
    is_furniture: bool = False
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    has_title: bool = False
    has_article: bool = False
    hasher: xxhash.xxh3_64 = field(default_factory=xxhash.xxh3_64)

    def holds(self, other: Subtree) -> bool:
        return self.first <= other.first and other.end <= self.end


class Outline(HTMLParser):
    """Parser that collects a page's visible `blocks` in document order and its non-empty `subtrees` in post-order.

    Malformed markup is handled roughly as in a browser: paragraphs, list items and cells close when the next one
    opens, unmatched end tags are ignored, and any open elements close at the end of the page. Nesting depth is
    unlimited.
    """

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[str] = []
        self.subtrees: list[Subtree] = []
        self._open = [Subtree("", 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._unseen_tag = None
        self._unseen_open = Counter()
        # The standard library parser raises on unknown marked sections, which browsers treat as comments.
        self.feed(replace_oversized_char_refs(html).replace("<![", "<! ["))
        self.close()
        while self._open:
            self._end_element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            self._unseen_tag == "p"
            and tag in BLOCK_TAGS
            or self._unseen_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._unseen_tag = None
        if self._unseen_tag:
            self._unseen_open[tag] += 1
        elif tag in VOID_TAGS:
            if tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self._end_block()
        elif tag in INVISIBLE_TAGS or attrs and _is_hidden(dict(attrs)):
            self._unseen_tag, self._unseen_open = tag, Counter([tag])
        elif tag in BLOCK_TAGS:
            self._begin_element(tag, dict(attrs))
        elif tag == "a":
            self._in_link = True

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._unseen_open[tag]:
            self._unseen_open[tag] -= 1
            if not self._unseen_open[self._unseen_tag]:
                self._unseen_tag = None
        elif self._open_tags[tag]:
            self._unseen_tag = None
            while self._end_element() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def _begin_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_element()
        self._end_block()
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or bool(attributes)
            and _has_boilerplate_name(tag, attributes)
        )
        kind = len(self._open), tag, attributes.get("class") or attributes.get("id")
        self._open.append(
            Subtree(tag, len(self.blocks), kind, is_boilerplate, has_title=tag == "h1")
        )
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1]
            element.hasher.update(f"{text}\n".encode())
            element.chars += len(text)
            element.link_chars += self._link_chars
            element.prose_chars += len(text) - self._link_chars
            self.blocks.append(text)
        self._pieces, self._link_chars = [], 0

    def _end_element(self) -> str:
        self._end_block()
        element, self._in_link = self._open.pop(), False
        self._open_tags[element.tag] -= 1
        element.end = len(self.blocks)
        if element.chars:
            element.hasher.update(element.tag.encode())
            element.has_article |= (
                element.tag == "main" or element.tag == "article" and element.has_title
            )
            self.subtrees.append(element)
            is_paragraph = element.end - element.first == 1 or element.tag in LIST_TAGS
            for parent in self._open[-1:]:
                parent.hasher.update(element.hasher.digest())
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.prose_chars += element.prose_chars if is_paragraph else 0
                parent.has_title |= element.has_title
                parent.has_article |= element.has_article
        return element.tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"] or ""))
    )


def _has_boilerplate_name(tag: str, attributes: dict[str, str | None]) -> bool:
    """Check whether an element's class, id or role contains a boilerplate keyword.

    Heading ids are ignored because they are often generated from the heading text and do not indicate its role.
    """
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    attr_text = _MODIFIER_CLASS.sub(
        "", " ".join(attributes.get(name) or "" for name in attr_names)
    )
    words = set(map(str.lower, _NAME_TOKEN.findall(attr_text)))
    if tag in HEADING_TAGS or words & ARTICLE_KEYWORDS:
        words.discard("header")
    return tag not in ("html", "body") and not BOILERPLATE_KEYWORDS.isdisjoint(words)
