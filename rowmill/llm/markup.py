"""Tokenize HTML, including malformed HTML, into a flat sequence of tags and text blocks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by role. All other elements are inline and do not end a block.
TEXT_TAGS = _parse_name_set(
    "p h1 h2 h3 h4 h5 h6 blockquote pre hr ul ol li dl dt dd figure figcaption address details "
    "summary table caption thead tbody tfoot tr th td"
)
LAYOUT_TAGS = _parse_name_set(
    "html head body main article section div center hgroup nav menu header footer aside form "
    "fieldset dialog"
)
_BOILERPLATE_TAGS = _parse_name_set(
    "nav menu header footer aside form dialog button select label noscript template svg object"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta source track wbr"
)
_HEADINGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = TEXT_TAGS | LAYOUT_TAGS

# Elements implicitly closed by the next start tag of the same name, unless one of the listed
# parents was opened in between.
_PARENTS = {
    **dict.fromkeys(["tr", "th", "td"], ["table"]),
    **dict.fromkeys(["dt", "dd"], ["dl"]),
    "li": ["ul", "ol", "menu"],
    "a": [],
}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = _parse_name_set(
    "nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager header "
    "masthead banner footer foot contentinfo copyright disclaimer sidebar side rail aside "
    "complementary widget related recommended teaser share sharing social notice cookie cookies "
    "consent gdpr popup modal dialog newsletter subscribe signup login ad ads advert adverts "
    "advertisement advertising sponsor sponsored promo comment comments reply replies respond"
)
# Keywords that indicate the main content.
_CONTENT_WORDS = _parse_name_set("main content article post entry story")
# Keywords of modifier classes such as `has-sidebar`, which do not identify an element's role.
_MODIFIERS = _parse_name_set("has with without no is tag category")
_MIN_MARKED_FRACTION = 0.25

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?)(?P<name>[a-z][^\s/>]*)
             (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*")
# Eight digits already exceed the Unicode range, and thousands would make `unescape` raise an error.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Token kinds, in addition to the tag names above. `FURNITURE` represents boilerplate.
FURNITURE, INLINE_TAG = "furniture", "inline"
MARKED_TEXT = "marked text"
SIDE_TEXT = "side text"
PLAIN_TEXT = "text"
LINK_TEXT = "link text"
_CONTENT = "content"


class Token(NamedTuple):
    """A tag, or a text block with its word count."""

    kind: str
    text: str = ""
    n_words: int = 0


def _classify_element(tag: str, attribute_text: str) -> str | None:
    """Classify an element as `FURNITURE`, `_CONTENT` or None based on its tag and attributes."""
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if not attribute_text or tag in ("html", "body", "main"):
        return _CONTENT if tag == "main" else None
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(attribute_text)
    }
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        return FURNITURE
    # A heading's id is usually generated from its text, so it does not indicate a role.
    keys = ("class", "role") if tag in _HEADINGS else ("class", "role", "id")
    keywords = set()
    for label in " ".join(attributes.get(key, "") for key in keys).split():
        words = [
            word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(label)
        ]
        if _MODIFIERS.isdisjoint(words):
            keywords.update(words)
    if keywords & _BOILERPLATE_WORDS:
        return FURNITURE
    return _CONTENT if keywords & _CONTENT_WORDS else None


class _BlockContext(NamedTuple):
    """Where a block stands: in which `<article>`, if any, in named content, in the headline."""

    article: int | None
    in_content: bool
    is_headline: bool


class _PageParser:
    """Tracks open elements and buffers text until a tag ends the current block."""

    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self.settings: dict[int, _BlockContext] = {}
        self._path: list[str] = []
        self._setting_at = [_BlockContext(None, False, False)]
        self._open: Counter[str] = Counter()
        self._furniture_depth: int | None = None
        self._pieces: list[str] = []
        self._has_own_words = self._after_break = False

    def add_text(self, text: str) -> None:
        if self._furniture_depth is None:
            self._pieces.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)))
            if not text.isspace():
                self._after_break = False
                if not self._open["a"] or self._open["h1"]:
                    self._has_own_words = True

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            self.settings[len(self.tokens)] = self._setting_at[-1]
            kind = PLAIN_TEXT if self._has_own_words else LINK_TEXT
            self.tokens.append(Token(kind, " ".join(words), len(words)))
        self._pieces, self._has_own_words = [], False

    def _add_tag(self, tag: str) -> None:
        if self._furniture_depth is not None:
            return
        if self._pieces and (tag in _BLOCK_TAGS or (tag == "br" and self._after_break)):
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        self.tokens.append(Token(tag if tag in _BLOCK_TAGS else INLINE_TAG))

    def _starts_the_content(self, tag: str) -> bool:
        """Return whether this tag shows that the presumed boilerplate element wraps the article."""
        wrapper = self._path[self._furniture_depth]
        in_article = self._open["article"] > 0
        if wrapper == "header" and tag in _HEADINGS:
            return in_article
        return tag == "main" or (tag == "h1" and (in_article or wrapper == "form"))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open["p"]:
            self.close("p")
        if self._open[tag] and tag in _PARENTS:
            if self._open[tag] >= sum(self._open[parent] for parent in _PARENTS[tag]):
                self.close(tag)
        # A cell containing block elements is a layout cell, so wrap them in an implicit `<div>`.
        if self._path[-1:] == ["td"] and tag in TEXT_TAGS and tag not in _PARENTS:
            self.open("div", "")
        if tag in _VOID_TAGS or (tag != "a" and attributes.endswith("/")):
            self._add_tag(tag)
            return
        if self._furniture_depth is not None and self._starts_the_content(tag):
            self._furniture_depth = None
        # Inside `<pre>`, classes such as `comment` are for syntax highlighting.
        should_classify = self._furniture_depth is None and not self._open["pre"]
        role = _classify_element(tag, attributes) if should_classify else None
        if role == FURNITURE:
            if tag in _BLOCK_TAGS:
                self.end_block()
            self.tokens.append(Token(FURNITURE))
            self._furniture_depth = len(self._path)
        self._add_tag(tag)
        self._path.append(tag)
        self._open[tag] += 1
        article, in_content, is_headline = self._setting_at[-1]
        article = len(self.tokens) if tag == "article" else article
        context = _BlockContext(
            article, in_content or role == _CONTENT, is_headline or tag == "h1"
        )
        self._setting_at.append(context)

    def close(self, tag: str) -> None:
        self._add_tag(tag)
        n_remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > n_remaining:
            closed_tag = self._path.pop()
            if closed_tag != tag:
                self._add_tag(closed_tag)
            self._open[closed_tag] -= 1
            self._setting_at.pop()
            if len(self._path) == self._furniture_depth:
                self._furniture_depth = None
                if closed_tag != tag:
                    self._add_tag(tag)


def _find_article_blocks(
    tokens: list[Token], contexts: dict[int, _BlockContext]
) -> set[int]:
    """Return the token indices of the blocks that the markup identifies as the main article."""

    def count_words(indices: Iterable[int]) -> int:
        return sum(tokens[i].n_words for i in indices if tokens[i].kind == PLAIN_TEXT)

    headline = {i for i, context in contexts.items() if context.is_headline}
    articles: dict[int, set[int]] = defaultdict(set)
    for i, context in contexts.items():
        if context.article is not None:
            articles[context.article].add(i)
    articles_by_size = sorted(articles.values(), key=count_words, reverse=True)
    for article in articles_by_size:
        if article & headline and article - headline:
            return article
    # A candidate that covers only a small fraction of the page is more likely a teaser.
    content = {i for i, context in contexts.items() if context.in_content}
    for candidate in (*articles_by_size[:1], content):
        if candidate and count_words(candidate) >= _MIN_MARKED_FRACTION * count_words(
            contexts
        ):
            return candidate | headline
    return set()


def tokenize_page(html: str) -> list[Token]:
    """Return a page's tags and text blocks in document order, in linear time.

    Scripts, styles and HTML comments are dropped. Boilerplate identified by its markup (a menu,
    header, footer, sidebar, notice, ad, form or comment section) becomes one `FURNITURE` token.

    Within a block, character references are decoded and whitespace is collapsed; one `<br>` becomes
    a space and two end the block. If the page marks its article with `<article>`, `<main>` or a
    class, blocks are `MARKED_TEXT` inside it and `SIDE_TEXT` outside; otherwise they are
    `PLAIN_TEXT`. Unmarked blocks that contain only links are `LINK_TEXT`.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    if position < len(html):
        parser.add_text(html[position:])
    parser.end_block()
    tokens = parser.tokens
    if article := _find_article_blocks(tokens, parser.settings):
        for i in parser.settings:
            if i in article or tokens[i].kind == PLAIN_TEXT:
                tokens[i] = tokens[i]._replace(
                    kind=MARKED_TEXT if i in article else SIDE_TEXT
                )
    return tokens
