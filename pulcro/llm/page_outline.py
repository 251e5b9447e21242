"""HTML parsing into text blocks and nested containers, with boilerplate detection."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how the parser handles them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes script style textarea title".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article center div form main td".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr "
        "li menu nav ol p pre section summary table tbody tfoot th thead tr ul".split()
    )
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav noscript object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that indicate boilerplate, a header, or an article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu "
    "menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_WORD = "header"
_ARTICLE_WORDS = frozenset("article entry main post story".split())

_MIN_ARTICLE_LENGTH = 200

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_STATE_CLASS = re.compile(
    r"(?:author|category|format|has|is|js|no|status|tag|with|without)[-_]"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# The numbers and hashes in names such as post-17 vary from page to page; those in col-8 or c2 do not.
_NUMERIC_ID = re.compile(r"(?<=[-_])[^\W\d_]*+\d[^\W_]*+|\d{3,}")
_GRID_CLASSES = ("col-", "grid", "large-", "medium-", "small-", "span", "w-")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class TagFeatures(NamedTuple):
    """A start tag's normalised path ``step`` and its boilerplate (``furniture``), header and article flags."""

    step: str
    furniture: bool
    header: bool
    article: bool


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. Its text is ``Outline.blocks[first:stop]``."""

    tag: str
    traits: TagFeatures
    parent: Element | None
    first: int
    stop: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    holds_title: bool = False
    holds_article: bool = False
    in_article: bool = False
    in_header: bool = False
    hidden: bool = False

    @property
    def is_container(self) -> bool:
        """Whether this element is a candidate container for the page's main text."""
        return self.parent is None or self.tag in _CONTAINER_TAGS

    @property
    def is_link_list(self) -> bool:
        """Whether this element has several links and a high link density."""
        return self.n_links >= 3 and self.n_link_chars >= 0.8 * self.n_chars

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, excluding the root."""
        element = self
        while element.parent is not None:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A run of text between two block boundaries."""

    text: str
    n_link_chars: int
    element: Element

    @property
    def is_content(self) -> bool:
        """Whether this block is content rather than boilerplate. In headers, only an article's own headings qualify."""
        element = self.element
        return not element.hidden and (
            not element.in_header or element.in_article and element.tag in _HEADING_TAGS
        )


@dataclass
class Outline:
    """A page's block-level elements, in pre-order starting from the root, and its text blocks."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse HTML of any length or nesting depth in linear time, closing any unclosed tags."""
    parser, pos = _OutlineParser(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            parser.text(html[pos : match.start()])
        closing_slash, tag, attributes = match.groups()
        pos, tag = match.end(), tag and tag.lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).end()
        else:
            parser.open(tag, attributes)
    parser.text(html[pos:])
    return parser.finish()


class _OutlineParser:
    """Builds an ``Outline`` from tag and text events.

    Open elements are tracked on a stack of (tag, innermost block element, in link, in inline boilerplate).
    """

    def __init__(self) -> None:
        root = Element("", TagFeatures("", False, False, False), None, 0)
        self.outline = Outline([root])
        self.stack = [("", root, False, False)]
        self.n_open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.n_link_chars = 0
        self.after_break = False

    def text(self, raw_text: str) -> None:
        _, _, in_link, in_boilerplate = self.stack[-1]
        if not in_boilerplate:
            self.pieces.append(unescape(raw_text))
            self.n_link_chars += len(self.pieces[-1]) if in_link else 0
            self.after_break = self.after_break and raw_text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                (open_tag := self.stack[-1][1].tag) == "p"
                or open_tag in _IMPLIED_END_TAGS.get(tag, "").split()
                or (open_tag in _HEADING_TAGS and (tag == "p" or tag in _HEADING_TAGS))
            ):
                self.close(open_tag)
        elif tag == "br":
            # Treat a single <br> as a space and two consecutive ones as a paragraph break.
            if self.after_break:
                self._end_block()
            self.pieces.append(" ")
            self.after_break = True
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        _, element, in_link, in_boilerplate = self.stack[-1]
        features = _get_tag_features(tag, attributes)
        if tag in _BLOCK_TAGS:
            element = Element(
                tag,
                features,
                element,
                len(self.outline.blocks),
                holds_title=tag == "h1",
            )
            self.outline.elements.append(element)
        element.n_links += tag == "a"
        self.stack.append(
            (
                tag,
                element,
                in_link or tag == "a",
                in_boilerplate or tag not in _BLOCK_TAGS and features.furniture,
            )
        )
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = self.n_open[tag] - 1
        while self.n_open[tag] > target_depth >= 0:
            open_tag, _, in_link, in_boilerplate = self.stack[-1]
            # A misnested formatting tag must not close block elements opened after it.
            if open_tag in _BLOCK_TAGS and not (
                tag in _BLOCK_TAGS or in_link or in_boilerplate
            ):
                return
            self._pop()

    def finish(self) -> Outline:
        self._end_block()
        while len(self.stack) > 1:
            self._pop()
        root, *elements = self.outline.elements
        root.stop = len(self.outline.blocks)
        wrapper_threshold = max(
            (root.n_chars - root.n_link_chars) / 2, _MIN_ARTICLE_LENGTH
        )
        for element in elements:
            parent, features = element.parent, element.traits
            is_menu = element.is_link_list and not parent.in_article
            # Keep the article's wrapper even if it looks like boilerplate, e.g. it is a form or has a sidebar class.
            is_wrapper = element.holds_article or (
                element.is_container
                and element.holds_title
                and element.n_chars - element.n_link_chars > wrapper_threshold
            )
            element.hidden = (
                parent.hidden or (features.furniture or is_menu) and not is_wrapper
            )
            element.in_header = parent.in_header or features.header and not is_wrapper
            element.in_article = (
                parent.in_article or features.article and not element.in_header
            )
        return self.outline

    def _pop(self) -> None:
        if self.stack[-1][0] in _BLOCK_TAGS:
            self._end_block()
        tag, element, _, _ = self.stack.pop()
        self.n_open[tag] -= 1
        if tag in _BLOCK_TAGS:
            element.stop = len(self.outline.blocks)
            element.holds_article |= (
                tag == "main" or tag == "article" and element.holds_title
            )
            parent = element.parent
            parent.n_chars += element.n_chars
            parent.n_link_chars += element.n_link_chars
            parent.n_links += element.n_links
            parent.holds_title |= element.holds_title
            parent.holds_article |= element.holds_article

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            element = self.stack[-1][1]
            n_link_chars = min(self.n_link_chars, len(text))
            self.outline.blocks.append(Block(text, n_link_chars, element))
            element.n_chars += len(text)
            element.n_link_chars += n_link_chars
        self.pieces, self.n_link_chars = [], 0


def _get_tag_features(tag: str, attributes: str) -> TagFeatures:
    return (_cached_tag_features if len(attributes) < 200 else _parse_tag_features)(
        tag, attributes
    )


def _parse_tag_features(tag: str, attributes: str) -> TagFeatures:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name for name in values.get("class", "").split() if not _STATE_CLASS.match(name)
    ]
    # Heading and section ids are usually generated from their titles, so they do not indicate the element's role.
    ids = (
        []
        if tag in _HEADING_TAGS or tag not in _BLOCK_TAGS
        else values.get("id", "").split()
    )
    words = set(
        map(
            str.lower, _WORD.findall(" ".join([*classes, *ids, values.get("role", "")]))
        )
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    names = {
        name if name.startswith(_GRID_CLASSES) else _NUMERIC_ID.sub("#", name)
        for name in classes or ids
    }
    return TagFeatures(
        step=".".join([tag, *sorted(names)]),
        furniture=bool(
            tag in _BOILERPLATE_TAGS or is_hidden or words & _BOILERPLATE_WORDS
        ),
        header=_HEADER_WORD == tag or _HEADER_WORD in words,
        article=tag in _ARTICLE_WORDS or bool(words & _ARTICLE_WORDS),
    )


_cached_tag_features = lru_cache(maxsize=1 << 14)(_parse_tag_features)
