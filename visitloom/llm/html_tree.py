"""HTML parsing into an element tree, with markup-based boilerplate detection."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

# Container tags can enclose a whole article; block tags start a new block of text.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_ENDED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style
    svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright foot footer gdpr login menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_HEADER_WORDS = frozenset(["header", "masthead", "topbar"])
# Classes such as "category-social" or "has-comments" describe a topic or feature, not a role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|topic|has|with|no)[-_]\S*"
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """An HTML element with its ``content`` (text and child elements) and subtree statistics."""

    chars = own_chars = link_chars = tags = links = 0
    density = density_sum = 0.0
    holds_article = False

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[Element | str] = []
        self.is_link = tag == "a" and "href" in attributes
        self.in_article = tag in ("article", "main") or bool(
            parent and parent.in_article
        )
        self.in_code = bool(
            parent and (parent.in_code or parent.tag in ("code", "pre"))
        )
        self.block: Element = parent.block if parent and tag not in BLOCK_TAGS else self
        self.boilerplate = False

    def children(self) -> list[Element]:
        """Return the direct child elements."""
        return [node for node in self.content if isinstance(node, Element)]

    def path_to_body(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


def parse(html: str) -> list[Element]:
    """Parse a page and return its elements in document order, always starting with the body."""
    builder = _TreeBuilder()
    # A marked section such as <![if IE]> is a comment in HTML, but can make the parser raise.
    builder.feed(html.replace("<![", "<! ["))
    # Avoid flushing a truncated tag or comment at the end of the page as text.
    if not builder.rawdata.startswith("<"):
        builder.close()
    elements = builder.elements
    for element in reversed(elements[1:]):
        is_headline = element.tag == "h1" and not _is_header(element.parent)
        element.holds_article |= element.tag == "main" or is_headline
        element.parent.holds_article |= element.holds_article
    for element in elements[1:]:
        element.boilerplate = element.parent.boilerplate or _is_labelled_boilerplate(
            element
        )
    return elements


def _get_class_and_id_words(element: Element) -> set[str]:
    """Return the lowercased words in an element's class and id that indicate its role."""
    # Skip classes in code blocks (syntax highlighting) and heading ids (which repeat the text).
    if element.in_code:
        return set()
    labels = _MODIFIER_CLASS_PATTERN.sub("", element.attributes.get("class") or "")
    if element.tag not in _HEADING_TAGS:
        labels += f" {element.attributes.get('id') or ''}"
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", labels)}


def _is_header(element: Element) -> bool:
    is_header = element.tag == "header" or not _HEADER_WORDS.isdisjoint(
        _get_class_and_id_words(element)
    )
    return is_header and not element.in_article


def _is_labelled_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS:
        return True
    if not attributes and element.tag not in ("form", "header"):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return True
    if attributes.get("role") in _BOILERPLATE_ROLES or _is_header(element):
        return True
    # A form, or a class such as "sidebar-left", may wrap the whole layout, including the article.
    has_boilerplate_hint = element.tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(
        _get_class_and_id_words(element)
    )
    return has_boilerplate_hint and not element.holds_article


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("body", {}, None)
        self._open: Counter[str] = Counter()
        self.elements = [self._current]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br" and self._current.block.tag == "p":
            self.handle_endtag("p")
        while self._current.block.tag in _ENDED_BY.get(tag, ()):
            self.handle_endtag(self._current.block.tag)
        element = Element(tag, dict(attrs), self._current)
        self._current.content.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        self._current.content.append(data)
