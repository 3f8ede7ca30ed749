"""Split an HTML page into text blocks, each with its path in the page's element tree.

The parser tolerates the same malformed markup as browsers, such as missing end tags, and runs in linear time.
"""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Block zones inferred from the markup alone: boilerplate, unclassified, or main-content prose.
FURNITURE = "furniture"
UNDECLARED = "undeclared"
PROSE = "prose"

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*+(?<=/)>|.*?(?:</\1[^>]*+>|\Z))
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Tags grouped by layout role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "main article section div center details summary hgroup header footer nav aside menu form fieldset dialog".split()
)
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu form dialog button select template svg object video audio".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
_HEADER_KEYWORDS = frozenset({"header", "masthead"})
# Elements nested deeper than this reuse their ancestor's path. Their text is still extracted.
_MAX_PATH_DEPTH = 32


class Block(NamedTuple):
    """A text block. ``path`` identifies its node in the site style tree; ``style`` hashes its layout on this page."""

    path: str
    zone: str
    style: int
    text: str
    link_share: float


class _Element:
    """A block-level element. ``label`` combines its tag, class and id, with digits stripped from the class and id."""

    __slots__ = "parent tag label words path depth layout seen size has_title has_main zone in_article".split()

    def __init__(
        self, parent: "_Element | None", tag: str, label: str, keywords: frozenset[str]
    ):
        self.parent = parent
        self.tag = tag
        self.label = label
        self.words = keywords
        self.layout = zlib.crc32(label.encode())
        self.seen = {}
        self.size = 0
        self.has_title = tag == "h1"
        self.has_main = tag == "main" or "[main]" in keywords
        self.zone = UNDECLARED
        self.in_article = False
        self.depth = 0
        self.path = ""
        if parent:
            parent.layout = zlib.crc32(label.encode(), parent.layout)
            self.depth = parent.depth + 1
            self.path = parent.path
            self.in_article = parent.in_article or parent.tag == "article"
            if self.depth <= _MAX_PATH_DEPTH:
                # Index same-label sibling containers, since their roles differ. Sibling paragraphs share one path.
                parent.seen[label] = index = parent.seen.get(label, 0) + (
                    tag not in _PROSE_TAGS or tag == "td"
                )
                self.path += f"/{label}[{index}]" if index > 1 else f"/{label}"

    @property
    def is_plain_prose(self) -> bool:
        return self.label in _PROSE_TAGS


class _PageParser:
    """Parse a page in document order into ``elements`` and ``blocks``, a list of (element, text, link density)."""

    def __init__(self, source: str):
        self.elements = [_Element(None, "body", "body", frozenset())]
        self.blocks = []
        self._open: list[tuple[str, _Element, bool, bool]] = [
            ("body", self.elements[0], False, False)
        ]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        tokens = _MARKUP_PATTERN.split(source)
        self._add_text(tokens[0])
        for closing, tag, attributes, text in zip(
            *(tokens[offset::5] for offset in range(2, 6)), strict=True
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._finish_block()

    def _add_text(self, text: str) -> None:
        _, _, is_link, is_hidden = self._open[-1]
        if not is_hidden:
            self._parts.append(text := html.unescape(text))
            self._linked += is_link * len(text.strip())

    def _finish_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    (self._open[-1][1], text, min(self._linked / len(text), 1.0))
                )
            self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self._finish_block()
        elif tag in _BLOCK_TAGS:
            self._finish_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._end(open_tag)
            _, parent, is_link, is_hidden = self._open[-1]
            self.elements.append(
                _Element(parent, tag, *_parse_label_and_keywords(tag, attributes))
            )
            self._push(tag, self.elements[-1], is_link, is_hidden)
        elif (
            tag not in _IGNORED_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            _, parent, is_link, is_hidden = self._open[-1]
            is_hidden = is_hidden or _is_boilerplate(
                tag, _parse_label_and_keywords(tag, attributes)[1]
            )
            self._push(tag, parent, is_link or tag == "a", is_hidden)

    def _push(
        self, tag: str, element: _Element, is_link: bool, is_hidden: bool
    ) -> None:
        self._open.append((tag, element, is_link, is_hidden))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
        # An inline end tag never closes a block-level element.
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break


def extract_blocks(source: str) -> list[Block]:
    """Return the visible text blocks in document order.

    HTML entities are decoded, and each run of whitespace, including line breaks, is collapsed to a single space.
    """
    page = _PageParser(source)
    for element, text, _ in page.blocks:
        element.size += len(text)
    _mark_boilerplate(page.elements)
    _mark_main_content(page)
    # Plain prose elements have no meaningful layout of their own, so use the parent's.
    return [
        Block(
            element.path,
            element.zone,
            (element.parent if element.is_plain_prose else element).layout,
            text,
            density,
        )
        for element, text, density in page.blocks
    ]


def _parse_label_and_keywords(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's label and the keywords from its class, id and role attributes."""
    if not attributes or (
        tag == "a" and attributes.count("=") == 1 and "href" in attributes
    ):
        return tag, frozenset()
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        part.lower()
        for part in _NAME_PART_PATTERN.findall(
            f"{attrs.get('class', '')} {attrs.get('id', '')}"
        )
    ]
    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    return ".".join([tag, *names])[:64], frozenset(
        [*names, role, f"[{role}]", "[hidden]" if is_hidden else ""]
    )


def _is_boilerplate(tag: str, keywords: frozenset[str]) -> bool:
    return (
        tag in _BOILERPLATE_TAGS
        or "[hidden]" in keywords
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    )


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark elements as boilerplate by tag or keyword, unless they wrap the main content.

    Nested articles are treated as user comments, and therefore as boilerplate.
    """
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.size += element.size
        parent.has_title |= element.has_title
        parent.has_main |= element.has_main or (
            element.tag == "article" and element.has_title
        )
    for element in elements[1:]:
        parent = element.parent
        is_article = element.tag == "article"
        is_header = element.tag == "header" or not element.words.isdisjoint(
            _HEADER_KEYWORDS
        )
        is_content_header = element.in_article or (
            element.has_title and parent.tag == "main"
        )
        is_flagged = _is_boilerplate(element.tag, element.words) or (
            is_header and not is_content_header
        )
        wraps_main = element.has_main or (
            element.has_title and (is_article or 2 * element.size > elements[0].size)
        )
        if parent.zone == FURNITURE or (
            (is_flagged or (is_article and element.in_article)) and not wraps_main
        ):
            element.zone = FURNITURE


def _mark_main_content(page: _PageParser) -> None:
    """If the main content can be located, mark the plain prose inside it, and everything outside as boilerplate."""
    main_elements = _find_main_elements(page)
    if not main_elements:
        return
    content_elements = set(main_elements)
    for element in page.elements:
        if element in main_elements:
            element.zone = PROSE
        elif element.parent not in content_elements:
            element.zone = FURNITURE
        else:
            content_elements.add(element)
            is_prose = element.tag == "h1" or (
                element.is_plain_prose and element.parent.zone == PROSE
            )
            if is_prose and element.zone != FURNITURE:
                element.zone = PROSE


def _find_main_elements(page: _PageParser) -> set[_Element]:
    """Return the article or main elements, falling back to the subtree with the title and the most paragraph text."""
    candidates = [
        element
        for element in page.elements
        if element.zone != FURNITURE and element.size
    ]
    total_chars = sum(
        len(text) for element, text, _ in page.blocks if element.zone != FURNITURE
    )
    articles = [element for element in candidates if element.tag == "article"]
    if titled_articles := {article for article in articles if article.has_title}:
        return titled_articles
    if main_elements := {
        element
        for element in candidates
        if element.tag == "main" or "[main]" in element.words
    }:
        return main_elements
    titles = [element for element in candidates if element.tag == "h1"]
    if articles and 3 * sum(article.size for article in articles) >= total_chars:
        return {*articles, *titles[-1:]}

    container_sizes = Counter()
    for element, text, _ in page.blocks:
        if element.tag == "p" and element.zone != FURNITURE:
            container_sizes[element.parent] += len(text)
    if not titles or not container_sizes:
        return set()
    subtree = max(
        (
            _find_common_ancestor(title, container_sizes.most_common(1)[0][0])
            for title in titles[:2]
        ),
        key=_get_depth,
    )
    has_same_label_siblings = (
        subtree.parent
        and subtree.label != "div"
        and subtree.parent.seen.get(subtree.label, 0) > 1
    )
    subtree = (
        subtree.parent if has_same_label_siblings and subtree.tag != "td" else subtree
    )
    return {subtree} if subtree.parent and 3 * subtree.size >= total_chars else set()


def _get_depth(element: _Element) -> int:
    return element.depth


def _find_common_ancestor(left: _Element, right: _Element) -> _Element:
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
    return left
