"""Parse a web page into text blocks and hashes of the DOM subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_digest

OUTLINE_SCHEMA = (
    "struct<blocks: array<string>, aside: array<boolean>, "
    "subtrees: array<struct<hash: long, first: int, end: int, prose: boolean>>>"
)

# Prose elements, other block-level elements, and void elements (which have no end tag).
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption "
    "table caption thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body br center details dialog div fieldset footer form header hgroup hr html legend main "
    "menu nav section summary".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements whose content is not rendered as page text.
_IGNORED_TAGS = set(
    "script style title template noscript iframe object svg canvas audio video button select textarea".split()
)
# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_BOILERPLATE_ROLES = set(
    "navigation menu menubar banner contentinfo complementary search form dialog alert".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner nav navbar navigation "
    "menu breadcrumb breadcrumbs pagination header masthead footer sidebar widget related share social newsletter "
    "subscribe cookie cookies consent notice popup modal comment comments replies".split()
)
# A name such as has-sidebar or tag-menu describes the page, not the element.
_PAGE_MODIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

_PAGE, _MAIN, _ARTICLE = range(3)


def outline(html: str) -> dict[str, list]:
    """Parse a page into visible text `blocks`, an `aside` flag per block, and `subtrees` with their block ranges.

    `aside` flags boilerplate identified by markup (such as ads and comments), link lists, and anything outside
    the article. A subtree is flagged as `prose` if it is a prose element, is inside an `<article>`, or contains
    a title or most of the page's text.
    """
    parser = _Reader()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_all()

    offsets = [0, *accumulate(len(text) for text, _ in parser.blocks)]

    def contains_most_text(start: int, end: int) -> bool:
        return 2 * (offsets[end] - offsets[start]) > offsets[-1]

    boilerplate_mask = [False] * len(parser.blocks)
    for start, end, has_title in parser.furniture:
        if not (has_title and contains_most_text(start, end)):
            boilerplate_mask[start:end] = [True] * (end - start)
    regions = _classify_block_regions(parser, boilerplate_mask)
    content_region = max(
        (
            region
            for region, is_boilerplate in zip(regions, boilerplate_mask)
            if not is_boilerplate
        ),
        default=_PAGE,
    )
    return {
        "blocks": [text for text, _ in parser.blocks],
        "aside": [
            is_boilerplate or region != content_region
            for region, is_boilerplate in zip(regions, boilerplate_mask)
        ],
        "subtrees": [
            (subtree_hash, *span, is_prose or contains_most_text(*span))
            for subtree_hash, *span, is_prose in parser.subtrees
        ],
    }


def _classify_block_regions(
    parser: "_Reader", boilerplate_mask: list[bool]
) -> list[int]:
    """Return the region of each block.

    If the markup identifies no article, the container with the most direct text is treated as one, provided it also
    contains the title. So are containers with the same tag, class and region, since an article may span several.
    """
    regions = [region for _, region in parser.blocks]
    largest = max(
        (
            container
            for container in parser.boxes
            if not boilerplate_mask[container.end - 1]
        ),
        default=None,
    )
    if (
        largest
        and largest.holds_title
        and (_ARTICLE, False) not in zip(regions, boilerplate_mask)
    ):
        for container in parser.boxes:
            if container.kind == largest.kind:
                regions[container.first : container.end] = [_ARTICLE] * (
                    container.end - container.first
                )
    return regions


class _TextContainer(NamedTuple):
    """An element that contains prose. `own_text` is its text length, excluding nested containers."""

    own_text: int
    first: int
    end: int
    holds_title: bool
    kind: tuple[str, str, int]


@dataclass(slots=True)
class _Element:
    """An open element. `first`, `letters`, `linked` and `titles` snapshot the parser's counters at its start tag."""

    tag: str
    region: int = _PAGE
    unseen: bool = False
    furniture: bool = False
    first: int = 0
    letters: int = 0
    linked: int = 0
    titles: int = 0
    attributes: dict[str, str] = field(default_factory=dict)
    own_text: int = 0
    content: list[bytes] = field(default_factory=list)


def _is_boilerplate(tag: str, attributes: dict[str, str], region: int) -> bool:
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body", "main"):
        markers |= {attributes.get("role")} & _BOILERPLATE_ROLES
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            if not _PAGE_MODIFIER_PATTERN.search(name):
                markers |= _BOILERPLATE_WORDS.intersection(
                    map(str.lower, _NAME_WORD.findall(name))
                )
    # A header inside an article contains its title, so it is not boilerplate.
    return bool(markers - {"header"} if region == _ARTICLE else markers)


class _Reader(HTMLParser):
    """HTML parser that tracks the stack of open elements and tolerates missing or unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, int]] = []
        self.subtrees: list[tuple[int, int, int, bool]] = []
        self.furniture: list[tuple[int, int, bool]] = []
        self.boxes: list[_TextContainer] = []
        self._open = [_Element("")]
        self._open_blocks = self._open.copy()
        self._open_tags = Counter()
        self._text: list[str] = []
        self._letters = self._linked = self._titles = 0

    def handle_starttag(self, tag, attrs):
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while tag != "br" and self._open_blocks[-1].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end_element()
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        # Treat a nested article as a comment on the outer one.
        is_boilerplate = (
            _is_boilerplate(tag, attributes, parent.region)
            or tag == "article"
            and self._open_tags[tag] > 0
        )
        is_hidden = attributes and (
            "hidden" in attributes
            or _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        is_ignored = bool(
            parent.unseen
            or tag in _IGNORED_TAGS
            or is_hidden
            or is_boilerplate
            and not is_block
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        region = (
            _ARTICLE
            if tag == "article"
            else max(parent.region, _MAIN if is_main else _PAGE)
        )

        counts = (len(self.blocks), self._letters, self._linked, self._titles)
        self._open.append(
            _Element(tag, region, is_ignored, is_boilerplate, *counts, attributes)
        )
        if is_block:
            self._open_blocks.append(self._open[-1])
        self._open_tags[tag] += 1
        self._titles += is_main or tag == "h1"

    def handle_endtag(self, tag):
        if self._open_tags[tag] and tag not in ("body", "html"):
            while self._end_element() != tag:
                continue
        elif tag == "p":
            self._end_block()

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._text.append(data)
            num_chars = len(data.strip())
            self._letters += num_chars
            self._linked += num_chars if self._open_tags["a"] else 0

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do. The standard library raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_all(self) -> None:
        while len(self._open) > 1:
            self._end_element()
        self._end_block()

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append((text, self._open[-1].region))
                self._open_blocks[-1].content.append(xxh3_64_digest(text.encode()))
                self._open_blocks[-1].own_text += len(text)
            self._text.clear()

    def _end_element(self) -> str:
        element = self._open[-1]
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
            if element.content:
                self._record(element)
        self._open.pop()
        self._open_tags[element.tag] -= 1
        return element.tag

    def _record(self, element: _Element) -> None:
        """Hash a subtree from its tag, text and child hashes. Attributes are excluded as they often vary by page."""
        digest = xxh3_64_digest(b"".join([element.tag.encode(), *element.content]))
        self._open_blocks[-1].content.append(digest)
        span = (element.first, len(self.blocks))
        has_title = self._titles > element.titles
        is_prose = element.tag in _PROSE_TAGS or element.region == _ARTICLE or has_title
        self.subtrees.append((int.from_bytes(digest, signed=True), *span, is_prose))
        if element.tag in _PROSE_TAGS and element.tag != "td":
            self._open_blocks[-1].own_text += element.own_text
        else:
            signature = (
                element.tag,
                element.attributes.get("class", ""),
                element.region,
            )
            self.boxes.append(
                _TextContainer(element.own_text, *span, has_title, signature)
            )

        has_high_link_density = 4 * (self._linked - element.linked) > 3 * (
            self._letters - element.letters
        )
        is_link_list = (
            has_high_link_density
            and element.region != _ARTICLE
            and element.tag in ("div", "ul", "ol", "table")
        )
        if element.furniture or is_link_list:
            may_wrap_article = (
                element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
            )
            self.furniture.append((*span, may_wrap_article and has_title))
