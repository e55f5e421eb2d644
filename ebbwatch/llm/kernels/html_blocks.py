"""Split an HTML page into text blocks annotated with layout hints from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Self

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Categories of HTML tags and ARIA roles, and class and id keywords that indicate boilerplate.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_PAGE_TAGS = frozenset("body head html".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment
    comments consent cookie cookies copyright disclaimer disqus foot footer gdpr masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_ARTICLE_NAME = re.compile(
    r"(article|entry|main|post|story)[-_]*(body|content|text)$|article$"
)
# Modifier classes describe an element's state or topic rather than its purpose.
_MODIFIER_NAME = re.compile(r"(category|has|is|no|tag|with)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FURNITURE = "furniture"
NAMED_FURNITURE = "named furniture"
HEADER = "header"
ARTICLE = "article"


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its layout hint and total text length, including descendants.

    It contains the page's blocks in the half-open range ``[first_block, end_block)``.
    """

    tag: str
    hint: str | None
    parent: Self | None
    depth: int = 0
    classes: str = ""
    first_block: int = 0
    end_block: int = 0
    length: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags.

    ``joint_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_length: int
    element: Element
    joint_depth: int


def split_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's blocks and elements in document order, tolerating unbalanced tags."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    for element in reversed(parser.elements[1:]):
        element.parent.length += element.length
        element.parent.end_block = max(element.parent.end_block, element.end_block)
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None, None)]
        self._open = self.elements[:]
        self._holders = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._unseen_from: int | None = None
        self._parts: list[str] = []
        self._link_length = self._joint_depth = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _PAGE_TAGS:
            return
        is_block = tag in _BLOCK_TAGS
        if is_block and self._holders[-1].tag == "p":
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and (
            tag == "a" or self._holders[-1].tag == tag
        ):
            self.handle_endtag(tag)
        if is_block or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br" and self._unseen_from is None:
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        hint = _infer_hint(tag, attributes)
        is_inline_boilerplate = not is_block and hint in (FURNITURE, NAMED_FURNITURE)
        if self._unseen_from is None and (
            is_inline_boilerplate or _is_invisible(tag, attributes)
        ):
            self._unseen_from = len(self._open)
        classes = attributes.get("class", "")
        start = len(self.blocks)
        element = Element(
            tag, hint, self._holders[-1], len(self._holders), classes, start, start
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self.elements.append(element)
            self._holders.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1] is self._holders[-1]:
                self._end_block()
                self._holders.pop()
                self._joint_depth = min(self._joint_depth, self._holders[-1].depth)
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if self._unseen_from == len(self._open):
                self._unseen_from = None
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._unseen_from is None:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"]:
                self._link_length += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat "<![" as a comment, as browsers do; the standard parser may raise an error on it.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, don't emit the partial markup as text.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            container = self._holders[-1]
            container.length += len(text)
            self.blocks.append(
                Block(text, self._link_length, container, self._joint_depth)
            )
            self._joint_depth, container.end_block = container.depth, len(self.blocks)
        self._parts.clear()
        self._link_length, self._after_break = 0, False


def _is_invisible(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _INVISIBLE_TAGS:
        return True
    if not attributes:
        return False
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return is_hidden or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))


def _infer_hint(tag: str, attributes: dict[str, str]) -> str | None:
    role = attributes.get("role", "").lower()
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return FURNITURE
    if "main" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    # Ignore heading ids, which are usually link anchors generated from the heading text.
    element_id = "" if tag in HEADINGS else attributes.get("id", "")
    names = f"{attributes.get('class', '')} {element_id}".split()
    names = [name for name in names if not _MODIFIER_NAME.match(name)]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    if tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS):
        return NAMED_FURNITURE
    if tag == "header" or "header" in words:
        return HEADER
    if "article" in (tag, role) or any(
        _ARTICLE_NAME.match(name.lower()) for name in names
    ):
        return ARTICLE
    return None
