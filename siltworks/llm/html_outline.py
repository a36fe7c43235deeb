"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard, and WAI-ARIA landmark roles.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul"
)
_NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}
# Words commonly used in the class names and IDs of boilerplate elements.
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe"
)
# Classes such as "has-sidebar" or "tag-cookies" describe the content and do not mark boilerplate.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:has|with|without|no|tag|category)[-_]\S+"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits, so truncate character references.
# Eight digits already exceed the Unicode range.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """Markup-based classification of a page region, ordered from hidden to article content."""

    HIDDEN = 0
    FURNITURE = 1
    FORM = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


class Subtree(NamedTuple):
    """An element spanning the text blocks in the range ``[first, end)``.

    ``slot`` hashes the tags and classes on its DOM path. ``digest`` hashes both path and contents.
    """

    digest: int
    slot: int
    in_content: bool
    first: int
    end: int


class Outline(NamedTuple):
    """A page's ordered text blocks and its subtrees. Blocks excluded by markup are ``None``."""

    blocks: list[str | None]
    subtrees: list[Subtree]


def parse_outline(html: str, use_markup: bool = True) -> Outline:
    """Parse possibly malformed ``html``. If ``use_markup`` is false, keep all visible blocks."""
    parser = _OutlineParser(use_markup)
    parser.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html))
    parser.close()
    best_zone = max([Zone.UNMARKED, *(zone for _, zone in parser.blocks)])
    blocks = [text if zone == best_zone else None for text, zone in parser.blocks]
    return Outline(blocks, parser.subtrees)


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone, check_names: bool
) -> Zone:
    """Return the zone of a visible element, given its parent's zone."""
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return max(parent_zone, Zone.MAIN)
    if (
        parent_zone == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
    ):
        return Zone.FURNITURE
    words = (
        _class_and_id_words(attributes, parent_zone)
        if attributes and check_names
        else frozenset()
    )
    if words & _BOILERPLATE_WORDS:
        return Zone.FURNITURE
    # Keep headers inside the main content because they contain its title.
    if parent_zone < Zone.MAIN and (tag == "header" or "header" in words):
        return Zone.FURNITURE
    if tag == "article" or role == "article":
        # Per the HTML standard, a nested article is related content such as a comment.
        return Zone.FURNITURE if parent_zone == Zone.ARTICLE else Zone.ARTICLE
    return Zone.FORM if tag == "form" else parent_zone


def _class_and_id_words(
    attributes: dict[str, str | None], parent_zone: Zone
) -> frozenset[str]:
    classes = _DESCRIPTIVE_CLASS.sub("", attributes.get("class") or "")
    element_id = attributes.get("id") or ""
    # IDs inside an article are usually heading slugs such as "social-history", so don't split them.
    id_words = (
        [element_id] if parent_zone == Zone.ARTICLE else _NAME_WORD.findall(element_id)
    )
    return frozenset(word.lower() for word in [*_NAME_WORD.findall(classes), *id_words])


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


@dataclass(slots=True)
class _Element:
    tag: str
    zone: Zone
    # The depth of the innermost block element, which may be this one.
    block_depth: int
    slot: int = 0
    first_block: int = 0
    children: list[int] = field(default_factory=list)


class _OutlineParser(HTMLParser):
    """HTML parser that uses a stack of open elements to handle deep nesting without recursion."""

    def __init__(self, use_markup: bool):
        super().__init__()
        self.blocks: list[tuple[str, Zone]] = []
        self.subtrees: list[Subtree] = []
        self._use_markup = use_markup
        self._open = [_Element("", Zone.UNMARKED, 0)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._runs: list[str] = []
        self._has_link = self._has_prose = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and self._open[-1].zone != Zone.HIDDEN:
                self._end_text()
            return
        if tag in _BLOCK_TAGS and self._open[-1].zone == self._block().zone:
            while (
                self._block().tag == "p"
                or self._block().tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_from(self._open[-1].block_depth)
        attributes, parent = dict(attrs), self._open[-1]
        element = _Element(tag, self._zone_of(tag, attributes), parent.block_depth)
        if tag in _BLOCK_TAGS and parent.zone != Zone.HIDDEN:
            self._end_text()
            classes = " ".join(_NAME_WORD.findall(attributes.get("class") or ""))
            element.slot = _hash(f"{tag} {classes}", self._block().slot)
            element.block_depth, element.first_block = len(self._open), len(self.blocks)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        # As in browsers, an inline end tag does not close a block nested inside it.
        if depths and (tag in _BLOCK_TAGS or depths[-1] > self._open[-1].block_depth):
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        zone = self._open[-1].zone
        if zone != Zone.HIDDEN and zone >= self._block().zone:
            self._runs.append(data)
            if self._depths["a"]:
                self._has_link = True
            elif not self._has_prose:
                self._has_prose = any(map(str.isalnum, data))

    def close(self) -> None:
        super().close()
        self._close_from(1)
        self._end_text()

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _zone_of(self, tag: str, attributes: dict[str, str | None]) -> Zone:
        parent_zone = self._open[-1].zone
        if (
            parent_zone == Zone.HIDDEN
            or tag in _NON_TEXT_TAGS
            or (attributes and _is_hidden(attributes))
        ):
            return Zone.HIDDEN
        if not self._use_markup:
            return parent_zone
        # In code blocks, "comment" is a syntax highlighting class rather than boilerplate.
        in_code = self._depths["pre"] or self._depths["code"]
        check_names = (
            not in_code and tag not in _HEADING_TAGS and tag not in ("html", "body")
        )
        return _classify_zone(tag, attributes, parent_zone, check_names)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            is_block = element is self._block()
            if is_block:
                self._end_text(is_loose=bool(element.children))
            self._depths[self._open.pop().tag].pop()
            if is_block and element.children:
                digest = _hash(repr(element.children), element.slot)
                self._add_subtree(
                    digest, element.slot, element.zone, element.first_block
                )
                self._block().children.append(digest)

    def _end_text(self, is_loose: bool = True) -> None:
        """Flush the current text block. Text with siblings (``is_loose``) gets its own subtree."""
        if not self._runs:
            return
        text = " ".join("".join(self._runs).split())
        element = self._block()
        only_links = (
            self._has_link and not self._has_prose and element.tag not in _HEADING_TAGS
        )
        self._runs.clear()
        self._has_link = self._has_prose = False
        if text:
            is_menu = self._use_markup and only_links and element.zone == Zone.UNMARKED
            self.blocks.append((text, Zone.FURNITURE if is_menu else element.zone))
            digest = _hash(text, element.slot)
            element.children.append(digest)
            if is_loose:
                path_hash = _hash("", element.slot)
                self._add_subtree(digest, path_hash, element.zone, len(self.blocks) - 1)

    def _add_subtree(
        self, digest: int, path_hash: int, zone: Zone, first_block: int
    ) -> None:
        self.subtrees.append(
            Subtree(digest, path_hash, zone >= Zone.MAIN, first_block, len(self.blocks))
        )
