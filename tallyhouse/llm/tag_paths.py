"""Parse an HTML page into text blocks and collect statistics for each root-to-leaf tag path."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements for page layout and for prose structure. Both kinds end a text block.
LAYOUT_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
PROSE_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li "
    "ol p pre summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = LAYOUT_TAGS | PROSE_TAGS
# Void elements and elements with optional tags, followed by elements that render no body text.
_UNNESTED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's state (`has-sidebar`) or a post's topic (`tag-social`).
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_]\S*|(?<!\S)\S*-(?:open|closed)(?!\S)"
)
_SUBJECT_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects thousands of digits. Truncating to eight is safe: the reference stays invalid.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_PUNCTUATION = ".,;:!?。、，！？"


@dataclass(eq=False)
class TagPath:
    """Elements that share a path of tags and names, with statistics on their direct text.

    The id of a section or heading usually describes its topic, so it is stored in `subject`
    rather than `names`.
    """

    tag: str
    names: frozenset[str]
    parent: TagPath | None = field(repr=False)
    is_seen: bool = True
    subject: frozenset[str] = frozenset()
    n_elements: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_punctuation: int = 0


class TextBlock(NamedTuple):
    path: TagPath
    text: str


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    in_link: bool


def parse_page(
    html: str, hidden_names: frozenset[str]
) -> tuple[list[TagPath], list[TextBlock]]:
    """Return the tag paths (parents first) and the text blocks in document order.

    Malformed markup is tolerated. Inline elements don't extend a path, and those matching
    `hidden_names` are skipped. An unnamed `div` or `td` is ambiguous, so each gets its own path.
    """
    parser = _PageParser(hidden_names)
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return list(parser.paths.values()), parser.blocks


def _extract_element_names(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the lowercased words in class, id and role, excluding state and topic classes."""
    attr_text = _STATE_CLASS_PATTERN.sub(
        "", " ".join([attributes.get(key, "") for key in ("class", "id", "role")])
    )
    if tag == "article" or "post" in attr_text.split():
        attr_text = _SUBJECT_CLASS_PATTERN.sub("", attr_text)
    return frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(attr_text)))


class _PageParser(HTMLParser):
    def __init__(self, hidden_names: frozenset[str]):
        super().__init__()
        root = TagPath("body", frozenset(), None)
        self.paths: dict[tuple, TagPath] = {(): root}
        self.blocks: list[TextBlock] = []
        self._unseen_names = hidden_names
        self._open = [_OpenElement("body", root, 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and self._open[-1].path is self._block().path
        if is_block:
            self.end_block()
            while (
                self._block().tag == "p"
                or self._block().tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._close_from(self._open[-1].block_depth)
        if tag == "br":
            self.handle_data(" ")
        if tag in _UNNESTED_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        parent = self._open[-1]
        has_subject = "id" in attributes and (tag == "section" or tag in HEADING_TAGS)
        subject = (
            _extract_element_names(tag, {"id": attributes.pop("id")})
            if has_subject
            else frozenset()
        )
        names = _extract_element_names(tag, attributes) if attributes else frozenset()
        is_visible = not (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            or (not is_block and names & self._unseen_names)
        )
        path = parent.path
        if is_block or not is_visible:
            key = (tag, names, path, is_visible and path.is_seen, subject)
            position = len(self.paths) if tag in ("div", "td") and not names else 0
            path = self.paths.setdefault((*key, position), TagPath(*key))
            path.n_elements += 1
        depth = len(self._open)
        in_link = "href" in attributes if tag == "a" else parent.in_link
        self._depths[tag].append(depth)
        self._open.append(
            _OpenElement(tag, path, depth if is_block else parent.block_depth, in_link)
        )

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element. An inline end tag doesn't close blocks opened inside it."""
        depth = self._depths[tag][-1] if self._depths[tag] else None
        if tag == "br":
            self.handle_data(" ")
        elif depth is not None and depth > self._open[-1].block_depth:
            self._close_from(depth)
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if depth is not None:
                self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if self._open[-1].path.is_seen:
            self._parts.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        """Finish parsing, discarding any truncated markup at the end of the page."""
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            path = self._block().path
            path.n_blocks += 1
            path.n_chars += len(text)
            path.n_link_chars += self._link_chars
            path.n_punctuation += sum(map(text.count, _PUNCTUATION))
            self.blocks.append(TextBlock(path, text))
        self._parts, self._link_chars = [], 0

    def _block(self) -> _OpenElement:
        return self._open[self._open[-1].block_depth]

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def sum_over_ancestors(
    paths: list[TagPath], value_fn: Callable[[TagPath], int]
) -> dict[TagPath, int]:
    """Sum `value_fn` over each path and its ancestors."""
    sums: dict[TagPath, int] = {}
    for path in paths:
        sums[path] = sums.get(path.parent, 0) + value_fn(path)
    return sums


def sum_over_descendants(
    paths: list[TagPath], value_fn: Callable[[TagPath], int]
) -> Counter[TagPath]:
    """Sum `value_fn` over each path and its descendants."""
    sums: Counter[TagPath] = Counter()
    for path in reversed(paths):
        sums[path] += value_fn(path)
        sums[path.parent] += sums[path]
    return sums
