"""Parse possibly malformed HTML into a tree of block elements with visible text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"

# Block tags break the text flow, void tags have no content, and non-rendered tags have no visible text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr "
    "ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "p": _HEADINGS,
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element or text node. ``names`` holds its class, id and role; ``parent`` is -1 for the root."""

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    link_chars: int = 0


class Page(NamedTuple):
    """A parsed page: its nodes in document order (parents before children) and its title."""

    nodes: list[Node]
    title: str


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references, collapsing whitespace and splitting text nodes at line breaks."""
    parser = _PageParser()
    # HTMLParser fails on unknown marked sections (comments to a browser) and on overlong character references.
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub(
            "\ufffd", html.removeprefix("\ufeff").replace("<![", "<! [")
        )
    )
    parser.close()
    parser.end_run()
    return Page(parser.nodes, " ".join(parser.title.split()))


class _OpenElement(NamedTuple):
    tag: str
    block: int
    is_unshown: bool
    is_link: bool
    inline_names: str


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1)]
        self.title = ""
        self._stack = [_OpenElement("", 0, False, False, "")]
        self._open_counts = Counter()
        self._run: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._stack[-1].is_unshown:
            self.end_run()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        names, is_hidden = "", tag in NON_RENDERED_TAGS
        if attrs:
            attr_values = dict(attrs)
            names = " ".join(filter(None, map(attr_values.get, _NAMING_ATTRIBUTES)))
            is_hidden |= "hidden" in attr_values or bool(
                _HIDING_STYLE.search(attr_values.get("style") or "")
            )
        if tag in BLOCK_TAGS and not self._stack[-1].is_unshown:
            while (
                parent_tag := self.nodes[self._stack[-1].block].tag
            ) == "p" or parent_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(parent_tag)
            self.end_run()
        elif tag == self._stack[-1].tag and tag in ("a", "p", "li"):
            self.handle_endtag(tag)

        parent = self._stack[-1]
        block_index = parent.block
        is_hidden = is_hidden or parent.is_unshown
        if tag in BLOCK_TAGS and not is_hidden:
            self.nodes.append(
                Node(tag, block_index, f"{parent.inline_names} {names}".strip())
            )
            block_index, names = len(self.nodes) - 1, ""
        else:
            names = parent.inline_names or names
        self._stack.append(
            _OpenElement(
                tag, block_index, is_hidden, parent.is_link or tag == "a", names
            )
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            block_index = self._stack[-1].block
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._stack.pop().tag
                self._open_counts[closed_tag] -= 1
            if self._stack[-1].block != block_index:
                self.end_run()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_unshown:
            self._run.append((data, element))
        elif element.tag == "title":
            self.title = self.title or data

    def end_run(self) -> None:
        """Flush buffered text to a text node, which inherits the names of an inline element wrapping all of it."""
        chunks, self._run = self._run, []
        if text := " ".join("".join([data for data, _ in chunks]).split()):
            names = {
                element.inline_names for data, element in chunks if not data.isspace()
            }
            link_chars = min(
                len(text),
                sum(len(data.strip()) for data, element in chunks if element.is_link),
            )
            self.nodes.append(
                Node(
                    TEXT,
                    chunks[0][1].block,
                    names.pop() if len(names) == 1 else "",
                    text,
                    link_chars,
                )
            )
