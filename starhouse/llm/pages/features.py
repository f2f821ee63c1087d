"""Extract markup, text and position features from each page node for the content extraction model."""

import re
import zlib
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

from starhouse.llm.pages.blocks import TEXT, Node, Page

FEATURE_SLOTS = 1 << 13

# Common words in class names, ids and roles that indicate boilerplate or main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer form gdpr "
    "legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popular popup promo "
    "rail recommended related replies reply respond responses search share sharing side sidebar signup social "
    "sponsor sponsored subscribe tags toolbar topbar trending widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post prose story".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form menu nav".split()
)

# Phrases typical of notices, ads and comment threads.
_BOILERPLATE_PHRASES = re.compile(
    r"©|\b(?:cookies?|copyright|rights reserved|privacy policy|advertisement|sponsored|subscribe|newsletter"
    r"|sign (?:in|up)|log in|share this|comments?|reply|says:|wrote:)",
    re.IGNORECASE,
)
_PHRASE_CHARS = 300
_CONTAINERS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_KINDS = {
    **dict.fromkeys(("h3", "h4", "h5", "h6", "summary"), "h2"),
    **dict.fromkeys(("ol", "dl"), "ul"),
    **dict.fromkeys(("dd", "dt"), "li"),
    **dict.fromkeys(("pre", "figure", "details"), "blockquote"),
    **dict.fromkeys(("address", "caption", "figcaption"), "p"),
    **dict.fromkeys(("dialog", "fieldset", "legend"), "form"),
    **{"th": "td", "menu": "nav", "center": "div", "hgroup": "div"},
}


class _NodeFeatures(NamedTuple):
    kind: str
    parent_kind: str
    cue: str
    under_clutter_cue: bool
    to_article: str
    to_home: str
    to_densest: str
    in_thread: bool
    is_unlike_siblings: bool
    is_named: bool
    links: int
    length: int
    has_phrase: bool


class Outline:
    """A page's nodes with their subtree statistics and the landmark nodes used for position features.

    ``shown`` lists the indices of nodes that contain text. The landmarks are ``article`` (the article declared
    by the markup), ``home`` (the headline's container) and ``densest`` (the container with the most non-link text).
    """

    def __init__(self, page: Page):
        self.nodes = nodes = page.nodes
        self.chars = [len(node.text) for node in nodes]
        self.link_chars = [node.link_chars for node in nodes]
        self.leaves = [int(node.tag == TEXT) for node in nodes]
        self.has_headline = [node.tag in ("h1", "main") for node in nodes]
        self.has_article = [False] * len(nodes)
        self.ends = list(range(1, len(nodes) + 1))
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            self.chars[parent] += self.chars[index]
            self.link_chars[parent] += self.link_chars[index]
            self.leaves[parent] += self.leaves[index]
            if self.has_headline[index]:
                self.has_headline[parent] = True
                is_article = (
                    _classify_markup(nodes[index].tag, nodes[index].names) == "content"
                )
                self.has_article[parent] |= is_article or self.has_article[index]
            self.ends[parent] = max(self.ends[parent], self.ends[index])
        self.shown = [
            index for index, leaf_count in enumerate(self.leaves) if leaf_count
        ]
        self._find_landmarks(page.title)

    def features(self) -> list[tuple[int, ...]]:
        """Return a fixed-length tuple of hashed feature indices for each visible node."""
        nodes = self.nodes
        sibling_counts = Counter()
        tag_chars = Counter()
        for index in self.shown:
            sibling_counts[_sibling_group_key(nodes[index])] += self.leaves[index] > 1
            tag_chars[nodes[index].parent, nodes[index].tag] += self.chars[index]

        rows, in_thread = [], {-1: False}
        for index in self.shown:
            node, char_count = nodes[index], self.chars[index]
            is_post = (
                node.tag in ("article", "div", "li")
                and self.leaves[index] > 1
                and sibling_counts[_sibling_group_key(node)] > 1
            )
            in_thread[index] = (
                in_thread[node.parent] or is_post
            ) and not self.has_headline[index]
            parent_tag = nodes[node.parent].tag if index else ""
            node_features = _NodeFeatures(
                _KINDS.get(node.tag, node.tag),
                _KINDS.get(parent_tag, parent_tag),
                self.cues[index],
                self.cluttered[index],
                self._relation(index, self.article),
                self._relation(index, self.home),
                self._relation(index, self.densest),
                in_thread[index],
                2 * tag_chars[node.parent, node.tag] < self.chars[node.parent],
                bool(node.names),
                bisect_left((0, 0.4, 0.8), self.link_chars[index] / char_count),
                bisect_left((20, 80, 300, 1500), char_count),
                0 < len(node.text) < _PHRASE_CHARS
                and bool(_BOILERPLATE_PHRASES.search(node.text)),
            )
            rows.append(_hash_features(node_features))
        return rows

    def _find_landmarks(self, title: str) -> None:
        nodes = self.nodes
        container_chars = Counter()
        article_chars = Counter()
        headlines = []
        self.cues, self.cluttered = {}, {-1: False}
        containers, articles = {-1: 0}, {-1: None}
        for index in self.shown:
            node = nodes[index]
            cue = self.cues[index] = self._cue(
                index, in_article=articles[node.parent] is not None
            )
            self.cluttered[index] = self.cluttered[node.parent] or cue == "clutter"
            # Treat a container with a single text node as a paragraph.
            is_container = node.tag in _CONTAINERS and (
                self.leaves[index] > 1 or node.tag == "article"
            )
            containers[index] = index if is_container else containers[node.parent]
            parent_article = articles[node.parent]
            is_article_like = node.tag == "article" or self.has_headline[index]
            is_more_specific = parent_article is None or (
                nodes[parent_article].tag != "article" and is_article_like
            )
            articles[index] = (
                index
                if cue == "content" and is_container and is_more_specific
                else parent_article
            )
            if node.tag == TEXT and not self.cluttered[index]:
                container_chars[containers[index]] += (
                    self.chars[index] - node.link_chars
                )
                article_chars[articles[index]] += self.chars[index] - node.link_chars
                parent_tag = nodes[node.parent].tag
                if (
                    parent_tag == "h1"
                    or parent_tag in ("h2", "h3")
                    and node.text in title
                ):
                    rank = (
                        articles[index] is None,
                        not title.startswith(node.text),
                        node.link_chars > 0,
                    )
                    headlines.append((rank, index))

        article_chars.pop(None, None)
        self.article = max(article_chars, key=article_chars.get, default=None)
        self.densest = max(container_chars, key=container_chars.get, default=None)
        self.home = None
        if headlines:
            headline = min(headlines)[1]
            self.home, self.article = (
                containers[headline],
                articles[headline] or self.article,
            )
            while self.home and (
                self.cues[self.home] == "heading" or self.leaves[self.home] == 1
            ):
                self.home = containers[nodes[self.home].parent]

    def _cue(self, index: int, in_article: bool) -> str:
        node = self.nodes[index]
        cue = _classify_markup(node.tag, node.names)
        if cue == "heading" and not (
            in_article
            and self.has_headline[index]
            or in_article
            and node.tag != "header"
        ):
            return "clutter"
        # A form, or an element with a name such as "with-sidebar", may wrap the whole page.
        if cue == "clutter" and node.tag in (
            "article",
            "div",
            "form",
            "main",
            "section",
            "table",
        ):
            ratio = self.chars[index] / self.chars[0]
            is_large = (
                ratio == 1
                or self.has_headline[index]
                and (ratio > 0.5 or node.tag in ("article", "main"))
            )
            if self.has_article[index] or is_large and self.leaves[index] > 1:
                return "wrapper"
        return cue

    def _relation(self, index: int, landmark: int | None) -> str:
        if landmark is None:
            return "absent"
        if index < landmark:
            return "around" if self.ends[index] > landmark else "before"
        return (
            "same"
            if index == landmark
            else "inside" if index < self.ends[landmark] else "after"
        )


@lru_cache(1 << 14)
def _classify_markup(tag: str, names: str) -> str:
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        return "clutter"
    if tag == "header" or words & {"head", "header"}:
        return "heading"
    return "content" if tag in ("article", "main") or words & CONTENT_WORDS else ""


def _sibling_group_key(node: Node) -> tuple[int, str, str]:
    return node.parent, node.tag, node.names.partition(" ")[0]


@lru_cache(1 << 16)
def _hash_features(node: _NodeFeatures) -> tuple[int, ...]:
    is_text = node.kind == TEXT
    position = (node.to_article, node.to_home)
    feature_crosses = (
        (node.kind, node.cue),
        (node.kind, node.parent_kind),
        (node.under_clutter_cue, node.cue),
        (node.under_clutter_cue, is_text),
        (node.under_clutter_cue, node.to_article),
        (node.under_clutter_cue, node.to_home),
        (node.under_clutter_cue, node.to_densest, *position),
        (node.in_thread, *position),
        (node.kind, node.is_unlike_siblings, node.is_named),
        (node.links, node.parent_kind if is_text else node.kind),
        (node.links, node.length),
        (node.length, is_text, *position),
        (node.has_phrase, node.parent_kind),
        (node.has_phrase, node.to_home),
    )
    return tuple(
        zlib.crc32(repr(feature_key).encode()) % FEATURE_SLOTS
        for feature_key in enumerate(feature_crosses)
    )
