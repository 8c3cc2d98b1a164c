"""Parse web pages into trees of block elements and text blocks, and extract model features for each node."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

import numpy as np

from wardmart.llm.arrays import mix64, lengths_to_segment_ids
from wardmart.llm.tree_model import NUM_FEATURES, Forest

# HTML elements grouped by how they affect text flow.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary "
    "table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_SKIPPED_TAGS = _FORM_CONTROL_TAGS | frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_NAMING_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keywords that commonly label boilerplate elements. A match is only a feature; its weight is learned.
_BOILERPLATE_PATTERN = re.compile(
    r"\b(ads?|nav|side|share|tags)\b|advert|adsby|sponsor|promo|banner|comment|repl[yi]|respons[^i]|discuss|disqus"
    r"|sidebar|widget|related|footer|masthead|menu|navbar|navigat|breadcrumb|cookie|consent|notice|newsletter"
    r"|subscri|signup|social|popup|modal"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_SENTENCE_TERMINATORS = tuple('.!?:"”’»)。！？')
_TEXT_NODE_TAG = "#text"


@dataclass(frozen=True)
class ParsedPages:
    """A batch of parsed pages. ``texts`` holds the text blocks in order, ``text_nodes`` their forest indices."""

    forest: Forest
    texts: list[str]
    text_nodes: np.ndarray
    text_pages: np.ndarray


def parse_pages(pages: Iterable[str | None]) -> ParsedPages:
    """Parse HTML pages as leniently as a browser would, so that any string produces a tree."""
    builder = _TreeBuilder()
    page = lengths_to_segment_ids([builder.add_page(html or "") for html in pages])
    parent = np.array(builder.parents)
    text_nodes = np.array(builder.text_nodes, np.int64)
    is_text = np.zeros(len(parent), bool)
    is_text[text_nodes] = True
    depth = np.array(builder.depths)
    levels = np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
    )

    structural = _extract_structural_features(builder, parent, levels, page, is_text)
    node = np.concatenate(
        [
            np.tile(np.arange(len(parent)), len(structural)),
            np.array(builder.named_nodes, np.int64),
        ]
    )
    keys = [
        (2 * value + is_text) << 8 | feature_id
        for feature_id, value in enumerate(structural, start=1)
    ]
    keys = np.concatenate([*keys, np.array(builder.names, np.int64) << 8])
    feature = (mix64(keys.view(np.uint64)) & (NUM_FEATURES - 1)).view(np.int64)
    return ParsedPages(
        Forest(parent, levels, is_text, node, feature),
        builder.texts,
        text_nodes,
        page[text_nodes],
    )


class _TreeBuilder(HTMLParser):
    """HTML parser that appends the nodes of successive pages to flat lists, in document order."""

    def __init__(self):
        super().__init__()
        self.parents, self.depths, self.tags = [], [], []
        self.texts = []
        self.text_nodes = []
        self.linked = []
        self.named_nodes = []
        self.names = []
        self.furniture = []
        self.controls = []

    def add_page(self, html: str) -> int:
        """Parse a page and return the number of nodes added."""
        root = self._add_node("", -1)
        # Stack of open elements as (tag, nearest enclosing block node, is_linked, is_skipped).
        self._open, self._open_tags = [("", root, False, False)], Counter()
        self._pieces, self._linked_length, self._after_break = [], 0, False
        self.reset()
        self.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("�", html))
        self.close()
        self._end_text()
        return len(self.parents) - root

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            # A single <br> counts as whitespace. Two in a row start a new paragraph.
            if self._after_break:
                self._end_text()
            self._pieces.append(" ")
            self._after_break = True
            return
        if tag in _BLOCK_TAGS:
            self._end_text()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                enclosing_tag := self.tags[self._open[-1][1]], ()
            ):
                self.handle_endtag(enclosing_tag)
        _, block, is_linked, is_skipped = self._open[-1]
        if tag in _FORM_CONTROL_TAGS:
            self.controls.append(block)
        if tag in _VOID_TAGS:
            return
        is_skipped = (
            is_skipped or tag in _SKIPPED_TAGS or any(map(_is_hiding_attribute, attrs))
        )
        if tag in _BLOCK_TAGS:
            block = self._add_node(tag, block)
            if attrs:
                self._add_names(block, attrs)
        self._open.append((tag, block, is_linked or tag == "a", is_skipped))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            innermost = self._open[-1][0]
            if innermost in _BLOCK_TAGS:
                self._end_text()
            self._open.pop()
            self._open_tags[innermost] -= 1
            if innermost == tag:
                break

    def handle_data(self, data: str) -> None:
        _, _, is_linked, is_skipped = self._open[-1]
        if not is_skipped:
            self._pieces.append(data)
            self._linked_length += is_linked * len(data)
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, like browsers do. The inherited method may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _end_text(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text:
            self.text_nodes.append(self._add_node(_TEXT_NODE_TAG, self._open[-1][1]))
            self.texts.append(text)
            self.linked.append(min(self._linked_length, len(text)))
        self._pieces, self._linked_length, self._after_break = [], 0, False

    def _add_node(self, tag: str, parent: int) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.tags.append(tag)
        return len(self.tags) - 1

    def _add_names(self, node: int, attrs: list[tuple[str, str | None]]) -> None:
        """Record the hashed tokens of attributes such as class, id and role, stemmed to six letters."""
        attr_text = " ".join(
            value for name, value in attrs if value and name in _NAMING_ATTRIBUTES
        )
        tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(attr_text)]
        if _BOILERPLATE_PATTERN.search(" ".join(tokens)):
            self.furniture.append(node)
        for stem in sorted({token[:6] for token in tokens}):
            self.named_nodes.append(node)
            self.names.append(crc32(stem.encode()))


def _is_hiding_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return (
        name == "hidden"
        or name == "style"
        and bool(_HIDDEN_STYLE_PATTERN.search(value or ""))
    )


def _extract_structural_features(
    builder: _TreeBuilder,
    parent: np.ndarray,
    levels: list[np.ndarray],
    page: np.ndarray,
    is_text: np.ndarray,
) -> list[np.ndarray]:
    """Return integer features that describe each node's tag, subtree and position on the page."""
    n_nodes, root = len(parent), levels[0][page]
    node = np.arange(n_nodes)
    parent_or_root = np.where(parent < 0, root, parent)

    def subtree_sum(index: np.ndarray, values: object = 1) -> np.ndarray:
        totals = np.zeros(n_nodes, np.int64)
        totals[index] = values
        for level in levels[:0:-1]:
            np.add.at(totals, parent[level], totals[level])
        return totals

    def log2_bucket(values: np.ndarray, max_bucket: int) -> np.ndarray:
        return np.minimum(np.frexp(values)[1], max_bucket).astype(np.int64)

    def ratio_bucket(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return 5 * part // np.maximum(whole, 1) + (part > 0)

    tag_hashes = {tag: crc32(tag.encode()) for tag in set(builder.tags)}
    tag = np.array([tag_hashes[name] for name in builder.tags])
    text_len = subtree_sum(is_text, [len(text) for text in builder.texts])
    link_len = subtree_sum(is_text, builder.linked)
    prose_len = text_len - link_len
    n_texts = subtree_sum(is_text)
    n_sentences = subtree_sum(
        is_text, [text.endswith(_SENTENCE_TERMINATORS) for text in builder.texts]
    )
    n_copyrights = subtree_sum(is_text, ["©" in text for text in builder.texts])
    n_controls = subtree_sum(np.array(builder.controls, np.int64))
    is_paragraph = (n_texts == 1) & (parent >= 0)
    direct_prose_len = np.bincount(
        parent[is_paragraph], prose_len[is_paragraph], n_nodes
    ).astype(np.int64)

    # The page's headline is the <h1> with the most prose (non-link text).
    headline = np.zeros(len(levels[0]), np.int64)
    headings = np.flatnonzero((tag == tag_hashes.get("h1")) & (prose_len > 0))
    np.maximum.at(headline, page[headings], prose_len[headings] << 32 | headings)
    headline &= 2**32 - 1
    has_headline = subtree_sum(headline[headline > 0])
    headline_side = np.where(has_headline, 1, 2 + (node > headline[page])) * (
        headline[page] > 0
    )
    # The amount of prose between the headline and a node distinguishes the article from what follows it.
    prose_offset = np.cumsum(prose_len * is_text) - prose_len * is_text
    headline_dist = np.maximum(
        prose_offset - prose_offset[headline[page]] - prose_len[headline[page]], 0
    )
    headline_dist = np.where(
        headline_side > 0, headline_dist, prose_offset - prose_offset[root]
    )

    # Comments and teasers appear as repeated records: siblings with the same tag and a few text blocks each.
    is_record = (n_texts >= 2) & (n_texts <= 6) & (parent >= 0)
    _, kind, kind_counts = np.unique(
        parent_or_root << 33 | tag << 1 | is_record,
        return_inverse=True,
        return_counts=True,
    )
    first_child_tag = np.where(np.roll(parent, -1) == node, np.roll(tag, -1), 0)
    n_records = np.bincount(parent[is_record], minlength=n_nodes)
    is_group = n_texts > 1
    is_boilerplate = np.isin(node, builder.furniture)
    return [
        tag,
        tag + 3 * tag[parent_or_root],
        2 * has_headline + is_boilerplate,
        (2 * headline_side + is_group) * 2 + is_boilerplate,
        2 * first_child_tag + is_group,
        4 * tag + headline_side,
        2 * log2_bucket(text_len, 12) + is_group,
        2 * ratio_bucket(link_len, text_len) + is_group,
        4 * ratio_bucket(prose_len, prose_len[root]) + headline_side,
        2 * ratio_bucket(prose_len, prose_len[parent_or_root]) + is_group,
        (4 * ratio_bucket(direct_prose_len, prose_len) + headline_side) * 2 + is_group,
        8 * log2_bucket(n_texts, 5) + ratio_bucket(n_sentences, n_texts),
        (4 * log2_bucket(headline_dist // 32, 5) + headline_side) * 4
        + 2 * has_headline[parent_or_root]
        + is_group,
        4 * log2_bucket(kind_counts[kind], 3) + 2 * is_record + is_group,
        8 * log2_bucket(n_records, 3) + ratio_bucket(direct_prose_len, prose_len),
        4 * np.minimum(n_controls, 1) + 2 * np.minimum(n_copyrights, 1) + has_headline,
    ]
