"""Parse HTML pages into sequences of text leaves and extract feature vectors for the block labeller."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

from kitline.llm.words import PUNCTUATION_TRANSLATION, word_hashes

_UNRENDERED_TAGS = {
    "script",
    "style",
    "title",
    "template",
    "noscript",
    "svg",
    "iframe",
    "select",
    "textarea",
    "datalist",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose end tag is optional when a sibling of the same kind follows.
_SIBLING_KINDS = {"li": "item", "dt": "term", "dd": "term", "td": "cell", "th": "cell"}

# Semantic cues commonly implied by tag names and by keywords in class, id and role attributes.
_TAG_CUES = {
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "button": "form",
    "label": "form",
    "article": "content",
    "main": "content",
}
_CUE_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay banner disclaimer",
    "menu": "nav navbar navigation menu menubar topnav breadcrumb breadcrumbs crumbs pagination pager toolbar skip",
    "sidebar": "sidebar side aside rail widget complementary related recommended popular trending",
    "footer": "footer foot contentinfo colophon copyright legal",
    "form": "form search login signup subscribe newsletter",
    "trimmings": "share sharing social tags byline meta",
    "header": "header masthead topbar logo",
    "hidden": "hidden",
    "content": "article main content post entry story prose",
}
CUES = list(_CUE_WORDS)
_WORD_CUES = {word: cue for cue, words in _CUE_WORDS.items() for word in words.split()}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as "has-sidebar" that describe the page's state or topic rather than the element itself.
_MODIFIER = re.compile(r"(?<![^\s_-])(?:has|with|no|tag|category)[-_]\S+")
_ARTICLE_HEADER = re.compile(r"(?:article|post|entry|story)[-_]+header")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# Tags with the same role share one position in the tag-path vector.
_TAG_KINDS = "p|h1|h2 h3 h4 h5 h6|a|li dt dd|td th caption|blockquote|pre|figure figcaption|b strong em i|span small"
_TAG_BITS = {
    tag: 1 << position
    for position, kind in enumerate(_TAG_KINDS.split("|"))
    for tag in kind.split()
}
_TAG_BITS["article"] = 2 * max(_TAG_BITS.values())
CUE_BITS = {cue: _TAG_BITS["article"] << offset for offset, cue in enumerate(CUES, 1)}
_PATH_WIDTH = max(CUE_BITS.values()).bit_length()
_WORD_WIDTH = 32
_SHAPE_WIDTH = 16
NUM_FEATURES = _PATH_WIDTH + _SHAPE_WIDTH + _WORD_WIDTH


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``path`` is a bitmask of the tag kinds and cues of the element and its ancestors."""

    tag: str
    parent: "Element | None"
    cue: str | None = None
    depth: int = 0
    box: "Element | None" = None
    path: int = 0
    in_clutter: bool = False
    in_heart: bool = False
    has_title: bool = False
    prose: int = 0
    own_prose: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. ``pieces`` holds all raw fragments and ``leaves`` the non-blank ones."""

    pieces: list[str] = field(default_factory=list)
    leaves: list[tuple[str, Element]] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    shared_depth: int = 0

    @property
    def text(self) -> str:
        """The block's text with whitespace trimmed and collapsed."""
        return " ".join("".join(self.pieces).split())


def parse_blocks(
    html: str, should_mask_cue: Callable[[], bool] | None = None
) -> list[Block]:
    """Parse possibly malformed HTML into blocks of rendered text.

    As in a browser, an unterminated tag or comment consumes the rest of the page. A single ``<br>`` becomes a space,
    and two in a row end a block. For training, ``should_mask_cue`` can make any container with a cue act as a plain div.
    """
    parser = _BlockParser(should_mask_cue)
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")) + "<hr>"
    )
    parser.end_block()
    _propagate_tree_features(parser.elements)
    return parser.blocks


def extract_leaf_features(
    pages: Sequence[list[Block]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tag-path, shape and hashed-word features of every leaf, and the leaf count of each page."""
    leaves = [leaf for blocks in pages for block in blocks for leaf in block.leaves]
    path_features = (
        np.array([element.path for _, element in leaves], np.int64)[:, None]
        >> np.arange(_PATH_WIDTH)
        & 1
    )
    shape_features = np.array(
        [row for blocks in pages for row in _shape_features(blocks)], np.float32
    ).reshape(-1, _SHAPE_WIDTH)
    shape_features[:, :2] = np.log1p(np.minimum(shape_features[:, :2], 500)) / 4

    hashes, word_counts = word_hashes(
        [text.encode() for text, _ in leaves], PUNCTUATION_TRANSLATION
    )
    buckets = np.repeat(np.arange(len(leaves)) * _WORD_WIDTH, word_counts) + (
        hashes % _WORD_WIDTH
    ).view(np.int64)
    word_features = np.bincount(buckets, minlength=len(leaves) * _WORD_WIDTH).reshape(
        -1, _WORD_WIDTH
    ) / (word_counts[:, None] + 4)

    leaf_counts = np.array(
        [sum(len(block.leaves) for block in blocks) for blocks in pages], np.int64
    )
    return (
        np.hstack(
            [path_features, shape_features, np.minimum(word_features, 0.25)],
            dtype=np.float32,
        ),
        leaf_counts,
    )


class _BlockParser(HTMLParser):
    def __init__(self, should_mask_cue: Callable[[], bool] | None) -> None:
        super().__init__()
        self._top = Element("", None)
        self._top.box = self._top
        self.elements, self.blocks = [self._top], []
        self._block = Block()
        self._open = Counter()
        self._unrendered = 0
        self._after_break = False
        self._hides_cue = should_mask_cue

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and not self._unrendered
        if is_block:
            self.end_block()
            enclosing_tag = self._top.box.tag
            if (enclosing_tag == "p" and tag not in _VOID_TAGS) or _SIBLING_KINDS.get(
                enclosing_tag, ""
            ) == _SIBLING_KINDS.get(tag):
                self._close(enclosing_tag)
        elif tag == "br" and not self._unrendered:
            self._block.pieces.append(" ")
            if self._after_break:
                self.end_block()
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        cue = _detect_cue(tag, attrs)
        parent = self._top
        self._top = element = Element(
            tag, parent, cue, parent.depth + is_block, path=_TAG_BITS.get(tag, 0)
        )
        if (
            cue
            and self._hides_cue
            and cue != "hidden"
            and tag != "p"
            and self._hides_cue()
        ):
            element.cue, element.path = None, element.path & ~_TAG_BITS["article"]
        element.box = element if is_block else parent.box
        self.elements.append(element)
        self._open[tag] += 1
        self._unrendered += tag in _UNRENDERED_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._unrendered:
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._unrendered:
            return
        block, num_chars = self._block, len(data.strip())
        block.pieces.append(data)
        if num_chars:
            self._after_break = False
            block.leaves.append((data, self._top))
            block.chars += num_chars
            if self._open["a"]:
                block.link_chars += num_chars
            else:
                self._top.prose += num_chars
                _find_container(self._top).own_prose += num_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class raises on unrecognized ones."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Close the current block, and keep it if it has text."""
        if self._block.leaves:
            self.blocks.append(self._block)
            self._block = Block(shared_depth=self._top.depth)
        else:
            self._block.pieces.clear()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._top = self._top.tag, self._top.parent
            self._open[closed_tag] -= 1
            self._unrendered -= closed_tag in _UNRENDERED_TAGS
        self._block.shared_depth = min(self._block.shared_depth, self._top.depth)


def _detect_cue(tag: str, attributes: list[tuple[str, str | None]]) -> str | None:
    """Infer an element's semantic cue from its tag and attributes. If several match, return the first in ``CUES``."""
    cues = [_TAG_CUES.get(tag)]
    for name, value in attributes:
        if name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value or "")):
            cues.append("hidden")
        elif (
            value
            and (name in ("class", "role") or (name == "id" and tag not in _TAG_BITS))
            and tag in _BLOCK_TAGS
        ):
            normalized_value = _ARTICLE_HEADER.sub("article", _MODIFIER.sub("", value))
            cues += [
                _WORD_CUES.get(word.lower())
                for word in _NAME_WORD.findall(normalized_value)
            ]
    return (
        min(filter(None, cues), key=CUES.index, default=None)
        if len(cues) > 1
        else cues[0]
    )


def _find_container(element: Element) -> Element:
    """Return the container that groups the element's paragraph, heading or list item with its siblings."""
    block_element = element.box
    return (
        block_element.parent.box
        if block_element.tag in _TAG_BITS and block_element.tag not in ("article", "td")
        else block_element
    )


def _propagate_tree_features(elements: list[Element]) -> None:
    """Aggregate text lengths bottom-up, then propagate tags and cues top-down."""
    root = elements[0]
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.has_title |= element.has_title or element.tag == "h1"
    for element in elements[1:]:
        parent, cue = element.parent, element.cue
        # A form or "sidebar-layout" containing the title and most of the text is a page wrapper, not boilerplate.
        if (
            cue not in ("content", "header")
            and element.has_title
            and 2 * element.prose > root.prose
        ):
            cue = None
        element.path |= parent.path | CUE_BITS.get(cue, 0)
        is_content_header = cue == "header" and parent.path & CUE_BITS["content"]
        element.in_clutter = parent.in_clutter or not (
            cue in (None, "content") or is_content_header
        )
    main_content = max(
        elements, key=lambda element: 0 if element.in_clutter else element.own_prose
    )
    main_content.in_heart = True
    for element in elements[1:]:
        element.in_heart |= element.parent.in_heart


def _shape_features(blocks: list[Block]) -> list[tuple]:
    """Return each leaf's length, its block's length, and features for its position in the block and DOM tree."""
    non_link_chars = 1 + sum(block.chars - block.link_chars for block in blocks)
    features, prev_container, prev_depth = [], None, 0
    for block in blocks:
        first_element = block.leaves[0][1]
        container = _find_container(first_element)
        levels_up = prev_depth - block.shared_depth
        levels_down = first_element.depth - block.shared_depth
        block_features = (
            block.link_chars / block.chars,
            container.own_prose / non_link_chars,
            container.has_title,
            1,
        )
        boundary_features = (
            1,
            container is prev_container,
            levels_up > 1,
            levels_up > 2,
            levels_down > 1,
            levels_down > 2,
        )
        for text, element in block.leaves:
            leaf_features = (
                element.in_clutter,
                element.in_heart,
                container.cue == "content",
                text.rstrip()[-1] in ".!?",
            )
            features.append(
                (
                    len(text),
                    block.chars,
                    *leaf_features,
                    *block_features,
                    *boundary_features,
                )
            )
            boundary_features = (0, 1, 0, 0, 0, 0)
        prev_container = container
        prev_depth = first_element.depth
    return features
