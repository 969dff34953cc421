"""Parse the block structure of a web page, tolerating unclosed and unmatched tags.

Only structural elements become nodes. Inline markup and plain paragraphs are merged into their
parent, whose direct text is stored in content nodes: one for prose and one for link-heavy text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# HTML elements grouped by role.
LAYOUT_TAGS = frozenset("article center div main section table td tr".split())
FLOW_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup li ol p pre summary th ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
TEXTLESS_TAGS = (
    "iframe noscript object script style svg template textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Words in class, id and role attributes that indicate boilerplate around an article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article entry main post story".split())

_MAJORITY_THRESHOLD = 0.7
_BLOCK_TAGS = LAYOUT_TAGS | FLOW_TAGS | BOILERPLATE_TAGS
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")
_MODIFIER = re.compile(r"\b(?:category|has|is|no|tag|with|without)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_END_TAGS = {
    tag: re.compile(rf"</{tag}\s*>|\Z", re.IGNORECASE) for tag in TEXTLESS_TAGS
}


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that is deterministic across processes."""
    return xxh64_intdigest(text.encode(errors="replace"), seed) >> 1


@dataclass(eq=False)
class Node:
    """An element or content node. ``key`` hashes its DOM path, stable across a site's pages."""

    key: int
    tag: str
    label: str
    parent: Node | None = None
    depth: int = 0
    is_furniture: bool = False
    in_article: bool = False
    children: list[Node] = field(default_factory=list)
    style: list[str] = field(default_factory=list)
    namesakes: dict[str, int] = field(default_factory=dict)
    landmarks: set[str] = field(default_factory=set)
    contents: dict[str, Node] = field(default_factory=dict)
    characters: int = 0


@dataclass
class Block:
    """A run of text between two block boundaries."""

    node: Node
    text: str
    linked_characters: int


class Page:
    """A parsed page: its ``nodes``, parents first, and its text ``blocks`` in reading order."""

    def __init__(self, html: str, site_key: int) -> None:
        self.nodes = [Node(site_key, "html", "html")]
        self.blocks: list[Block] = []
        self._open: list[tuple[str, Node]] = [("", self.nodes[0])]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._read(html)
        self._sum_up()

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _END_TAGS and not attributes.endswith("/"):
                position = _END_TAGS[tag].search(html, position).end()
            elif tag in ("br", "hr"):
                self._pieces.append(" ")
            elif tag and tag not in VOID_TAGS and tag not in ("html", "head", "body"):
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        self._pieces.append(unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw_text)))
        self._linked += self._in_link * len(self._pieces[-1])

    def _start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        words, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        is_boilerplate = is_hidden or _is_boilerplate(tag, words, self._open[-1][1])
        if tag in _BLOCK_TAGS:
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self._open[-1][0])
        elif not is_boilerplate or attributes.endswith("/"):
            if self._open_counts[tag]:
                self._push(tag, self._open[-1][1])
            return
        self._end_block()
        parent = self._open[-1][1]
        label = ".".join([tag, *sorted(words)])
        parent.style.append(label)
        node = parent
        if words or is_boilerplate or (tag in LAYOUT_TAGS and not parent.in_article):
            node = self._add_node(parent, tag, label + "!" * is_hidden)
            node.is_furniture = is_boilerplate
        if tag in ("h1", "main", "article"):
            node.landmarks.add(tag)
        self._push(tag, node)

    def _push(self, tag: str, node: Node) -> None:
        self._open.append((tag, node))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_counts[tag] or tag in _BLOCK_TAGS:
            self._end_block()
        initial_count = self._open_counts[tag]
        while initial_count and self._open_counts[tag] == initial_count:
            self._open_counts[self._open.pop()[0]] -= 1

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            (tag, parent), link_chars = self._open[-1], min(self._linked, len(text))
            is_prose = (
                parent.in_article
                or tag == "h1"
                or link_chars < _MAJORITY_THRESHOLD * len(text)
            )
            kind = "#prose" if is_prose else "#links"
            if kind not in parent.contents:
                parent.contents[kind] = self._add_node(parent, kind, kind)
            parent.contents[kind].characters += len(text)
            self.blocks.append(Block(parent.contents[kind], text, link_chars))
        self._pieces, self._linked = [], 0

    def _add_node(self, parent: Node, tag: str, label: str) -> Node:
        """Add a child. Same-label siblings share a key, except layout elements outside articles."""
        is_numbered = tag in LAYOUT_TAGS and not parent.in_article
        ordinal = parent.namesakes[label] = parent.namesakes.get(label, 0) + is_numbered
        node = Node(stable_hash(f"{label} {ordinal}", parent.key), tag, label, parent)
        node.depth, node.in_article = (
            parent.depth + 1,
            parent.in_article or tag == "article",
        )
        parent.children.append(node)
        self.nodes.append(node)
        return node

    def _sum_up(self) -> None:
        """Aggregate character counts and landmarks bottom-up.

        A node with most of the page's text and an ``h1`` or ``main`` landmark is not boilerplate.
        """
        total_chars = sum(len(block.text) for block in self.blocks)
        for node in reversed(self.nodes[1:]):
            if node.characters > total_chars / 2 and node.landmarks & {"h1", "main"}:
                node.is_furniture = False
            node.parent.characters += node.characters
            if not node.is_furniture:
                node.parent.landmarks |= node.landmarks


def _is_boilerplate(tag: str, words: frozenset[str], parent: Node) -> bool:
    """Check for boilerplate tags or words. Article headers are exempt, as they hold the title."""
    markers = words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
    if markers == {"header"}:
        return not (
            parent.in_article or ARTICLE_WORDS & {*words, *parent.label.split(".")}
        )
    return bool(markers)


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id and role words, without digits, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = _MODIFIER.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return frozenset(map(str.lower, _NAME_PART.findall(labels))), is_hidden
