"""Parse an HTML page into a tree of structural tags and text blocks."""

import re
import zlib
from collections import defaultdict
from functools import lru_cache
from html import unescape

from tallyhouse.llm.wrappers import TEXT, Node

# Symbol suffix for elements whose markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"

# Layout containers, text block elements, and tags that only terminate a block.
CONTAINER_TAGS = frozenset("article center div main section table tbody td tr".split())
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup "
    "li ol p pre summary tfoot th thead ul".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)

# Tags and class, id or role keywords that identify menus, notices, adverts, forms and comments.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar social sponsor sponsored "
    "subscribe".split()
)

# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements past this depth are opened and closed as usual, but are flattened if an ancestor that is
# also past it has the same role. A role combines the landmark tag, if any, and boilerplate status.
_MAX_DEPTH = 60
_LANDMARK_TAGS = frozenset("article form h1 header main p".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | (iframe|noscript|script|style|template|textarea|title) (?=[\s>]) .*? (?:</\1\s*>|\Z)
           | [!?] [^>]* (?:>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) (?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


def get_tag(node: Node) -> str:
    """Return the tag name from a node's symbol."""
    return node.symbol.partition(" ")[0]


def parse_page(html: str) -> tuple[Node, list[str]]:
    """Parse HTML into a single-page wrapper and its unescaped, whitespace-normalised text blocks.

    Comments, scripts and styles are skipped. Inline tags like ``b`` and ``a`` do not split a block.
    """
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish(), parser.blocks


class _PageParser:
    """Tree builder that tracks the stack of open elements and buffers the current block's text."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.tags, self.symbols, self.children = ["#page"], ["#page"], [[]]
        self.open_tags = defaultdict(int)
        # Past _MAX_DEPTH: each role's starting depth, and the open, flattened boilerplate elements.
        self.roles, self.flat_furniture = {}, []
        self.pending, self.link_chars = [], 0
        # Depth of the current link, or 0 outside links. An unclosed link ends with its parent.
        self.link_depth = 0

    def add_text(self, text: str) -> None:
        self.pending.append(text := unescape(text))
        if self.link_depth:
            self.link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a" and "href" in attributes.lower():
            self.link_depth = len(self.tags)
        if tag in _BREAK_TAGS:
            self._end_block()
        elif symbol := _element_symbol(tag, attributes):
            self._end_block()
            if (
                tag in CONTAINER_TAGS
                or tag in _TEXT_BLOCK_TAGS
                or tag in _BOILERPLATE_TAGS
            ):
                while self.tags[-1] == "p" or self.tags[-1] in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    self._close()
            self._open(tag, symbol)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if self.open_tags.get(tag):
            self._end_block()
            while self._close() != tag:
                continue
        elif tag in _BREAK_TAGS or tag in CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS:
            self._end_block()

    def finish(self) -> Node:
        self._end_block()
        while len(self.tags) > 1:
            self._close()
        return Node(self.symbols[0], self.children[0], blocks=range(len(self.blocks)))

    def _end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            stats = (
                len(text),
                min(self.link_chars, len(text)),
                zlib.crc32(text.encode()),
            )
            node = Node(TEXT, (), False, 1, *stats, (len(self.blocks),))
            if self.flat_furniture:
                node = Node(self.flat_furniture[-1], [node], blocks=node.blocks)
            self.children[-1].append(node)
            self.blocks.append(text)
        self.pending, self.link_chars = [], 0

    def _open(self, tag: str, symbol: str) -> None:
        """Push an element onto the stack. A flattened element shares its parent's child list."""
        depth, children = len(self.tags), []
        if depth >= _MAX_DEPTH:
            is_boilerplate = symbol.endswith(BOILERPLATE_MARKER)
            role = tag if tag in _LANDMARK_TAGS else None, is_boilerplate
            if self.roles.setdefault(role, depth) < depth:
                children = self.children[-1]
                if is_boilerplate:
                    self.flat_furniture.append(symbol)
        self.tags.append(tag)
        self.symbols.append(symbol)
        self.children.append(children)
        self.open_tags[tag] += 1

    def _close(self) -> str:
        """Pop the innermost element and return its tag. Elements without text are dropped."""
        tag = self.tags.pop()
        symbol = self.symbols.pop()
        children = self.children.pop()
        if len(self.tags) < self.link_depth:
            self.link_depth = 0
        self.open_tags[tag] -= 1
        if children is self.children[-1]:
            if symbol.endswith(BOILERPLATE_MARKER):
                self.flat_furniture.pop()
            return tag
        if self.roles:
            self.roles.popitem()
        if children:
            # Distinguish anonymous containers by the tag of their first child.
            if symbol in ("div", "td"):
                symbol = f"{tag} with {get_tag(children[0])}"
            blocks = range(children[0].blocks[0], children[-1].blocks[-1] + 1)
            self.children[-1].append(Node(symbol, children, blocks=blocks))
        return tag


@lru_cache(maxsize=1_024)
def _element_symbol(tag: str, attributes: str) -> str | None:
    """Return the symbol used to align an element, or None for non-structural elements."""
    if tag in _VOID_TAGS:
        return None
    attribute_values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    identifiers = " ".join(
        attribute_values.get(name, "") for name in ("class", "id", "role")
    )
    keywords = (
        re.findall("[a-z]+", identifiers)
        if tag not in ("main", "h1", "h2", "h3")
        else []
    )
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attribute_values
        or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    ):
        return f"{tag} {BOILERPLATE_MARKER}"
    if tag in CONTAINER_TAGS:
        return " ".join([tag, *keywords[:2]])
    return tag if tag in _TEXT_BLOCK_TAGS else None
