"""Wrapper induction: infer a site's template as a union-free regular expression.

A single page is a wrapper that matches only itself. Aligning it with the next page generalises it
at each mismatch (Crescenzi, Mecca and Merialdo, VLDB 2001):

* Differing text at the same position becomes a data slot.
* Tags that occur a different number of times become a repeated group.
* Anything else present on only one side becomes optional.

Tokens are nested by their tags, so alignment runs within one element at a time. Two wrappers align
the same way as a wrapper and a page, so a large host's pages can be generalised in parallel tasks.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from typing import NamedTuple

TEXT = "#text"
GROUP = "#group"


class Node(NamedTuple):
    """An element, repeated group or text slot, with statistics over all its ``occurrences``.

    ``checksum`` is the checksum of a slot's text, or None if the text varies. ``blocks`` holds the
    indices of the text blocks at or below this node on the page being extracted.
    """

    symbol: str
    children: Sequence["Node"] = ()
    optional: bool = False
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    checksum: int | None = None
    blocks: Sequence[int] = ()

    @property
    def is_group(self) -> bool:
        """Whether this node is a repeated group."""
        return self.symbol.startswith(GROUP)


def generalise(ours: Node, theirs: Node) -> Node:
    """Merge two wrappers with the same symbol into one that matches everything either matches."""
    align = _align_members if ours.is_group else _align_nodes
    return Node(
        ours.symbol,
        (
            align(ours.children, theirs.children)
            if ours.children or theirs.children
            else ()
        ),
        ours.optional or theirs.optional,
        ours.occurrences + theirs.occurrences,
        ours.chars + theirs.chars,
        ours.link_chars + theirs.link_chars,
        ours.checksum if ours.checksum == theirs.checksum else None,
        (*ours.blocks, *theirs.blocks),
    )


def generalise_all(nodes: Sequence[Node]) -> Node:
    """Reduce the nodes to a single wrapper by recursively merging each half."""
    if len(nodes) == 1:
        return nodes[0]
    mid = len(nodes) // 2
    return generalise(generalise_all(nodes[:mid]), generalise_all(nodes[mid:]))


def prune_wrapper(wrapper: Node, most_nodes: int) -> Node:
    """Drop optional subtrees that are not among the ``most_nodes`` most frequent nodes.

    Their counts are lost, so use this to summarise a finished wrapper, not during inference.
    """
    counts = sorted((node.occurrences for node in _iter_nodes(wrapper)), reverse=True)
    if len(counts) <= most_nodes:
        return wrapper

    def prune(node: Node) -> Node:
        retained = [
            c
            for c in node.children
            if not c.optional or c.occurrences > counts[most_nodes]
        ]
        return node._replace(children=[prune(child) for child in retained])

    return prune(wrapper)


def expression(node: Node) -> str:
    """Render the wrapper as a regex, with ``#text`` for data and ``#fixed`` for constant text."""
    inner = "".join(map(expression, node.children))
    if node.is_group:
        return f"({inner}){'*' if node.optional else '+'}"
    if node.symbol == TEXT:
        pattern = TEXT if node.checksum is None else "#fixed"
    else:
        pattern = f"<{node.symbol}>{inner}</>"
    return f"({pattern})?" if node.optional else pattern


def to_json(wrapper: Node) -> str:
    """Serialise the wrapper as nested JSON arrays, omitting the page-specific ``blocks``."""

    def encode(node: Node) -> list:
        return [node.symbol, [encode(child) for child in node.children], *node[2:-1]]

    return json.dumps(encode(wrapper), separators=(",", ":"))


def from_json(text: str) -> Node:
    """Deserialise a wrapper produced by :func:`to_json`."""

    def decode(symbol: str, children: list, *fields: object) -> Node:
        return Node(symbol, [decode(*child) for child in children], *fields)

    return decode(*json.loads(text))


def flatten_groups(nodes: Iterable[Node]) -> list[Node]:
    """Return the nodes with each repeated group replaced by its children."""
    return [
        member
        for node in nodes
        for member in (node.children if node.is_group else [node])
    ]


def _align_nodes(ours: Sequence[Node], theirs: Sequence[Node]) -> list[Node]:
    if _symbols(ours) != _symbols(theirs):
        group_names = _find_repeat_groups(ours, theirs)
        ours = _collapse_repeats(ours, group_names)
        theirs = _collapse_repeats(theirs, group_names)
    if _symbols(ours) == _symbols(theirs):
        return list(map(generalise, ours, theirs))

    aligned = []
    matcher = SequenceMatcher(None, _symbols(ours), _symbols(theirs), autojunk=False)
    for op, our_start, our_end, their_start, their_end in matcher.get_opcodes():
        left = ours[our_start:our_end]
        right = theirs[their_start:their_end]
        aligned += (
            map(generalise, left, right)
            if op == "equal"
            else map(_mark_optional, left + right)
        )
    return aligned


def _align_members(ours: Sequence[Node], theirs: Sequence[Node]) -> list[Node]:
    return _merge_by_symbol([*ours, *theirs], turns=2)


def _find_repeat_groups(*sides: Sequence[Node]) -> dict[str, str]:
    """Map each symbol that repeats, or lies between repeats, to its group name."""
    sequences = [_symbols(flatten_groups(side)) for side in sides]
    ours, theirs = map(Counter, sequences)
    seeds = [
        set(_symbols(node.children)) for side in sides for node in side if node.is_group
    ]
    seeds += [
        {name}
        for name, n in (ours | theirs).items()
        if n > 1 and ours[name] != theirs[name]
    ]

    groups = []
    for expanded in filter(None, seeds):
        group = None
        while expanded != group:
            group = expanded
            overlapping = [other for other in groups if other & group]
            expanded = group.union(
                *overlapping, *[_symbols_in_span(seq, group) for seq in sequences]
            )
        groups = [other for other in groups if not other & group] + [group]
    return {symbol: f"{GROUP} {min(group)}" for group in groups for symbol in group}


def _symbols_in_span(symbols: list[str], group: set[str]) -> list[str]:
    indices = [i for i, symbol in enumerate(symbols) if symbol in group]
    return symbols[indices[0] : indices[-1]] if indices else []


def _collapse_repeats(nodes: Sequence[Node], group_names: dict[str, str]) -> list[Node]:
    """Collapse each run of repeating symbols into a single group node."""
    optional_groups = {
        group_names[c.symbol]
        for n in nodes
        if n.is_group and n.optional
        for c in n.children
    }
    collapsed = []
    for name, run in groupby(
        flatten_groups(nodes), lambda node: group_names.get(node.symbol)
    ):
        if name is None:
            collapsed += run
        else:
            members = _merge_by_symbol(run)
            blocks = [index for node in members for index in node.blocks]
            collapsed.append(
                Node(name, members, name in optional_groups, blocks=blocks)
            )
    return collapsed


def _merge_by_symbol(nodes: Iterable[Node], turns: int = 0) -> list[Node]:
    """Merge nodes by symbol, marking a symbol optional unless it occurs in every repetition."""
    by_symbol = {}
    for node in nodes:
        by_symbol.setdefault(node.symbol, []).append(node)
    turns = max([turns, *map(len, by_symbol.values())])
    return [
        (
            generalise_all(matches)
            if len(matches) == turns
            else _mark_optional(generalise_all(matches))
        )
        for matches in by_symbol.values()
    ]


def _mark_optional(node: Node) -> Node:
    return node if node.optional else node._replace(optional=True)


def _symbols(nodes: Iterable[Node]) -> list[str]:
    return [node.symbol for node in nodes]


def _iter_nodes(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _iter_nodes(child)
