"""Extract the main text of web pages using per-host wrapper induction."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import wrappers
from tallyhouse.llm.arrays import slice_batches
from tallyhouse.llm.frames import (
    Batches,
    map_batches,
    make_text_udf,
    materialize_and_cleanup,
    text_or_empty,
    unpack_documents,
)
from tallyhouse.llm.html_tokens import (
    CONTAINER_TAGS,
    BOILERPLATE_MARKER,
    parse_page,
    get_tag,
)
from tallyhouse.llm.wrappers import TEXT, Node
from tallyhouse.operators.joins import salted_join

# Text that is identical on at least this many pages is treated as part of the template.
_MIN_TEMPLATE_PAGES = 3
# A slot whose link density exceeds this threshold is treated as a menu.
_MENU_LINK_SHARE = 0.7
# Minimum share of its parent's content for a container to be treated as holding the article.
_ARTICLE_SHARE = 0.6

_MERGING_TASKS_PER_HOST = 64
_MAX_BUFFERED_HOSTS = 500
_WRAPPER_SCHEMA = "host string, text string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all its pages, as JSON for :mod:`wrappers`.

    Each task generalises its own pages first, so only wrappers are shuffled. They are then merged
    per host in two stages. Every node keeps its count, even if it is rare within a single task.
    """
    generalise_pages = partial(_generalise_by_host, lambda html: parse_page(html)[0])
    merge_wrappers = partial(_generalise_by_host, wrappers.from_json)
    host_pages = pages.select(
        _extract_host().alias("host"), text_or_empty("html").alias("text")
    )
    merged = map_batches(host_pages, generalise_pages, _WRAPPER_SCHEMA)
    merged = merged.withColumn("salt", F.spark_partition_id() % _MERGING_TASKS_PER_HOST)
    for keys in (["host", "salt"], ["host"]):
        by_host = merged.repartition(*keys).sortWithinPartitions("host", "text")
        merged = map_batches(by_host, merge_wrappers, _WRAPPER_SCHEMA)
    return materialize_and_cleanup(merged.withColumnRenamed("text", "wrapper"))


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Add article ``text`` (one line per block) and ``n_chars`` to rows of ``url`` and ``html``.

    Each page is aligned with its host's wrapper, which is inferred from ``pages`` if not provided.
    The article is the wrapper subtree whose slots hold the most data. Template text and link-heavy
    slots are dropped, as are elements marked up as menus, notices, adverts, forms or comments.

    Pages with no wrapper, a null URL or no host are processed using only their own markup. Null,
    empty or textless HTML yields an empty string, and malformed markup is parsed best-effort.
    Duplicate rows are preserved. Other columns pass through unless an output column has the same
    name. Empty input returns an empty result.
    """

    def extract(htmls: pa.Array, page_wrappers: pa.Array) -> pa.Array:
        return pa.array(
            map(main_text, htmls.to_pylist(), page_wrappers.to_pylist()), pa.string()
        )

    host_wrappers = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    df = pages.select(F.struct("*").alias("row"), _extract_host().alias("host"))
    df = salted_join(df, host_wrappers.select("host", "wrapper"), "host", "left")
    text = make_text_udf(extract, "string")(text_or_empty("row.html"), "wrapper")
    return unpack_documents(
        df.withColumn("text", text),
        text=F.col("text"),
        n_chars=F.length("text").cast("long"),
    )


def main_text(html: str, wrapper: str | None = None) -> str:
    """Extract the article text from one page, using its host's wrapper if provided."""
    page, blocks = parse_page(html)
    if wrapper is not None:
        page = wrappers.generalise(_parse_wrapper(wrapper), page)
    slots = _select_largest_article(_content_slots(list(_iter_slots(page, ()))))
    if slots and "article" not in slots[0].tags:
        titles = [slot for slot in slots if "h1" in slot.tags]
        slots = titles + _narrow_to_content(
            [slot for slot in slots if "h1" not in slot.tags], depth=1
        )
    block_indices = sorted(index for slot in slots for index in slot.node.blocks)
    return "\n".join(blocks[index] for index in block_indices)


class _Slot(NamedTuple):
    """A text slot populated by the page, with its ancestor path from the root."""

    node: Node
    path: tuple[Node, ...]
    tags: list[str]

    def is_template(self) -> bool:
        # The page is counted twice: once during wrapper inference and once during alignment.
        is_static = (
            self.node.checksum is not None
            and self.node.occurrences > _MIN_TEMPLATE_PAGES
        )
        is_article_content = self.tags[-2:] in (["article", "h1"], ["article", "p"])
        return is_static and wrappers.GROUP not in self.tags and not is_article_content

    def is_menu(self) -> bool:
        return (
            self.node.link_chars > _MENU_LINK_SHARE * self.node.chars
            and "h1" not in self.tags
        )

    def weight(self, depth: int) -> float:
        """Return the slot's mean length over host pages containing its ancestor at ``depth``."""
        ancestor = self.path[depth] if depth < len(self.path) else self.node
        reference_node = self.path[depth - 1] if ancestor.is_group else ancestor
        return self.node.chars / reference_node.occurrences


def _iter_slots(node: Node, path: tuple[Node, ...]) -> Iterator[_Slot]:
    if node.symbol == TEXT:
        yield _Slot(node, path, [get_tag(ancestor) for ancestor in path])
    for child in node.children:
        if child.blocks:
            yield from _iter_slots(child, (*path, node))


def _content_slots(slots: list[_Slot]) -> list[_Slot]:
    """Filter out boilerplate and menus, and also template text if any remaining text varies."""
    container_ids = _find_page_containers(slots)

    def is_boilerplate(slot: _Slot) -> bool:
        if "header" in slot.tags and {"article", "main"}.isdisjoint(slot.tags):
            return True
        return any(
            node.symbol.endswith(BOILERPLATE_MARKER) and id(node) not in container_ids
            for node in slot.path
        )

    candidates = [
        slot for slot in slots if not is_boilerplate(slot) and not slot.is_menu()
    ]
    if all(slot.node.checksum is not None for slot in candidates):
        return candidates
    return [slot for slot in candidates if not slot.is_template()]


def _find_page_containers(slots: list[_Slot]) -> set[int]:
    """Return the ids of elements that contain a title and most of the non-link text.

    These hold content even if their markup suggests boilerplate, e.g. a page-wide form.
    """
    chars_by_node = defaultdict(int)
    for slot in slots:
        for node in slot.path:
            chars_by_node[id(node)] += slot.node.chars - slot.node.link_chars
    title_ancestor_ids = {
        id(node) for slot in slots if "h1" in slot.tags for node in slot.path
    }
    threshold = max(chars_by_node.values(), default=0) / 2
    return {
        node_id for node_id in title_ancestor_ids if chars_by_node[node_id] > threshold
    }


def _select_largest_article(slots: list[_Slot]) -> list[_Slot]:
    """Return the slots of the largest ``article``, falling back to ``main``, then to all slots."""
    for tag in ("article", "main"):
        slots_by_element = defaultdict(list)
        for slot in slots:
            if tag in slot.tags:
                slots_by_element[id(slot.path[slot.tags.index(tag)])].append(slot)
        if slots_by_element:
            return max(
                slots_by_element.values(),
                key=lambda group: sum(slot.node.chars for slot in group),
            )
    return slots


def _narrow_to_content(slots: list[_Slot], depth: int) -> list[_Slot]:
    """Recurse into the container with most of the content, stopping at sibling paragraphs."""
    slots_by_container = defaultdict(list)
    weights = defaultdict(float)
    for slot in slots:
        in_container = depth < len(slot.path) and slot.tags[depth] in {
            *CONTAINER_TAGS,
            "form",
        }
        container_id = id(slot.path[depth]) if in_container else None
        slots_by_container[container_id].append(slot)
        weights[container_id] += slot.weight(depth)
    best = max(weights, key=weights.get, default=None)
    has_direct_paragraphs = depth > 1 and any(
        "p" in slot.tags for slot in slots_by_container[None]
    )
    if (
        best is None
        or has_direct_paragraphs
        or weights[best] < _ARTICLE_SHARE * sum(weights.values())
    ):
        return slots
    return _narrow_to_content(slots_by_container[best], depth + 1)


def _parse_by_host(
    batch: pa.RecordBatch, parse: Callable[[str], Node]
) -> dict[str, list[Node]]:
    by_host = defaultdict(list)
    for host, text in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
        if host is not None:
            by_host[host].append(parse(text))
    return by_host


def _generalise_by_host(parse: Callable[[str], Node], batches: Batches) -> Batches:
    """Yield one wrapper per host, or several if the host reappears after buffer eviction."""

    def flush(hosts: list[str]) -> pa.RecordBatch:
        return pa.record_batch(
            {"host": hosts, "text": [buffer.pop(host) for host in hosts]}
        )

    buffer = {}
    for batch in slice_batches(batches):
        for host, nodes in _parse_by_host(batch, parse).items():
            previous = [wrappers.from_json(buffer.pop(host))] if host in buffer else []
            wrapper = wrappers.generalise_all(previous + nodes)
            buffer[host] = wrappers.to_json(wrapper)
        if len(buffer) > _MAX_BUFFERED_HOSTS:
            yield flush(list(buffer)[: -_MAX_BUFFERED_HOSTS // 2])
    if buffer:
        yield flush(list(buffer))


@lru_cache(maxsize=64)
def _parse_wrapper(wrapper: str) -> Node:
    return wrappers.from_json(wrapper)


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
