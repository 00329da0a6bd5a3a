"""Corpus mixing to target weights using hierarchical token budgets, entirely in Spark SQL.

Documents belong to the leaves of a hierarchy such as domain, language, source. The token budget is
allocated top-down by weight. Each node is capped at the tokens its documents supply over the allowed
epochs, and the excess is redistributed to its siblings. A parent falls short only if all its
children do, so a shortfall spills over to other branches last. Each leaf then samples its documents
in a seeded order, epoch by epoch, until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.llm.frames import (
    add_doc_key,
    materialize_and_cleanup,
    text_or_empty,
    unpack_documents,
)
from tallyhouse.llm.units import WORD_PATTERN
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.running import following, preceding, with_running_aggregates

_DOCUMENTS_PER_SLICE = 64


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the values of ``column``, weighted relative to their siblings.

    If ``groups`` is set, it maps values to groups, which become the nodes. Nodes missing from
    ``weights`` default to ``other_weight``, as does the node for null or unmapped values.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    groups: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if min([self.other_weight, *self.weights.values()]) < 0:
            raise ValueError(f"The weights of {self.column} must not be negative")

    def node(self, row: Column) -> Column:
        """Return the name of the row's node at this level."""
        value = row[self.column].cast("string")
        return (
            value
            if self.groups is None
            else _map_lookup(self.groups, value).cast("string")
        )

    def weight(self, node: Column) -> Column:
        """Return the weight of the named node."""
        return F.coalesce(
            _map_lookup(self.weights, node), F.lit(self.other_weight)
        ).cast("double")


def mix_to_weights(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    token_column: str | None = None,
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, with ``n_tokens`` and ``leaf``.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    Token counts come from ``token_column`` and default to word counts. Documents are never split,
    so a leaf exceeds its budget by less than one document. Sorting by ``epoch`` and ``position``
    gives a leaf's read order, which depends only on the seed and the ids; ties go to the smaller id.

    Nulls in a level's column form their own node. Documents without tokens, such as null or empty
    texts, are never sampled. Duplicate rows and rows with a null or duplicate ``doc_id`` are treated
    as ordinary documents. Other columns pass through unless they collide with an output column.
    Empty input returns an empty result.
    """
    documents, row = add_doc_key(docs), F.col("row")
    word_count = F.regexp_count(text_or_empty("row.text"), F.lit(WORD_PATTERN))
    token_count = (row[token_column] if token_column else word_count).cast("long")
    leaf = F.array(*[level.node(row) for level in levels])
    doc_sizes = materialize_and_cleanup(
        documents.select("doc", leaf.alias("node"), token_count.alias("tokens"))
    )
    weights = [level.weight(F.col("node")[depth]) for depth, level in enumerate(levels)]
    doc_sizes = doc_sizes.filter(F.least("tokens", *weights) > 0).filter(
        F.col("tokens").isNotNull()
    )

    aggregates = [F.sum("tokens").alias("supply"), F.count("*").alias("documents")]
    leaves = materialize_and_cleanup(doc_sizes.groupBy("node").agg(*aggregates))
    total_budget = (
        F.sum("supply") * corpus_share
        if total_tokens is None
        else F.max(F.lit(total_tokens))
    )
    leaf_plans = leaves.join(
        _compute_leaf_budgets(leaves, levels, total_budget, max_epochs), "node"
    ).selectExpr(
        "node",
        "documents",
        "int(budget DIV supply) AS whole_epochs",
        "budget % supply AS rest",
    )

    def hash_position(epoch_column: str) -> Column:
        return F.xxhash64(F.lit(seed), epoch_column, "doc")

    with_plans = skew_join(doc_sizes, materialize_and_cleanup(leaf_plans), "node")
    last_epoch_offsets = _with_token_offsets(
        with_plans.withColumn("order", hash_position("whole_epochs"))
    )
    epochs = F.col("whole_epochs") + (F.col("before") < F.col("rest")).cast("int")
    doc_epochs = last_epoch_offsets.select(
        "doc", "node", "tokens", epochs.alias("epochs")
    )
    sampled = documents.join(
        doc_epochs.filter("epochs > 0").hint("shuffle_hash"), "doc"
    )
    return unpack_documents(
        sampled.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
        ),
        leaf=F.col("node"),
        n_tokens=F.col("tokens"),
        epoch=F.col("epoch"),
        position=hash_position("epoch"),
    )


def _compute_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_budget: Column,
    max_epochs: int,
) -> DataFrame:
    """Allocate ``total_budget``, an aggregate over the leaves, top-down. Nodes are keyed by path."""

    def group_at_depth(depth: int) -> GroupedData:
        return leaves.groupBy(F.slice("node", 1, depth).alias("node"))

    budgets = group_at_depth(0).agg(total_budget.alias("budget"))
    for depth, level in enumerate(levels):
        nodes = group_at_depth(depth + 1).agg(
            (F.sum("supply") * max_epochs).alias("capacity")
        )
        nodes = nodes.withColumn("parent", F.slice("node", 1, depth))
        budgets = _allocate_budgets(
            budgets, nodes.withColumn("weight", level.weight(nodes.node[depth]))
        )
    return budgets.withColumn("budget", F.round("budget").cast("long"))


def _allocate_budgets(budgets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by ``weight``, capping each at its ``capacity``.

    This is water-filling: as the rate (tokens per unit of weight) rises, nodes saturate in order of
    capacity / weight. Each node gives a candidate rate, assuming exactly the nodes before it are
    saturated. No candidate exceeds the true rate and one equals it, so the maximum is used.
    """
    running_totals = with_running_aggregates(
        nodes.withColumn("runs_out_at", F.col("capacity") / F.col("weight")),
        ["parent"],
        ["runs_out_at", "node"],
        used=preceding(F.sum, "capacity"),
        later_weight=following(F.sum, "weight"),
    ).fillna(0, ["used", "later_weight"])
    with_parent_budget = skew_join(
        running_totals, budgets.withColumnRenamed("node", "parent"), "parent"
    )
    rates = with_parent_budget.groupBy("parent").agg(
        F.expr("max((budget - used) / (weight + later_weight)) AS rate")
    )
    return skew_join(nodes, rates, "parent").selectExpr(
        "node", "least(capacity, rate * weight) AS budget"
    )


def _with_token_offsets(documents: DataFrame) -> DataFrame:
    """Add ``before``, the token count preceding each document in its leaf, sorted by ``order``.

    The leading bits of the ``order`` hash bucket a leaf of any size into evenly sized slices, so
    only the slice totals are summed across the leaf.
    """
    slice_bits = f"int(greatest(ceil(log2(documents / {_DOCUMENTS_PER_SLICE})), 1))"
    documents = documents.withColumn(
        "slice", F.expr(f"shiftright(`order`, 64 - {slice_bits})")
    )
    slices = materialize_and_cleanup(
        documents.groupBy("node", "slice").agg(F.sum("tokens").alias("in_slice"))
    )
    slices = with_running_aggregates(
        slices, ["node"], ["slice"], earlier=preceding(F.sum, "in_slice")
    )
    running_total = F.sum("tokens").over(
        Window.partitionBy("node", "slice").orderBy("order", "doc")
    )
    token_offset = zero_if_null("earlier") + running_total - F.col("tokens")
    return documents.join(slices, ["node", "slice"]).withColumn("before", token_offset)


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    if not mapping:
        return F.lit(None)
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)
