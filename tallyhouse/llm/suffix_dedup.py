"""Remove long repeated byte strings using distributed prefix doubling.

Two suffixes of the corpus have the same rank if and only if their first h bytes match. Sorting the
pairs (rank at p, rank at p + h) gives the ranks for 2h bytes (Manber and Myers 1993). A suffix is
discarded once its rank is unique (Dementiev et al. 2008), so every suffix that remains when h
reaches the threshold starts a repeat.

Storing one row per byte would take many times the size of the corpus. Instead, each rank is
identified by the position of its first occurrence. Consecutive suffixes of a repeat then have
consecutive ranks and can be run-length encoded: one row represents ``count`` positions starting at
(``doc``, ``start``), with ranks starting at (``first_doc``, ``first_start``).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    changes,
    to_numpy_columns,
    doubling_steps,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    runs,
    segment_sums,
    rebatch_by_group,
)
from tallyhouse.llm.frames import (
    Batches,
    compute_with_cleanup,
    add_doc_key,
    map_batches,
    materialize_and_cleanup,
    select_texts,
    unpack_documents,
)
from tallyhouse.llm.minimisers import Windows, candidate_passages
from tallyhouse.llm.spans import remove_spans
from tallyhouse.llm.super_kmers import find_repeated_windows
from tallyhouse.llm.units import Bytes
from tallyhouse.operators.joins import skew_join

# Runs are split where their left rank is a multiple of this value. At most _BLOCK_SIZE**2 / 2
# distinct runs then need to be compared, regardless of how many documents share a passage.
_BLOCK_SIZE = 256

# Columns for a run of rank pairs. Runs can only share a pair if all four alignment keys match.
_ALIGNMENT_KEYS = ["left_doc", "block", "right_doc", "gap"]
_PAIR_COLUMNS = [*_ALIGNMENT_KEYS, "left_start", "count"]
_RERANKED_COLUMNS = [*_PAIR_COLUMNS, "skipped", "taken", "first_doc", "first_start"]


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, first_length: int = 64
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Substrings are
    matched against the original input and never cross document boundaries. Adds ``n_bytes``,
    ``n_removed``, ``removed_spans`` (UTF-8 offsets, end exclusive) and ``kept_bytes``, which is
    binary because a span boundary may fall inside a multi-byte character.

    Suffixes that a minimiser proves unique are pruned up front. The rest are bucket-sorted by
    their first ``first_length`` bytes, and prefix doubling starts from that length.

    Nothing is removed from texts that are null, empty or shorter than ``length``. Duplicate rows
    count as repeats of each other, and rows with a null or duplicate ``doc_id`` are treated as
    separate documents. Other columns pass through unless their names collide with an output column.
    Empty input produces an empty result.
    """
    documents = add_doc_key(docs)
    spans = compute_with_cleanup(
        _find_repeated_spans, select_texts(documents), length, min(first_length, length)
    )
    return unpack_documents(
        remove_spans(documents, spans, Bytes),
        n_bytes=F.col("cut.n_units"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.col("cut.spans"),
        kept_bytes=F.col("cut.kept"),
    )


def _find_repeated_spans(texts: DataFrame, length: int, first_length: int) -> DataFrame:
    windows = Windows(Bytes, length, seed=max(1, length // 2))
    passages = candidate_passages(texts, windows)
    ranks = find_repeated_windows(
        passages, Windows(Bytes, first_length, max(1, first_length // 4))
    )
    for offset in doubling_steps(first_length, length):
        ranks = _rerank_pairs(_build_rank_pairs(ranks, offset))
    return windows.covered(ranks)


def _build_rank_pairs(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each position's rank with the rank ``offset`` bytes ahead, unless either is unique."""

    def pair_batches(batches: Batches) -> Batches:
        return (
            _pair_shifted_runs(batch, offset)
            for batch in rebatch_by_group(batches, ["doc"])
        )

    sorted_ranks = ranks.repartition("doc").sortWithinPartitions("doc", "start")
    return materialize_and_cleanup(
        map_batches(
            sorted_ranks, pair_batches, _long_schema(*_PAIR_COLUMNS, "doc", "start")
        )
    )


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    """Compute the new rank of each position whose rank pair is not unique."""

    def rerank_batches(batches: Batches) -> Batches:
        return map(_find_first_occurrences, rebatch_by_group(batches, _ALIGNMENT_KEYS))

    occurrence = F.struct("doc", (F.col("start") - F.col("left_start")).alias("shift"))
    distinct_pairs = pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.min(occurrence).alias("first"), F.count("*").alias("n")
    )
    distinct_pairs = distinct_pairs.select(*_PAIR_COLUMNS, "first.*", "n")
    sorted_pairs = distinct_pairs.repartition(*_ALIGNMENT_KEYS).sortWithinPartitions(
        *_ALIGNMENT_KEYS, "doc", "shift"
    )
    ranked = skew_join(
        pairs,
        map_batches(sorted_pairs, rerank_batches, _long_schema(*_RERANKED_COLUMNS)),
        _PAIR_COLUMNS,
    )
    return ranked.selectExpr(
        "doc", "start + skipped AS start", "taken AS count", "first_doc", "first_start"
    )


def _pair_shifted_runs(ranks: pa.RecordBatch, offset: int) -> pa.RecordBatch:
    """Intersect the runs of complete documents with the same runs shifted back by ``offset``."""
    doc, start, count, rank_doc, rank = to_numpy_columns(ranks, *ranks.column_names)
    group_starts, group_sizes = runs(
        doc, rank_doc, rank - start, start - counts_to_offsets(count)[:-1]
    )
    count = segment_sums(count, counts_to_offsets(group_sizes))
    doc, start, rank_doc, shift = (
        doc[group_starts],
        start[group_starts],
        rank_doc[group_starts],
        (rank - start)[group_starts],
    )

    position_key = (np.cumsum(changes(doc)) << 32) + start
    first_overlap = np.searchsorted(
        position_key + count, position_key + offset, "right"
    )
    n_overlaps = (
        np.searchsorted(position_key, position_key + count + offset) - first_overlap
    )
    left = group_indices(n_overlaps)
    right = concat_ranges(first_overlap, n_overlaps)
    low = np.maximum(start[left], start[right] - offset) + shift[left]
    high = (
        np.minimum((start + count)[left], (start + count)[right] - offset) + shift[left]
    )

    n_blocks = (high - 1) // _BLOCK_SIZE - low // _BLOCK_SIZE + 1
    run = group_indices(n_blocks)
    block = concat_ranges(low // _BLOCK_SIZE, n_blocks)
    low = np.maximum(low[run], block * _BLOCK_SIZE)
    high = np.minimum(high[run], (block + 1) * _BLOCK_SIZE)
    left, right = left[run], right[run]
    alignment_keys = [
        rank_doc[left],
        block,
        rank_doc[right],
        shift[right] - shift[left],
    ]
    columns = [*alignment_keys, low, high - low, doc[left], low - shift[left]]
    return pa.record_batch(columns, names=[*_PAIR_COLUMNS, "doc", "start"])


def _find_first_occurrences(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Find the first occurrence of each segment shared by runs with the same alignment keys."""
    low, count, doc, shift, n_occurrences = to_numpy_columns(
        pairs, "left_start", "count", "doc", "shift", "n"
    )
    position_key = (
        np.cumsum(changes(*to_numpy_columns(pairs, *_ALIGNMENT_KEYS))) << 32
    ) + low
    edges, edge_indices = np.unique(
        np.concatenate([position_key, position_key + count]), return_inverse=True
    )
    first_edge, last_edge = np.split(edge_indices, 2)
    run = group_indices(last_edge - first_edge)
    segment = concat_ranges(first_edge, last_edge - first_edge)

    first_run = np.full(len(edges), len(pairs))
    np.minimum.at(first_run, segment, run)
    first_run[np.bincount(segment, n_occurrences[run], len(edges)) < 2] = -1
    group_starts, group_sizes = runs(run, first_run[segment])
    is_shared = first_run[segment[group_starts]] >= 0
    run = run[group_starts][is_shared]
    segment = segment[group_starts][is_shared]
    group_sizes = group_sizes[is_shared]

    skipped = edges[segment] - position_key[run]
    source_run = first_run[segment]
    taken = edges[segment + group_sizes] - edges[segment]
    ranks = [skipped, taken, doc[source_run], low[run] + skipped + shift[source_run]]
    return pa.record_batch(
        [*pairs.select(_PAIR_COLUMNS).take(run).columns, *ranks],
        names=_RERANKED_COLUMNS,
    )


def _long_schema(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)
