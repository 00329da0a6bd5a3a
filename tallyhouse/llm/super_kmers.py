"""Exact window counting using super-k-mer partitioning (Li et al., VLDB 2013).

Consecutive windows that share a minimiser are packed into one string, a super-k-mer, and shuffled
to that minimiser's bucket. All occurrences of a window land in the same bucket, where duplicates
are found by sorting the window contents rather than their hashes.

Two optimisations keep buckets small. Identical super-k-mers within a task are deduplicated before
the shuffle, and the result is joined back to the duplicates afterwards. Super-k-mers with a hot
minimiser are split into individual windows, each bucketed by its own hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_numpy_columns,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    runs,
    rebatch_by_group,
    window_hashes,
    window_values,
)
from tallyhouse.llm.frames import Batches, map_batches, materialize_and_cleanup
from tallyhouse.llm.minimisers import Windows
from tallyhouse.llm.units import Units
from tallyhouse.operators.skew import hot_key_rows

# Collect only the top N hot minimisers. Any other accounts for less than 1/N of the super-k-mers.
_MAX_MINIMISER_FREQUENCY = 100_000
_SAMPLED_STRINGS = 50

_PACKED_SCHEMA = "bucket long, doc long, start long, text binary, like_doc long, like_start long, copied boolean"
_COUNTED_SCHEMA = "doc long, start long, count long, first_doc long, first_start long, copied_from long"


def find_repeated_windows(passages: DataFrame, windows: Windows) -> DataFrame:
    """Find every window that occurs more than once in the passages, with its first occurrence.

    Each row represents ``count`` consecutive windows beginning at ``start`` in ``doc``. Their first
    occurrences, ordered by document and then position, are consecutive from ``first_start`` in
    ``first_doc``. The passages (``doc``, ``start``, ``text``) must not overlap.
    """
    hot_minimisers = _find_frequent_minimisers(passages, windows)

    def pack_batches(batches: Batches) -> Batches:
        return (
            _split_skewed_buckets(super_kmers, windows, hot_minimisers)
            for super_kmers in _build_super_kmers(windows, batches)
        )

    def count_windows(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, ["bucket"]):
            is_copy = batch["text"].is_null()
            yield _build_copy_references(batch.filter(is_copy))
            yield _count_repeated_windows(batch.filter(pc.invert(is_copy)), windows)

    bucket = F.when(F.col("text").isNull(), F.xxhash64("doc", "start")).otherwise(
        F.col("bucket")
    )
    sorted_passages = passages.sortWithinPartitions("doc", "start")
    packed = map_batches(sorted_passages, pack_batches, _PACKED_SCHEMA).withColumn(
        "bucket", bucket
    )
    bucketed = packed.repartition("bucket").sortWithinPartitions(
        "bucket", "doc", "start"
    )
    counted = materialize_and_cleanup(
        map_batches(bucketed, count_windows, _COUNTED_SCHEMA)
    )

    repeats = counted.filter("count > 0")
    copies = counted.filter("count = 0").selectExpr(
        "doc AS copy",
        "start - first_start AS shift",
        "first_doc AS doc",
        "first_start copied_from",
    )
    copy_repeats = repeats.join(copies, ["doc", "copied_from"]).selectExpr(
        "copy", "start + shift", "count", "first_doc", "first_start"
    )
    return repeats.drop("copied_from").union(copy_repeats)


def _find_frequent_minimisers(passages: DataFrame, windows: Windows) -> np.ndarray:
    """Find minimisers too frequent for one bucket. Sampling affects partitioning, not results."""
    # A super-k-mer costs about ten times as much to process as an ordinary row.
    threshold = hot_key_rows(passages.sparkSession) / 10
    fraction = min(1.0, _SAMPLED_STRINGS / threshold)
    sampled = map_batches(
        passages.sample(fraction, 0),
        partial(_build_super_kmers, windows),
        _PACKED_SCHEMA,
    )
    bucket_sizes = sampled.filter(F.col("text").isNotNull()).groupBy("bucket").count()
    hot_buckets = bucket_sizes.filter(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    return np.array(
        [row.bucket for row in hot_buckets.take(_MAX_MINIMISER_FREQUENCY)], np.int64
    )


def _build_super_kmers(windows: Windows, passages: Batches) -> Batches:
    """Build and deduplicate super-k-mers from sorted passages.

    Among identical super-k-mers, only the first keeps its text, and it is flagged as ``copied``.
    All of them reference its position in ``like_doc`` and ``like_start``. It is carried over to the
    next batch for as long as it keeps recurring.
    """
    carryover = []
    for batch in windows.slices(passages):
        units = windows.view(batch["text"])
        rows, starts, counts, minimisers = windows.runs(units)
        columns = {
            "bucket": minimisers,
            "doc": batch["doc"].take(rows),
            "start": starts + (batch["start"].to_numpy() - units.offsets[:-1])[rows],
            "text": units.packed(starts, counts + windows.length - 1),
        }
        super_kmers = pa.concat_batches([*carryover, pa.record_batch(columns)])
        text_ids = super_kmers["text"].dictionary_encode().indices.to_numpy()
        _, first_rows, n_occurrences = np.unique(
            text_ids, return_index=True, return_counts=True
        )
        canonical_rows = first_rows[text_ids]
        deduplicated = {
            **{name: super_kmers[name] for name in columns},
            "text": pc.if_else(
                canonical_rows == np.arange(len(canonical_rows)),
                super_kmers["text"],
                None,
            ),
            "like_doc": super_kmers["doc"].take(canonical_rows),
            "like_start": super_kmers["start"].take(canonical_rows),
            "copied": n_occurrences[text_ids] > 1,
        }
        yield pa.record_batch(deduplicated)[len(super_kmers) - len(rows) :]
        carryover = [super_kmers.take(first_rows[n_occurrences > 1])]


def _split_skewed_buckets(
    super_kmers: pa.RecordBatch, windows: Windows, hot_minimisers: np.ndarray
) -> pa.RecordBatch:
    """Split super-k-mers with a hot minimiser into individual windows, bucketed by window hash."""
    is_hot = pc.is_in(super_kmers["bucket"], pa.array(hot_minimisers))
    should_split = pc.and_(is_hot, super_kmers["text"].is_valid())
    skewed = super_kmers.filter(should_split)
    units = windows.view(skewed["text"])
    counts = np.diff(units.offsets) - windows.length + 1
    starts = concat_ranges(units.offsets[:-1], counts)
    window_columns = {
        **{
            name: skewed[name].take(group_indices(counts))
            for name in skewed.column_names
        },
        "bucket": window_hashes(units.hashes(), windows.length)[starts].view(np.int64),
        "start": concat_ranges(skewed["start"].to_numpy(), counts),
        "text": units.packed(starts, np.full(len(starts), windows.length)),
    }
    return pa.concat_batches(
        [super_kmers.filter(pc.invert(should_split)), pa.record_batch(window_columns)]
    )


def _count_repeated_windows(
    super_kmers: pa.RecordBatch, windows: Windows
) -> pa.RecordBatch:
    """Find repeated windows in complete buckets, each of which must be sorted by position."""
    buckets, docs, starts, canonical_starts, copied = to_numpy_columns(
        super_kmers, "bucket", "doc", "start", "like_start", "copied"
    )
    encoded = super_kmers["text"].dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    _, first_rows = np.unique(text_ids, return_index=True)
    has_duplicate = np.bincount(text_ids, copied + 1) > 1
    run_text_ids, offsets, counts, first_text_ids, first_offsets = _find_repeat_runs(
        windows.view(encoded.dictionary),
        windows.length,
        buckets[first_rows],
        has_duplicate,
    )

    n_runs = np.bincount(run_text_ids, minlength=len(first_rows))
    row = group_indices(n_runs[text_ids])
    run = concat_ranges(counts_to_offsets(n_runs)[text_ids], n_runs[text_ids])
    source_row = first_rows[first_text_ids[run]]
    return pa.record_batch(
        {
            "doc": docs[row],
            "start": starts[row] + offsets[run],
            "count": counts[run],
            "first_doc": docs[source_row],
            "first_start": starts[source_row] + first_offsets[run],
            "copied_from": pa.array(canonical_starts[row], mask=~copied[row]),
        }
    )


def _find_repeat_runs(
    units: Units, length: int, buckets: np.ndarray, has_duplicate: np.ndarray
) -> list[np.ndarray]:
    """Find runs of repeated windows.

    Returns each run's text id, offset and size, and the text id and offset of its first occurrence.
    """
    counts = np.diff(units.offsets) - length + 1
    # The windows of a super-k-mer are distinct, so if it is the only one in its bucket, its first
    # window can represent them all.
    _, bucket_sizes = runs(buckets)
    is_singleton = np.repeat(bucket_sizes == 1, bucket_sizes)
    n_sorted = np.where(is_singleton, 1, counts)
    text_id = group_indices(n_sorted)
    offset = concat_ranges(np.zeros_like(counts), n_sorted)
    values = window_values(units.symbols, units.offsets[text_id] + offset, length)

    order = np.argsort(values, kind="stable")
    group_starts, n_occurrences = runs(values[order])
    first_window = np.empty_like(order)
    is_repeated = has_duplicate[text_id]
    first_window[order] = np.repeat(order[group_starts], n_occurrences)
    is_repeated[order] |= np.repeat(n_occurrences > 1, n_occurrences)

    run_starts, sizes = runs(
        text_id, is_repeated, text_id[first_window], offset[first_window] - offset
    )
    run_starts, sizes = (
        run_starts[is_repeated[run_starts]],
        sizes[is_repeated[run_starts]],
    )
    sizes = np.where(
        is_singleton[text_id[run_starts]], counts[text_id[run_starts]], sizes
    )
    return [
        text_id[run_starts],
        offset[run_starts],
        sizes,
        text_id[first_window[run_starts]],
        offset[first_window[run_starts]],
    ]


def _build_copy_references(copies: pa.RecordBatch) -> pa.RecordBatch:
    """Encode duplicate super-k-mers as zero-length runs that reference the canonical occurrence."""
    return pa.record_batch(
        {
            "doc": copies["doc"],
            "start": copies["start"],
            "count": np.zeros(len(copies), np.int64),
            "first_doc": copies["like_doc"],
            "first_start": copies["like_start"],
            "copied_from": pa.nulls(len(copies), pa.int64()),
        }
    )
