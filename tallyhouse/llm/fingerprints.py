"""Find duplicate 64-bit fingerprints in a corpus.

A corpus has roughly one fingerprint per word, and most are unique. They are shuffled as packed
arrays, one per bucket and batch, and only duplicates are expanded into rows.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    runs,
)
from tallyhouse.llm.frames import Batches, estimate_input_bytes, map_batches
from tallyhouse.session import get_shuffle_partitions

Entries = Mapping[str, np.ndarray]

_ENTRIES_PER_BATCH = 1_000_000
_KNOWN_REPEATS_PER_ROW = 2_000
# This much compressed text produces about 50 MB of entries.
_INPUT_BYTES_PER_BUCKET = 8 << 20
_NUMPY_TYPES = {"long": np.int64, "int": np.int32}


def find_duplicate_fingerprints(
    texts: DataFrame,
    extract_entries: Callable[[Batches], Iterator[Entries]],
    payload_schema: Mapping[str, str],
) -> DataFrame:
    """Return entries whose ``fingerprint`` occurs at least twice, with one array per payload field.

    ``extract_entries`` converts batches of ``texts`` to arrays: one for ``fingerprint`` and one per
    field in ``payload_schema``, which maps field names to ``long`` or ``int``.

    To avoid skew, a task sends only two entries of a hot fingerprint to its hash bucket. The rest
    are known duplicates and are distributed evenly, so a hot fingerprint spans multiple output
    rows.
    """
    fields = {"fingerprint": "long", **payload_schema}
    types = {name: _NUMPY_TYPES[sql_type] for name, sql_type in fields.items()}
    n_buckets = bucket_count(texts)

    def partition_entries(batches: Batches) -> Batches:
        hot_keys = np.empty(0, np.int64)
        for entries in _coalesce_entries(extract_entries(batches), types):
            bucket_ids, hot_keys = _assign_buckets(entries, n_buckets, hot_keys)
            yield _pack_entries(entries, bucket_ids)

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        entries = {
            name: to_byte_buffer(bucket[name].combine_chunks())[0].view(dtype)
            for name, dtype in types.items()
        }
        return _group_by_fingerprint(
            entries, at_least=1 if bucket["bucket"][0].as_py() < 0 else 2
        )

    # Sort so that bucket assignment is deterministic across task retries.
    texts = texts.sortWithinPartitions("doc")
    packed = map_batches(
        texts,
        partition_entries,
        ", ".join(["bucket long", *[f"{n} binary" for n in fields]]),
    )
    array_fields = [
        f"{name} array<{sql_type}>" for name, sql_type in payload_schema.items()
    ]
    schema = ", ".join(["fingerprint long", *array_fields])
    return packed.groupBy("bucket").applyInArrow(find_duplicates, schema)


def bucket_count(texts: DataFrame) -> int:
    """Return a bucket count that balances tasks and keeps each bucket sortable in memory."""
    buckets_by_size = estimate_input_bytes(texts) // _INPUT_BYTES_PER_BUCKET
    return max(4 * get_shuffle_partitions(texts.sparkSession), buckets_by_size)


def _coalesce_entries(
    parts: Iterable[Entries], types: Mapping[str, type]
) -> Iterator[Entries]:
    """Concatenate small batches of entries into larger ones."""
    parts = iter(parts)
    while True:
        buffer, count = [], 0
        while count < _ENTRIES_PER_BATCH and (part := next(parts, None)) is not None:
            buffer.append(part)
            count += len(part["fingerprint"])
        if not count:
            return
        yield {
            name: np.concatenate([part[name].astype(dtype) for part in buffer])
            for name, dtype in types.items()
        }


def _assign_buckets(
    entries: Entries, n_buckets: int, previous_hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's bucket id (negative for known duplicates) and the hot fingerprints."""
    fingerprints = entries["fingerprint"]
    order = np.argsort(fingerprints)
    run_starts, counts = runs(fingerprints[order])
    run_starts = run_starts[counts > 2]
    counts = counts[counts > 2]
    hot_keys = fingerprints[order[run_starts]]
    hot_indices = order[concat_ranges(run_starts, counts)]
    is_new = ~np.isin(hot_keys, previous_hot_keys)
    is_known_duplicate = np.zeros(len(order), bool)
    is_known_duplicate[hot_indices] = True
    for reducer in (np.minimum, np.maximum):
        is_known_duplicate[
            reducer.reduceat(hot_indices, counts_to_offsets(counts)[:-1])[is_new]
        ] = False

    bucket_ids = fingerprints % n_buckets
    batch_hash = hash(tuple(int(column[0]) for column in entries.values())) % 2**48
    bucket_ids[is_known_duplicate] = (
        -1 - batch_hash - np.arange(is_known_duplicate.sum()) // _KNOWN_REPEATS_PER_ROW
    )
    return bucket_ids, hot_keys


def _pack_entries(entries: Entries, bucket_ids: np.ndarray) -> pa.RecordBatch:
    # A stable sort keeps each document's entries contiguous, so the payload compresses well.
    order = np.argsort(bucket_ids, kind="stable")
    run_starts, counts = runs(bucket_ids[order])
    blobs = {
        name: to_binary_array(values[order], counts_to_offsets(counts))
        for name, values in entries.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[run_starts]], **blobs})


def _group_by_fingerprint(entries: Entries, at_least: int) -> pa.Table:
    order = np.argsort(entries["fingerprint"])
    run_starts, counts = runs(entries["fingerprint"][order])
    run_starts, counts = run_starts[counts >= at_least], counts[counts >= at_least]
    indices = order[concat_ranges(run_starts, counts)]
    list_columns = {
        name: to_list_array(values[indices], counts_to_offsets(counts))
        for name, values in entries.items()
    }
    return pa.table(
        {**list_columns, "fingerprint": entries["fingerprint"][order[run_starts]]}
    )
