"""Small numpy and Arrow building blocks for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# 2^64 divided by the golden ratio, the usual multiplier for scrambling bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Consecutive slices of whole texts, each of about ``size`` bytes; at least one."""
    measure = pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    starts = counts_to_offsets(measure(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // size)) + 1
    return [
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of the column ``text``."""
    return (
        batch[part] for batch in batches for part in text_slices(batch["text"], size)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by ``keys``, cut anew so that no group is torn between two batches."""
    pending = []
    for batch in filter(len, batches):
        last_group = np.flatnonzero(changes(*to_numpy_columns(batch, *keys)))[-1]
        if last_group:
            yield pa.concat_batches([*pending, batch[:last_group]])
            pending = []
        pending.append(batch[last_group:])
    if pending:
        yield pa.concat_batches(pending)


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as numpy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of one length as a struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """One list per pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The raw bytes of the values between each pair of neighbouring offsets."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some texts without nulls, and the offsets between which each text lies."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """For each member of consecutive groups of these sizes, the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers or booleans between each pair of neighbouring offsets."""
    return np.diff(counts_to_offsets(values)[offsets])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of each run of equal rows."""
    firsts = np.flatnonzero(changes(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort the values between each pair of neighbouring offsets, in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def doubling_steps(start: int, goal: int) -> Iterator[int]:
    """The amounts by which a length grows when it doubles up to exactly ``goal``."""
    while start < goal:
        yield (step := min(start, goal - start))
        start += step


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive hashes."""
    for step in doubling_steps(1, length):
        longer = hashes[:-step] * HASH_MULTIPLIER
        longer += hashes[step:]
        longer ^= longer >> np.uint64(29)
        hashes = longer
    return hashes


def window_values(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The windows at ``starts`` as fixed-width strings, which sort and compare exactly."""
    width = length * symbols.itemsize
    count = max(len(symbols) - length + 1, 0)
    symbols = np.ascontiguousarray(symbols)
    return np.ndarray(count, f"S{width}", symbols, strides=symbols.strides)[starts]
