"""Byte-pair encoding (BPE): repeatedly merge the lowest-ranked adjacent pair, leftmost first."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    runs,
)

_NO_MERGE = 2**30
_MERGED_MARKER = -1
# Pre-tokens up to this length use the vectorized path, which applies one merge to each per pass.
_MAX_VECTORIZED_BYTES = 48


class Vocabulary:
    """BPE vocabulary built from a rank file: ``tokens`` indexed by id, plus a merge table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges))
        self._merged = np.array([*merges.values(), _NO_MERGE])
        self._ranks = ranks
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])

    def encode(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Encode each pre-token as a list of token ids."""
        data, offsets = to_byte_buffer(pre_tokens)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each token's id is stored at the position of its first byte.
        ids = np.full(len(data), _MERGED_MARKER)
        ids[starts] = pc.index_in(pre_tokens, self.tokens).fill_null(_MERGED_MARKER)
        is_oov = ids[starts] == _MERGED_MARKER
        is_short = lengths <= _MAX_VECTORIZED_BYTES

        positions = concat_ranges(starts[is_oov & is_short], lengths[is_oov & is_short])
        ids[positions] = self._of_byte[data[positions]]
        self._merge_side_by_side(ids, positions, group_indices(lengths))
        for index in np.flatnonzero(is_oov & ~is_short):
            merged = merge_bytes(pre_tokens[index].as_py(), self._ranks)
            ids[starts[index] : starts[index] + len(merged)] = merged
        return to_list_array(
            ids[ids >= 0].astype(np.int32), counts_to_offsets(ids >= 0)[offsets]
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, positions: np.ndarray, pre_token_indices: np.ndarray
    ) -> None:
        while len(positions):
            run_starts, counts = runs(pre_token_indices[positions])
            current = ids[positions]
            ranks = self._merged[
                self._pairs.get_indexer(current << 32 | np.roll(current, -1))
            ]
            ranks[run_starts - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), run_starts
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            rank, left = np.divmod(best_pairs[can_merge], 2**32)
            ids[positions[left]], ids[positions[left + 1]] = rank, _MERGED_MARKER
            is_active = np.repeat(can_merge, counts)
            is_active[left + 1] = False
            positions = positions[is_active]


def merge_bytes(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a single pre-token of any length as token ids in O(n log n) time."""
    size, get_rank = len(pre_token), ranks.get
    # Tokens are indexed by start offset. An end of 0 marks a token merged into its left neighbour.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    pairs = [
        (get_rank(pre_token[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    ]
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, stop = heapq.heappop(heap)
        if not (middle := ends[start]) or ends[middle] != stop:
            continue
        ends[start], ends[middle], prev_starts[stop] = stop, 0, start
        if (
            start
            and (rank := get_rank(pre_token[prev_starts[start] : stop])) is not None
        ):
            heapq.heappush(heap, (rank, prev_starts[start], stop))
        if (
            stop < size
            and (rank := get_rank(pre_token[start : ends[stop]])) is not None
        ):
            heapq.heappush(heap, (rank, start, ends[stop]))
    return [ranks[pre_token[start:stop]] for start, stop in enumerate(ends) if stop]
