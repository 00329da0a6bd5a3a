"""Views of a batch of texts as a flat sequence of bytes or words.

Both views index their units across the whole batch. Text ``i`` spans the units from ``offsets[i]``
to ``offsets[i + 1]``, end exclusive.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)

# A word is a run of characters other than the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Bytes:
    """A view of texts as UTF-8 bytes."""

    USUAL_BYTES = 1

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = to_byte_buffer(texts)
        self.symbols, self.offsets = self.data, self.byte_offsets

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each byte, stable across batches."""
        return (self.data + np.uint64(1)) * HASH_MULTIPLIER

    def byte_positions(self, rows: np.ndarray, unit_indices: np.ndarray) -> np.ndarray:
        """Return the byte offset in ``data`` of each given unit."""
        return unit_indices

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Pack each span into a binary string that parses back to the same units."""
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        )


class Words:
    """A view of texts as words matching :data:`WORD_PATTERN`."""

    USUAL_BYTES = 5

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = to_byte_buffer(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        follows_boundary = np.concatenate([[True], ~self._in_word])
        follows_boundary[self.byte_offsets] = True
        self._begins_word = self._in_word & follows_boundary[:-1]
        self.starts = np.flatnonzero(self._begins_word)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    @cached_property
    def words(self) -> pa.BinaryArray:
        """All words, in order."""
        word_bytes = self.data[self._in_word]
        starts = np.flatnonzero(self._begins_word[self._in_word])
        return to_binary_array(word_bytes, np.append(starts, len(word_bytes)))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.words.dictionary_encode()

    @property
    def vocabulary(self) -> pa.BinaryArray:
        """The distinct words of the batch."""
        return self._encoded.dictionary

    @property
    def symbols(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64)[self.symbols]

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        return segment_sums(vocab_values[self.symbols], self.offsets)

    def byte_positions(self, rows: np.ndarray, unit_indices: np.ndarray) -> np.ndarray:
        """Return each word's byte offset in ``data``, or its text's end if past the last word."""
        word_starts = np.append(self.starts, len(self.data))[unit_indices]
        return np.minimum(word_starts, self.byte_offsets[rows + 1])

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Pack each span into a binary string that parses back to the same units."""
        spans = to_list_array(
            self.words.take(concat_ranges(starts, lengths)), counts_to_offsets(lengths)
        )
        return pc.binary_join(spans, pa.scalar(b" "))


Units = Bytes | Words
