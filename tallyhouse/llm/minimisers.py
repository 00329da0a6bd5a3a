"""Minimiser-based prefiltering to find the passages that may contain duplicate windows.

A window's minimiser is the smallest hash among its seeds (shorter contiguous k-grams). It depends
only on the window's contents, so equal windows have equal minimisers, and adjacent windows usually
share one (Roberts et al., Bioinformatics 2004; Schleimer, Wilkerson and Aiken, SIGMOD 2003).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import changes, doubling_steps, slice_batches, window_hashes
from tallyhouse.llm.fingerprints import Entries, find_duplicate_fingerprints
from tallyhouse.llm.frames import Batches, map_batches, materialize_and_cleanup
from tallyhouse.llm.spans import merge_spans, with_spans
from tallyhouse.llm.units import Units

_UNITS_PER_BATCH = 150_000


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` units, each with a minimiser of ``seed`` units."""

    view: type[Units]
    length: int
    seed: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.length:
            raise ValueError(
                f"A window of {self.length} units has no seed of {self.seed}"
            )

    def slices(self, batches: Batches) -> Batches:
        """Split batches so that their hashes fit in the CPU cache."""
        return slice_batches(batches, _UNITS_PER_BATCH * self.view.USUAL_BYTES)

    def runs(
        self, units: Units
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start, window count and minimiser of each run of windows sharing one.

        A run also ends when the first occurrence of its minimiser leaves the window. This keeps
        runs short and guarantees that two equal windows are never in the same run.
        """
        minimisers = seed_hashes = window_hashes(units.hashes(), self.seed)
        for step in doubling_steps(1, self.length - self.seed + 1):
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        is_boundary = np.append(changes(minimisers), True)
        is_boundary[1:] |= seed_hashes[: len(minimisers)] == minimisers

        row_starts = units.offsets[:-1]
        limits = units.offsets[1:] - self.length + 1
        is_boundary[row_starts[row_starts < limits]] = is_boundary[
            limits[row_starts < limits]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        counts = np.diff(boundaries)
        rows = np.searchsorted(units.offsets, starts, "right") - 1
        in_bounds = starts < limits[rows]
        return (
            rows[in_bounds],
            starts[in_bounds],
            counts[in_bounds],
            minimisers[starts[in_bounds]].view(np.int64),
        )

    def covered(self, runs: DataFrame) -> DataFrame:
        """Convert window runs (``doc``, ``start``, ``count``) to the spans of units they cover."""
        return runs.select(
            "doc", "start", (F.col("count") + self.length - 1).alias("length")
        )


def candidate_passages(texts: DataFrame, windows: Windows) -> DataFrame:
    """Materialize passages (``doc``, ``start``, ``text``) that cover every duplicate window.

    A window is unique if no other run has its minimiser. This rules out most of a corpus while
    shuffling only hashes. A hash collision only adds a false-positive passage.
    """

    def iter_entries(batches: Batches) -> Iterator[Entries]:
        for batch in windows.slices(batches):
            units = windows.view(batch["text"])
            rows, starts, counts, minimisers = windows.runs(units)
            doc = batch["doc"].to_numpy()[rows]
            start = starts - units.offsets[rows]
            yield {
                "fingerprint": minimisers,
                "doc": doc,
                "start": start,
                "count": counts,
            }

    def extract_passages(batches: Batches) -> Batches:
        for batch in windows.slices(batches):
            units = windows.view(batch["text"])
            rows, starts, ends = merge_spans(units, batch["spans"])
            doc = batch["doc"].take(rows)
            start = starts - units.offsets[rows]
            text = units.packed(starts, ends - starts)
            yield pa.record_batch({"doc": doc, "start": start, "text": text})

    payload = {"doc": "long", "start": "int", "count": "int"}
    duplicates = find_duplicate_fingerprints(texts, iter_entries, payload)
    spans = windows.covered(duplicates.select(F.inline(F.arrays_zip(*payload))))
    candidate_texts = with_spans(texts, spans).filter(F.col("spans").isNotNull())
    return materialize_and_cleanup(
        map_batches(
            candidate_texts, extract_passages, "doc long, start long, text binary"
        )
    )
