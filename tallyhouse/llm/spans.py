"""Join byte or word spans to their documents and remove them from the text."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    changes,
    to_list_array,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    to_struct_array,
)
from tallyhouse.llm.frames import make_text_udf, text_or_empty
from tallyhouse.llm.units import Units

_REMOVAL_SCHEMA = "n_units long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` array of (``start``, ``length``) to each ``doc``, or null if it has none."""
    span_list = F.collect_list(F.struct("start", "length")).alias("spans")
    # A shuffle hash join streams the texts, whereas a sort-merge join would have to sort them.
    return documents.join(
        spans.groupBy("doc").agg(span_list).hint("shuffle_hash"), "doc", "left"
    )


def merge_spans(
    units: Units, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's overlapping or adjacent spans into (row, start, end) in batch offsets."""
    rows = group_indices(pc.list_value_length(spans).fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    starts = units.offsets[rows] + flat_spans.field("start").to_numpy()
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(
        (starts + flat_spans.field("length").to_numpy())[order]
    )
    starts = starts[order]
    is_new_span = changes(rows)
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return rows[is_new_span], starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def remove_spans(
    documents: DataFrame, spans: DataFrame, view: type[Units]
) -> DataFrame:
    """Remove spans from keyed documents and return the result in the struct column ``cut``.

    The struct holds ``n_units``, ``n_removed``, the merged ``spans`` that were removed and the
    ``kept`` bytes. Removing a word also removes its trailing whitespace.
    """
    remove_udf = make_text_udf(partial(_remove_batch_spans, view), _REMOVAL_SCHEMA)
    text = text_or_empty("row.text").cast("binary")
    return with_spans(documents, spans).select(
        "row", remove_udf(text, "spans").alias("cut")
    )


def _remove_batch_spans(
    view: type[Units], texts: pa.Array, spans: pa.ListArray
) -> pa.StructArray:
    units = view(texts)
    rows, starts, ends = merge_spans(units, spans)
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    byte_starts = units.byte_positions(rows, starts)
    n_bytes = units.byte_positions(rows, ends) - byte_starts
    kept_bytes = np.delete(units.data, concat_ranges(byte_starts, n_bytes))
    removed_spans = to_struct_array(
        start=starts - units.offsets[rows], end=ends - units.offsets[rows]
    )
    return to_struct_array(
        n_units=np.diff(units.offsets),
        n_removed=np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        spans=to_list_array(removed_spans, span_offsets),
        kept=to_binary_array(
            kept_bytes, units.byte_offsets - counts_to_offsets(n_bytes)[span_offsets]
        ),
    )
