"""Deduplicate passages across documents using super-k-mer partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    compute_with_cleanup,
    add_doc_key,
    select_texts,
    unpack_documents,
)
from tallyhouse.llm.minimisers import Windows, candidate_passages
from tallyhouse.llm.spans import remove_spans
from tallyhouse.llm.super_kmers import find_repeated_windows
from tallyhouse.llm.units import Words


def remove_duplicate_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word indices, end exclusive) and
    ``kept_text``, which preserves the spacing of the remaining words. Words are matched exactly
    against the original input. Passages that repeat only within one document are kept.

    Nothing is removed from texts that are null, empty or shorter than ``window``; null texts are
    returned as empty strings. Rows with the same ``doc_id`` are ordered by text, and one copy of a
    duplicated row is kept intact. Null ids sort last. Other columns pass through unless their names
    collide with an output column. Empty input produces an empty result.
    """
    documents = add_doc_key(docs)
    spans = compute_with_cleanup(_find_duplicate_spans, select_texts(documents), window)
    return unpack_documents(
        remove_spans(documents, spans, Words),
        n_words=F.col("cut.n_units"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.col("cut.spans"),
        kept_text=F.col("cut.kept").cast("string"),
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    # Longer seeds prune more of the corpus; shorter seeds pack more windows into each super-k-mer.
    prefilter_windows = Windows(Words, window, seed=max(1, window // 2))
    packing_windows = Windows(Words, window, seed=max(1, window // 3))
    repeats = find_repeated_windows(
        candidate_passages(texts, prefilter_windows), packing_windows
    )
    return packing_windows.covered(repeats.filter(F.col("first_doc") < F.col("doc")))
