"""Near-duplicate document clustering using an n-gram Jaccard similarity join with prefix filtering.

Shingles are sorted by ascending document frequency. Two sets that meet the threshold must share one
of their first few shingles (the prefix), so only prefixes are joined. Length, positional and suffix
filters prune the candidate pairs, and each remaining pair is verified once (Xiao et al., WWW 2008).

A million near duplicates would still produce half a trillion pairs. To avoid that, documents that
share a hot shingle are first compared only with a pivot document, which merges most of them into
one cluster. After that, only documents in different clusters are paired. No edge that could change
a cluster is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    changes,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    slice_batches,
    sort_segments,
    window_hashes,
)
from tallyhouse.llm.fingerprints import Entries, find_duplicate_fingerprints
from tallyhouse.llm.frames import (
    Batches,
    compute_with_cleanup,
    add_doc_key,
    make_text_udf,
    materialize_and_cleanup,
    select_texts,
    unpack_documents,
)
from tallyhouse.llm.units import Words
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.sets import union_all

# A shingle is hot if it can link documents from more than this many clusters.
_HOT_TOKEN_CLASS_THRESHOLD = 8
_SUFFIX_SPLITS = 3


def cluster_near_duplicates(
    docs: DataFrame, n: int = 5, percent: int = 75
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``component_size`` and ``is_representative``.

    A document's shingle set holds its distinct ``n``-word sequences after ASCII lowercasing; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``percent``. In each connected component, the document with the smallest ``doc_id`` is the
    representative and provides the component id. Shingles are compared by hashes of at least 56 bits.

    Texts that are null or have no words never match. Duplicate rows are clustered together, with
    one as the representative. Rows that share an id are ordered by text, and null ids sort last.
    Other columns pass through unless they collide with an output column. Empty input returns an
    empty result.
    """
    documents = add_doc_key(docs)
    members = compute_with_cleanup(
        _assign_clusters, select_texts(documents), n, percent
    )
    ids = documents.select(F.col("doc").alias("class"), "row.doc_id")
    clusters = members.groupBy("class").count().join(ids, "class")
    return unpack_documents(
        documents.join(
            skew_join(members, clusters, "class").hint("shuffle_hash"), "doc"
        ),
        n_shingles=F.col("size"),
        component_id=F.col("doc_id"),
        component_size=F.col("count"),
        is_representative=F.col("doc") == F.col("class"),
    )


def find_similar_pairs(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Return similar pairs as ``doc_id_a``, the later ``doc_id_b`` and their ``jaccard`` similarity.

    Among documents with identical sets, the first is paired with each of the others and represents
    them in all other pairs. Every match between distinct sets is listed, so m near duplicates can
    produce m^2 / 2 rows; :func:`cluster_near_duplicates` avoids that cost. Nulls and duplicates are
    handled as in that function, and other columns are ignored.
    """
    documents = add_doc_key(docs)
    _, duplicates, distinct_sets = _build_shingle_sets(
        select_texts(documents), n, percent
    )
    entries = _prefix_entries(distinct_sets, percent)
    verified = _verified(
        _cross_cluster_pairs(entries, _aggregate_cell_bounds(entries)),
        distinct_sets,
        percent,
    )
    pairs = (
        verified["a", "b", "jaccard"]
        .dropna()
        .union(duplicates.selectExpr("original", "doc", "1D"))
    )
    for side in ("a", "b"):
        ids = documents.select("doc", "row.doc_id").toDF(side, f"doc_id_{side}")
        pairs = skew_join(pairs, ids, side)
    return pairs.select("doc_id_a", "doc_id_b", "jaccard")


def shingle_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct shingle in each text."""
    words = Words(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
    lengths = np.diff(words.offsets)
    padded_offsets = counts_to_offsets(np.maximum(lengths, n))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()

    counts = np.maximum(lengths - n + 1, lengths > 0)
    hashes = window_hashes(padded, n)[concat_ranges(padded_offsets[:-1], counts)].view(
        np.int64
    )
    sort_segments(hashes, counts_to_offsets(counts))
    is_distinct = changes(rows := group_indices(counts), hashes)
    return rows[is_distinct], hashes[is_distinct]


def overlap_upper_bound(
    x: np.ndarray, y: np.ndarray, splits: int = _SUFFIX_SPLITS
) -> int:
    """Return an upper bound on the overlap of two sorted sets by recursively splitting on pivots."""
    if not (splits and len(x) and len(y)):
        return min(len(x), len(y))
    mid = len(x) // 2
    lo = y.searchsorted(x[mid])
    hi = y.searchsorted(x[mid], "right")
    left_bound = overlap_upper_bound(x[:mid], y[:lo], splits - 1)
    return left_bound + hi - lo + overlap_upper_bound(x[mid + 1 :], y[hi:], splits - 1)


def _assign_clusters(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Return each ``doc`` with its shingle set ``size`` and its cluster (``class``)."""
    sets, duplicates, distinct_sets = _build_shingle_sets(texts, n, percent)
    members = sets.join(duplicates, "doc", "left")
    members = members.select(
        "doc", "size", F.coalesce("original", "doc").alias("class")
    )
    for merges in _iter_cluster_merges(distinct_sets, percent):
        members = _relabel_clusters(members, merges)
    return members


def _build_shingle_sets(
    texts: DataFrame, n: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize all sets, the duplicates, and the distinct sets that share enough to match."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity is a percentage above 0")
    sets = compute_with_cleanup(_build_ordered_sets, texts, n)
    candidates = sets.filter(
        100 * F.array_size("tokens").cast("long") >= percent * F.col("size")
    )
    duplicates = _find_duplicate_sets(candidates)
    return (
        sets,
        duplicates,
        materialize_and_cleanup(candidates.join(duplicates, "doc", "left_anti")),
    )


def _build_ordered_sets(texts: DataFrame, n: int) -> DataFrame:
    """Return each ``doc`` with its set ``size`` and its shared shingles as sorted ``tokens``.

    A token's top byte increases with its document frequency. Shingles unique to one document would
    sort first and can never match, so they are only counted.
    """

    def iter_entries(batches: Batches) -> Iterator[Entries]:
        for batch in slice_batches(batches):
            rows, hashes = shingle_hashes(batch["text"], n)
            yield {"fingerprint": hashes, "doc": batch["doc"].to_numpy()[rows]}

    def count_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(np.bincount(shingle_hashes(batch, n)[0], minlength=len(batch)))

    shared_shingles = materialize_and_cleanup(
        find_duplicate_fingerprints(texts, iter_entries, {"doc": "long"})
    )
    frequencies = shared_shingles.groupBy("fingerprint").agg(
        F.sum(F.size("doc")).alias("frequency")
    )
    frequency_bucket = F.least(F.floor(4 * F.log2("frequency")), F.lit(127))
    token = F.shiftleft(frequency_bucket, 56) + F.shiftrightunsigned("fingerprint", 8)
    postings = skew_join(shared_shingles, frequencies, "fingerprint").withColumn(
        "token", token
    )
    postings = postings.select(F.explode("doc").alias("doc"), "token").repartition(
        "doc"
    )
    tokens = postings.groupBy("doc").agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    )
    sizes = texts.select(
        "doc", make_text_udf(count_shingles, "long")("text").alias("size")
    )
    return sizes.join(tokens, "doc", "left")


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return each ``doc`` whose set duplicates that of an earlier document, the ``original``."""
    digest = F.struct(F.xxhash64("tokens"), F.hash("tokens"), "size").alias("digest")
    digests = sets.filter(F.size("tokens") == F.col("size")).select("doc", digest)
    originals = digests.groupBy("digest").agg(F.min("doc").alias("original"))
    return materialize_and_cleanup(
        skew_join(digests, originals, "digest").filter("doc > original").drop("digest")
    )


def _iter_cluster_merges(sets: DataFrame, percent: int) -> Iterator[DataFrame]:
    """Yield a mapping from cluster (``node``) to ``component`` for each pass that finds edges."""
    entries = _prefix_entries(sets, percent)
    checked_pairs = []
    n_edges = None
    while True:
        cell_bounds = _aggregate_cell_bounds(entries)
        hot_tokens = (
            cell_bounds.groupBy("token")
            .count()
            .filter(F.col("count") > _HOT_TOKEN_CLASS_THRESHOLD)
        )
        is_last_pass = n_edges == 0 or hot_tokens.count() == 0
        if is_last_pass:
            pairs = _cross_cluster_pairs(entries, cell_bounds)
        else:
            pairs, entries = _pairs_with_pivots(entries)
        if checked_pairs:
            pairs = pairs.join(union_all(checked_pairs), ["a", "b"], "left_anti")
        checked_pairs.append(materialize_and_cleanup(_verified(pairs, sets, percent)))

        edges = checked_pairs[-1].dropna(subset="jaccard").select("classes.*")
        if n_edges := edges.count():
            merges = materialize_and_cleanup(
                connected_components(edges).select("node", "component")
            )
            entries = _relabel_clusters(entries, merges)
            yield merges
        if is_last_pass:
            return
        entries = materialize_and_cleanup(_unresolved_entries(entries))


def _prefix_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and prefix ``token``.

    If that token is the first one two sets share, their overlap is at most the number of tokens
    from that position on. ``room`` is the largest size the other set can have for that overlap to
    meet the threshold.
    """
    min_overlap = f"({percent} * size + 99) DIV 100"
    prefix = F.expr(f"slice(tokens, 1, int(size(tokens) - {min_overlap} + 1))")
    prefixes = sets.select(
        "doc", "size", F.size("tokens").alias("shared"), prefix.alias("prefix")
    )
    max_match_size = (
        f"bigint(shared - place) * {100 + percent} DIV {percent} - size AS room"
    )
    entries = prefixes.select("*", F.posexplode("prefix").alias("place", "token"))
    return entries.selectExpr("token", "doc AS class", "doc", "size", max_match_size)


def _aggregate_cell_bounds(entries: DataFrame) -> DataFrame:
    """Aggregate bounds per token and cluster over entries that can be the smaller side of a pair."""
    bounds = [F.min("size").alias("size"), F.max("room").alias("room")]
    return entries.filter("size <= room").groupBy("token", "class").agg(*bounds)


def _pairs_with_pivots(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs with each token's pivot, and the non-pivot entries.

    The pivot is the entry with the largest ``room - size``.
    """
    pivot_rank = F.struct(F.col("size") - F.col("room"), "class", "doc", "size", "room")
    pivots = entries.groupBy("token").agg(F.min(pivot_rank).alias("other"))
    candidates = materialize_and_cleanup(
        skew_join(entries, pivots, "token").filter("doc != other.doc")
    )
    return _distinct_pairs(_filter_candidates(candidates)), candidates.drop("other")


def _cross_cluster_pairs(entries: DataFrame, cell_bounds: DataFrame) -> DataFrame:
    """Return all pairs that pass the filters, pruning on cluster bounds before joining members."""
    cluster_bounds = cell_bounds.select(
        "token", F.struct("class", "size", "room").alias("other")
    )
    candidates = _filter_candidates(skew_join(entries, cluster_bounds, "token")).filter(
        "other.size <= size"
    )
    candidates = candidates.withColumn("target", F.col("other.class")).drop("other")
    members = entries.filter("size <= room").select(
        "token", F.col("class").alias("target"), F.struct("*").alias("other")
    )
    return _distinct_pairs(
        _filter_candidates(skew_join(candidates, members, ["token", "target"]))
    )


def _filter_candidates(candidates: DataFrame) -> DataFrame:
    """Keep cross-cluster candidates that pass the length and positional filters.

    Each set's ``size`` must be at most the other's ``room``. At a set's first token, ``room`` is its
    size divided by the threshold, which is the length filter.
    """
    return candidates.filter(
        "class != other.class AND size <= other.room AND other.size <= room"
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    """Return deduplicated pairs (``a``, ``b``) with the clusters (``classes``) a match would merge."""

    def sort_pair(name: str) -> list[Column]:
        columns = name, f"other.{name}"
        return [F.least(*columns).alias("a"), F.greatest(*columns).alias("b")]

    return candidates.select(
        *sort_pair("doc"), F.struct(*sort_pair("class")).alias("classes")
    ).distinct()


def _unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries whose token still spans more than one cluster."""
    token_flags = entries.groupBy("token").agg(
        (F.min("class") < F.max("class")).alias("mixed")
    )
    return skew_join(entries, token_flags.filter("mixed"), "token", "left_semi")


def _relabel_clusters(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each ``class`` with the component it was merged into, if any."""
    joined = skew_join(df, merges.withColumnRenamed("node", "class"), "class", "left")
    return joined.withColumn("class", F.coalesce("component", "class")).drop(
        "component"
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return each pair with its ``jaccard`` similarity, which is null if below the threshold."""
    for side in ("a", "b"):
        side_sets = sets.select("doc", "size", "tokens").toDF(
            side, f"size_{side}", f"tokens_{side}"
        )
        pairs = skew_join(pairs, side_sets, side)
    jaccard_udf = make_text_udf(partial(_jaccard_similarities, percent), "double")
    jaccard = jaccard_udf("tokens_a", "tokens_b", F.col("size_a") + F.col("size_b"))
    return pairs.select("a", "b", "classes", jaccard.alias("jaccard"))


def _jaccard_similarities(
    percent: int, ones: pa.ListArray, others: pa.ListArray, total_sizes: pa.Array
) -> pa.Array:
    def compute_similarity(x: np.ndarray, y: np.ndarray, total: int) -> float | None:
        min_overlap = -(-percent * total // (100 + percent))
        # Intersect the prefixes first. Skip the much longer suffixes if they can't reach min_overlap.
        end_x = len(x) - min_overlap + 1
        end_y = y.searchsorted(x[end_x - 1], "right")
        overlap = len(np.intersect1d(x[:end_x], y[:end_y], assume_unique=True))
        x, y = x[end_x:], y[end_y:]
        if overlap + overlap_upper_bound(x, y) < min_overlap:
            return None
        overlap += len(np.intersect1d(x, y, assume_unique=True))
        return overlap / (total - overlap) if overlap >= min_overlap else None

    rows = zip(ones, others, total_sizes.to_pylist())
    similarities = [
        compute_similarity(x.values.to_numpy(), y.values.to_numpy(), total)
        for x, y, total in rows
    ]
    return pa.array(similarities, pa.float64())
