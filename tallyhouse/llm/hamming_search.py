"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is split into m 16-bit segments, with one hash table of all codes per segment. Two codes
with Hamming distance below m (r + 1) differ by at most r bits in some segment. Each iteration
therefore widens the search radius by one bit and verifies the candidates. A query is complete once
its k-th distance is below that bound (Norouzi, Punjani and Fleet, CVPR 2012).

The hash tables are partitioned into cells by the segment's leading bits. Queries are shuffled in
blocks, and only to cells within the search radius.
"""

import math
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_offsets, group_indices, concat_ranges
from tallyhouse.llm.frames import Batches, map_batches, materialize_and_cleanup
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.sets import union_all

SEGMENT_BITS = 16

# Radii up to this value need so few lookups that the first iteration covers them all.
_INITIAL_RADIUS = 2
_QUERIES_PER_BLOCK = 4_096


def sign_code(vector: Column | str) -> Column:
    """Binarize a vector into packed segments, setting one bit for each positive component.

    Returns null for a null or empty vector.
    """
    size = F.array_size(vector)

    def encode_segment(start: Column) -> Column:
        bits = F.transform(
            F.slice(vector, start, SEGMENT_BITS),
            lambda value, bit: F.when(
                (value > 0) & ~F.isnan(value), F.pow(2, bit)
            ).otherwise(0),
        )
        return F.aggregate(bits, F.lit(0.0), lambda acc, bit: acc + bit).cast("int")

    return F.when(
        size > 0,
        F.transform(F.sequence(F.lit(1), size, F.lit(SEGMENT_BITS)), encode_segment),
    )


def nearest_codes(
    items: DataFrame, queries: DataFrame, k: int = 10, cell_rows: int = 16_384
) -> DataFrame:
    """Return each query's ``k`` nearest items as ``query_id``, ``rank``, ``item_id``, ``distance``.

    Both inputs need an integer ``id`` and a ``code`` in :func:`sign_code` format. Ranks start at 1,
    and ties in Hamming distance go to the smaller id. A query that is also an item matches itself.

    Rows with a null id or code are dropped, rows are deduplicated, and other columns are ignored.
    Shorter codes are zero-padded. If there are fewer than ``k`` items, all are returned for each
    query. If either input is empty, the result is empty.
    """
    items, queries = [
        df.select(F.col("id").cast("long"), "code").dropna() for df in (items, queries)
    ]
    n_segments = items.union(queries).agg(F.max(F.size("code"))).first()[0] or 1
    padded_code = F.array(
        *[F.coalesce(F.get("code", index), F.lit(0)) for index in range(n_segments)]
    )
    items, queries = [
        df.withColumn("code", padded_code).distinct() for df in (items, queries)
    ]

    # Among items with the same code, only the k smallest ids can appear in any query's top k.
    items, queries = materialize_and_cleanup(
        _top_k_per_key(items, "code", ["id"], k)
    ), materialize_and_cleanup(queries)
    k = min(k, n_items := items.count())
    cell_bits = min(math.ceil(math.log2(max(n_items / cell_rows, 1))), SEGMENT_BITS)
    cells = _build_cells(items, cell_bits, cell_rows)

    empty_neighbours = F.array().cast("array<struct<distance:int,id:long>>")
    active = queries.select("code").distinct().withColumn("found", empty_neighbours)
    finished = [active.limit(0)]
    radii = range(_INITIAL_RADIUS + 1)
    while k and (n_active := active.count()):
        blocks = _build_query_blocks(
            active, cell_bits, radii[-1], math.ceil(n_active / _QUERIES_PER_BLOCK)
        )
        search = partial(_search, k, cell_bits, radii)
        block_cell_pairs = skew_join(blocks, cells, ["segment", "cell"])
        candidates = map_batches(
            block_cell_pairs, search, "code array<int>, distance int, id long"
        )
        top_k = _top_k_per_key(
            active.select("code", F.inline("found")).union(candidates),
            "code",
            candidates.columns,
            k,
        )
        neighbours = F.sort_array(F.collect_list(F.struct("distance", "id"))).alias(
            "found"
        )
        state = materialize_and_cleanup(
            active.select("code").join(
                top_k.groupBy("code").agg(neighbours), "code", "left"
            )
        )

        is_finished = (
            F.get("found", k - 1)["distance"] < n_segments * radii.stop
        ).eqNullSafe(True)
        finished.append(state.filter(is_finished))
        active = state.filter(~is_finished)
        radii = range(radii.stop, radii.stop + 1)

    results = skew_join(queries, union_all(finished), "code").select(
        "id", F.posexplode("found")
    )
    return results.selectExpr(
        "id AS query_id", "pos + 1 AS rank", "col.id item_id", "col.distance"
    )


def _top_k_per_key(df: DataFrame, key: str, order_by: list[str], k: int) -> DataFrame:
    """Return the top ``k`` rows per key. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k).drop("rank")


def _build_cells(items: DataFrame, cell_bits: int, cell_rows: int) -> DataFrame:
    """Group ``items`` by hash table cell, splitting large cells into rows of about ``cell_rows`` items."""
    entries = _explode_segments(items, cell_bits)
    salt_counts = entries.groupBy("segment", "cell").agg(
        F.ceil(F.count("*") / cell_rows).alias("parts")
    )
    salt = F.pmod(F.xxhash64("id", "code"), "parts").alias("part")
    grouped = skew_join(entries, salt_counts, ["segment", "cell"]).groupBy(
        "segment", "cell", salt
    )
    return materialize_and_cleanup(
        grouped.agg(F.collect_list(F.struct("id", "code")).alias("items")).drop("part")
    )


def _build_query_blocks(
    active: DataFrame, cell_bits: int, radius: int, n_blocks: int
) -> DataFrame:
    """Group ``queries`` and their current distances into blocks for each cell within ``radius``."""
    flip_masks = F.expr(
        f"array({', '.join(map(str, _bit_flip_masks(cell_bits, 0, radius + 1)))})"
    )
    probes = _explode_segments(active, cell_bits).withColumn(
        "flip", F.explode(flip_masks)
    )
    cell = F.col("cell").bitwiseXOR(F.col("flip")).alias("cell")
    grouped = probes.groupBy(
        "segment", cell, F.pmod(F.xxhash64("code"), n_blocks).alias("block")
    )
    return grouped.agg(
        F.collect_list(F.struct("code", "found.distance")).alias("queries")
    )


def _explode_segments(df: DataFrame, cell_bits: int) -> DataFrame:
    prefixes = F.transform(
        "code", lambda value: F.shiftright(value, SEGMENT_BITS - cell_bits)
    )
    return df.select("*", F.posexplode(prefixes).alias("segment", "cell"))


def _search(k: int, cell_bits: int, radii: range, batches: Batches) -> Batches:
    """Yield the new top-k candidates at ``radii`` for each pair of cell and query block."""
    for pair in (row for batch in batches for row in batch.to_struct_array()):
        cell = _Cell(
            pair["segment"].as_py(), SEGMENT_BITS - cell_bits, pair["items"].values
        )
        codes, best_distances = pair["queries"].values.flatten()
        max_distances = [
            dists[-1] if dists and len(dists) == k else math.inf
            for dists in best_distances.to_pylist()
        ]
        hits = [
            cell.nearest(*query, radii, k)
            for query in zip(_to_matrix(codes), max_distances)
        ]
        distances, ids = zip(*hits)
        yield pa.record_batch(
            {
                "code": codes.take(group_indices([len(hit_ids) for hit_ids in ids])),
                "distance": np.concatenate(distances),
                "id": np.concatenate(ids),
            }
        )


class _Cell:
    """Hash table partition of items sharing a segment prefix, indexed by the remaining ``bits``."""

    def __init__(self, segment: int, bits: int, items: pa.StructArray) -> None:
        codes = _to_matrix(items.field("code"))
        order = np.argsort(codes[:, segment])
        self.segment = segment
        self.bits = bits
        self.leading = int(codes[0, segment]) >> bits
        self.codes = codes[order]
        self.ids = items.field("id").to_numpy()[order]
        self.sizes = np.bincount(codes[:, segment] % 2**bits, minlength=2**bits)
        self.starts = counts_to_offsets(self.sizes)

    def nearest(
        self, code: np.ndarray, max_distance: float, radii: range, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and ids of the ``k`` nearest items within ``max_distance``.

        Only items whose distance on this cell's segment is in ``radii`` are considered.
        """
        prefix, suffix = divmod(int(code[self.segment]), 2**self.bits)
        prefix_distance = (prefix ^ self.leading).bit_count()
        buckets = suffix ^ _bit_flip_masks(
            self.bits, radii.start - prefix_distance, radii.stop - prefix_distance
        )
        rows = concat_ranges(self.starts[buckets], self.sizes[buckets])
        segment_distances = np.bitwise_count(self.codes[rows] ^ code)
        distances = segment_distances.sum(axis=1, dtype=np.int32)
        # To avoid duplicates, emit an item only from its closest segment (the first one on ties).
        is_candidate = (distances <= max_distance) & (
            segment_distances.argmin(axis=1) == self.segment
        )
        distances = distances[is_candidate]
        ids = self.ids[rows[is_candidate]]
        top_k = np.lexsort((ids, distances))[:k]
        return distances[top_k], ids[top_k]


@cache
def _bit_flip_masks(bits: int, at_least: int, below: int) -> np.ndarray:
    """Return all masks of width ``bits`` with a popcount in ``[at_least, below)``."""
    popcounts = np.bitwise_count(np.arange(2**bits)).astype(int)
    return np.flatnonzero((at_least <= popcounts) & (popcounts < below))


def _to_matrix(codes: pa.ListArray) -> np.ndarray:
    return codes.flatten().to_numpy().reshape(len(codes), -1)
