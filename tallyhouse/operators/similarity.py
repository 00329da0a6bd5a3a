"""Similarity joins that find texts within edit distance 2 without comparing every pair.

Each text is split into segments. Two edits affect at most two segments, so all the others reappear
in the edited text, with those between the edits shifted by at most one character. Each choice of
two segments to omit therefore gives a signature, and similar texts share at least one. The filter
has no false negatives, and the number of signatures does not depend on text length.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.skew import HotKeys, hot_key_rows
from tallyhouse.session import materialize, get_shuffle_partitions

MAX_EDITS = 2

# (growth, shift): how much longer the edited text may be, and how far the first edit shifts the
# segments between the two edits. Shorter texts are covered by symmetry.
_EDIT_SHAPES = [(0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1)]
_NO_EDIT_SHAPES = [(0, 0)]

# More segments produce more signatures, but each covers more of the text and is more selective. A
# block's segment count increases while its average signature is shared by more than
# ``_LARGE_BLOCK_THRESHOLD`` texts.
_SEGMENT_COUNTS = (3, 5, 8, 13, 21, 34)
_LARGE_BLOCK_THRESHOLD = 32


def find_similar_text_pairs(
    texts: DataFrame, block_keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Find the pairs (``text_a``, ``text_b``) within a block that are one or two ``edits`` apart.

    ``texts`` must contain distinct rows of ``block_keys`` and ``text``. Each pair appears once.
    ``hot`` optionally identifies blocks that are known to be very large.
    """
    # Signatures far outnumber the texts, which Spark cannot tell from the input size. Repartition
    # the texts across all tasks first, and prevent either side from being broadcast.
    segmented = _with_segment_counts(texts, block_keys, hot)
    segmented = segmented.repartition(
        get_shuffle_partitions(texts.sparkSession), *block_keys, "text"
    )
    originals = _generate_signatures(
        segmented, block_keys, _NO_EDIT_SHAPES
    ).withColumnRenamed("text", "text_a")
    edited = _generate_signatures(
        segmented, block_keys, _EDIT_SHAPES
    ).withColumnRenamed("text", "text_b")
    a, b = F.col("text_a"), F.col("text_b")
    candidates = (
        skew_join(edited, originals.hint("merge"), [*block_keys, "signature"])
        .filter((F.length(a) < F.length(b)) | (a < b))
        .select(
            *block_keys,
            "text_a",
            "text_b",
            F.levenshtein(a, b, MAX_EDITS).alias("edits"),
        )
    )
    return candidates.filter(F.col("edits") > 0).distinct()


def find_similar_id_pairs(
    records: DataFrame, block_keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Find the id pairs ``a`` < ``b`` within a block whose texts are at most two ``edits`` apart.

    ``records`` must contain ``block_keys``, ``text`` and an ``id`` that is unique within its block.
    Distinct texts are matched once and then expanded to their ids. The ids are hashed into small
    buckets and the bucket pairs are repartitioned, so even the pairs for a single text are
    distributed across all tasks.
    """
    spark = records.sparkSession
    text_keys = [*block_keys, "text"]
    text_counts = records.groupBy(*text_keys).count()
    exact_matches = text_counts.filter("count > 1").selectExpr(
        *block_keys, "text text_a", "text text_b", "0 edits"
    )
    pairs = find_similar_text_pairs(
        text_counts.drop("count"), block_keys, hot
    ).unionByName(exact_matches)

    n_buckets = F.ceil(F.col("count") / math.isqrt(hot_key_rows(spark)))
    buckets = skew_join(records, text_counts, text_keys).groupBy(
        *text_keys, F.pmod(F.xxhash64("id"), n_buckets)
    )
    buckets = buckets.agg(F.sort_array(F.collect_list("id")).alias("ids")).select(
        *text_keys, "ids"
    )
    for side in ("a", "b"):
        side_buckets = buckets.withColumnsRenamed({"text": f"text_{side}", "ids": side})
        pairs = skew_join(pairs, side_buckets, [*block_keys, f"text_{side}"])
    bucket_pairs = pairs.select("a", "b", "edits").repartition(
        get_shuffle_partitions(spark)
    )
    id_pairs = bucket_pairs.withColumn("a", F.explode("a")).withColumn(
        "b", F.explode("b")
    )
    unique_pairs = id_pairs.filter("edits > 0 OR a < b")
    return unique_pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "edits")


def _with_segment_counts(
    texts: DataFrame, block_keys: Sequence[str], hot: HotKeys | None
) -> DataFrame:
    """Add each block's segment count as ``pieces``, dropping blocks that contain only one text."""
    block_sizes = texts.groupBy(*block_keys).count().filter(F.col("count") > 1)
    initial_counts = block_sizes.withColumn("pieces", F.lit(_SEGMENT_COUNTS[0]))
    segmented = materialize(skew_join(texts, initial_counts, block_keys, hot=hot))
    for current_count, next_count in pairwise(_SEGMENT_COUNTS):
        candidates = segmented.filter(
            (F.col("count") > _LARGE_BLOCK_THRESHOLD)
            & (F.col("pieces") == current_count)
        )
        blocks_to_refine = (
            _generate_signatures(candidates, block_keys, _NO_EDIT_SHAPES)
            .groupBy(*block_keys, "signature")
            .count()
            .groupBy(*block_keys)
            .agg((F.sum(F.pow("count", 2)) / F.sum("count")).alias("sharing"))
            .filter(F.col("sharing") > _LARGE_BLOCK_THRESHOLD)
            .select(*block_keys, F.lit(next_count).alias("finer"))
        )
        if (
            candidates.isEmpty()
            or (blocks_to_refine := materialize(blocks_to_refine)).isEmpty()
        ):
            break
        joined = skew_join(segmented, blocks_to_refine, block_keys, "left", hot=hot)
        segmented = materialize(
            joined.withColumn("pieces", F.coalesce("finer", "pieces")).drop("finer")
        )
    return segmented


def _generate_signatures(
    texts: DataFrame, block_keys: Sequence[str], shapes: list[tuple[int, int]]
) -> DataFrame:
    """Generate the signatures of each text's possible originals under the given edit shapes."""
    first, second, growth, shift = map(F.col, ("first", "second", "growth", "shift"))
    shape_structs = [
        F.struct(F.lit(g).alias("growth"), F.lit(s).alias("shift")) for g, s in shapes
    ]
    length = F.col("length")
    n_segments = F.col("pieces")

    def get_segment_start(index: Column) -> Column:
        return F.floor(length * index / n_segments).cast("int")

    middle_start = get_segment_start(first + 1)
    prefix = F.substr("text", F.lit(1), get_segment_start(first))
    middle = F.substr(
        "text", middle_start + shift + 1, get_segment_start(second) - middle_start
    )
    suffix = F.substr("text", get_segment_start(second + 1) + growth + 1)
    return (
        texts.select("*", F.inline(F.array(*shape_structs)))
        .withColumn("length", F.length("text").cast("bigint") - growth)
        .withColumn(
            "pieces", F.least(n_segments, F.greatest(length, F.lit(_SEGMENT_COUNTS[0])))
        )
        .withColumn("second", F.explode(F.sequence(F.lit(1), n_segments - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(0), second - 1)))
        # Adjacent segments have nothing between them to shift, so one shape per growth is enough.
        .filter((second > first + 1) | (shift == F.floor(growth / 2)))
        .withColumn(
            "signature", F.xxhash64(length, first, second, prefix, middle, suffix)
        )
        .select(*block_keys, "text", "signature")
    )
