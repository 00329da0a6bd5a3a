"""Byte-level BPE encoding in overlapping chunks, and decoding.

Merges never cross pre-token boundaries, but those boundaries depend on the preceding text. Long
texts are therefore split into overlapping chunks and pre-tokenized in parallel. Once adjacent
chunks agree on a boundary in their overlap, they agree on all later ones. The chunks are
reassembled into pieces at these shared boundaries, and the pieces are encoded in parallel. Adjacent
chunks with no shared boundary, such as those inside a very long word, stay in the same piece. The
token ids are always identical to those from encoding the text in a single pass.
"""

from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, to_list_array, counts_to_offsets
from tallyhouse.llm.byte_pairs import Vocabulary
from tallyhouse.llm.frames import (
    add_doc_key,
    make_text_udf,
    text_or_empty,
    unpack_documents,
)
from tallyhouse.llm.pre_tokens import pre_tokenize
from tallyhouse.llm.vocabularies import parse_ranks, broadcast_vocabulary

# The split pattern looks ahead at most two characters past a match, and a scan that starts inside
# a pre-token resynchronizes after three characters.
_LOOKAHEAD_CHARS = 2


def encode_texts(
    docs: DataFrame, ranks_path: str, chunk: int = 32_768, overlap: int = 256
) -> DataFrame:
    """Encode texts with a rank file, adding ``token_ids`` (no special tokens) and ``n_tokens``.

    ``chunk`` and ``overlap`` are measured in characters and do not affect the result. Texts that
    fit in one chunk are encoded without a shuffle.

    Null or empty texts produce no tokens. Every row is encoded, including duplicates and rows with
    a null or non-unique ``doc_id``. Other columns pass through unless an output column has the same
    name. An empty input produces an empty result.
    """
    if not 2 * _LOOKAHEAD_CHARS <= overlap <= chunk:
        raise ValueError(
            f"The overlap must lie between {2 * _LOOKAHEAD_CHARS} and the chunk size"
        )
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)
    encode = make_text_udf(
        lambda texts: encode_pieces(texts, _load_vocabulary(ranks.value)), "array<int>"
    )

    text = text_or_empty("text")
    is_long = F.octet_length(text) > chunk
    short_docs = docs.filter(~is_long).select(
        F.struct("*").alias("row"), encode(text).alias("ids")
    )
    long_docs = add_doc_key(docs.filter(is_long))
    pieces = _resolve_overlaps(
        _split_into_chunks(long_docs, chunk, overlap), chunk, overlap
    )
    encoded = pieces.withColumn("ids", encode("text")).groupBy("doc")
    encoded = encoded.agg(F.flatten(_collect_ordered("piece", "ids")).alias("ids"))
    return unpack_documents(
        short_docs.unionByName(long_docs.join(encoded, "doc").drop("doc")),
        token_ids=F.col("ids"),
        n_tokens=F.size("ids").cast("long"),
    )


def decode_ids(spark: SparkSession, ids: Column | str, ranks_path: str) -> Column:
    """Decode token ids to concatenated bytes, or null if the list is null or any id is unknown."""
    ranks = broadcast_vocabulary(spark, ranks_path)

    def decode(id_lists: pa.ListArray) -> pa.Array:
        tokens = _load_vocabulary(ranks.value).tokens
        flat_ids = id_lists.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
        )
        token_bytes = to_list_array(
            tokens.take(pc.if_else(in_vocab, flat_ids, None)), _list_offsets(id_lists)
        )
        return pc.if_else(
            id_lists.is_valid(), pc.binary_join(token_bytes, pa.scalar(b"")), None
        )

    return make_text_udf(decode, "binary")(ids)


def pack_ids(ids: Column | str) -> Column:
    """Pack token ids as little-endian 32-bit integers, the format that training jobs memory-map."""

    def pack(id_lists: pa.ListArray) -> pa.Array:
        return to_binary_array(
            id_lists.flatten().to_numpy().astype("<u4"), _list_offsets(id_lists)
        )

    return make_text_udf(pack, "binary")(ids)


def encode_pieces(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode texts aligned to pre-token boundaries, running BPE once per distinct pre-token."""
    pre_tokens = pre_tokenize(texts)
    dict_encoded = pre_tokens.flatten().view(pa.binary()).dictionary_encode()
    token_ids = vocabulary.encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return to_list_array(
        token_ids.flatten(), _list_offsets(token_ids)[_list_offsets(pre_tokens)]
    )


def find_boundary_candidates(
    pre_tokens: list[str], chunk: int, overlap: int
) -> dict[str, list[int]]:
    """Return the pre-token boundaries in a chunk's two overlaps, relative to each overlap's start.

    Boundaries after whitespace are excluded, because a piece ending there would split differently.
    """
    boundaries = list(accumulate(map(len, pre_tokens)))
    ends = [
        end
        for end, pre_token in zip(boundaries, pre_tokens)
        if not pre_token[-1].isspace()
    ]
    return {
        "head": [end for end in ends if end <= overlap],
        "tail": [
            end - chunk
            for end in ends
            if chunk < end <= boundaries[-1] - _LOOKAHEAD_CHARS
        ],
    }


@lru_cache(maxsize=1)
def _load_vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(parse_ranks(rank_file))


def _split_into_chunks(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Split each text into numbered chunks that extend ``overlap`` characters into the next."""
    parts = F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{chunk}}}+"), 0)

    def append_overlap(part: Column, index: Column) -> Column:
        return F.concat_ws("", part, F.left(F.get("parts", index + 1), F.lit(overlap)))

    chunks = F.posexplode(F.transform("parts", append_overlap)).alias("number", "text")
    chunks_df = docs.select("doc", parts.alias("parts")).select("doc", chunks)
    return chunks_df.repartition("doc", "number")


def _resolve_overlaps(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Reassemble chunks into non-overlapping pieces, each keyed by the index of its first chunk."""

    def find_candidates(texts: pa.Array) -> pa.Array:
        pre_token_lists = (
            row.values.to_numpy(zero_copy_only=False).tolist()
            for row in pre_tokenize(texts)
        )
        candidates = [
            find_boundary_candidates(pre_tokens, chunk, overlap)
            for pre_tokens in pre_token_lists
        ]
        return pa.array(
            candidates, pa.struct(dict.fromkeys(["head", "tail"], pa.list_(pa.int32())))
        )

    boundaries = make_text_udf(find_candidates, "head array<int>, tail array<int>")(
        "text"
    )
    doc_window = Window.partitionBy("doc").orderBy("number")
    shared_boundary = F.array_min(
        F.array_intersect("ends.head", F.lag("ends.tail").over(doc_window))
    )
    with_boundaries = chunks.withColumn("ends", boundaries).withColumn(
        "seam", shared_boundary
    )

    new_piece_id = F.when(F.col("seam").isNotNull(), F.col("number"))
    prev_piece_id = F.max(new_piece_id).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    split_point = F.coalesce("seam", F.lit(chunk))
    before_boundary = F.coalesce("earlier", F.lit(0)), F.left("text", split_point)
    after_boundary = new_piece_id, F.substring(
        "text", split_point + 1, chunk - split_point
    )
    stacked_parts = F.stack(F.lit(2), *before_boundary, *after_boundary).alias(
        "piece", "part"
    )
    parts = (
        with_boundaries.withColumn("earlier", prev_piece_id)
        .select("doc", "number", stacked_parts)
        .dropna()
    )
    text = F.array_join(_collect_ordered("number", "part"), "")
    return (
        parts.repartition("doc", "piece")
        .groupBy("doc", "piece")
        .agg(text.alias("text"))
    )


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _list_offsets(list_array: pa.ListArray) -> np.ndarray:
    return counts_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy())
