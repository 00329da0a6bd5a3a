"""Test chunked BPE encoding against tiktoken and check encode/decode round trips."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tallyhouse.llm.bpe import decode_ids, encode_pieces, encode_texts
from tallyhouse.llm.byte_pairs import Vocabulary
from tallyhouse.llm.pre_tokens import SPLIT_PATTERN
from tallyhouse.llm.settings import BPE_RANKS
from tallyhouse.llm.vocabularies import parse_ranks, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "r",
    "e",
    "the",
    " ",
    "  ",
    "\n",
    "\x1f",
    " ",
    "7",
    "!",
    "🙂",
]
# A letter and a digit added to Unicode after the vocabulary's character classes were defined.
EDGE_CASE_FRAGMENTS += ["\U000323b0", "\U00011de0"]


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(Path(vocabulary_path(BPE_RANKS)).read_bytes())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_encoding_matches_reference(spark, reference_encoding, rows, **chunk_options):
    path = vocabulary_path(BPE_RANKS)
    result_df = encode_texts(documents(spark, rows), path, **chunk_options)
    actual = result_df.withColumn(
        "decoded", decode_ids(spark, "token_ids", path)
    ).collect()
    assert_passed_through(result_df, actual, "n_tokens")
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        rows, key=repr
    )
    for row in actual:
        assert row.token_ids == reference_encoding.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )


def test_encodes_edge_case_and_very_long_texts(spark, library):
    long_texts = [
        generate_text(random.Random(1), 40_000),
        "a" * 70_000,
        " " * 70_000 + "b",
        "a🙂" * 20_000,
    ]
    assert_encoding_matches_reference(
        spark,
        library,
        list(enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>", *long_texts])),
    )


@pytest.mark.parametrize("chunk, overlap", [(4, 4), (13, 7)])
def test_handles_arbitrary_chunk_boundaries_and_duplicate_ids(
    spark, library, chunk, overlap
):
    rng = random.Random(chunk)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(60)))
        for _ in range(400)
    ]
    rows = [(rng.choice([None, 1, 2]), text) for text in texts]
    assert_encoding_matches_reference(
        spark, library, rows + rows[:9], chunk=chunk, overlap=overlap
    )


def test_handles_empty_input(spark, library):
    assert_encoding_matches_reference(spark, library, [])


def test_unknown_ids_decode_to_null(spark, library):
    id_lists = [library.encode_ordinary("né"), [], None, [1, 50_256], [-1], [None]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = ids_df.select(
        decode_ids(spark, "ids", vocabulary_path(BPE_RANKS))
    ).collect()
    assert [row[0] for row in decoded] == ["né".encode(), b"", None, None, None, None]


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@examples(deadline=None)
@given(st.lists(st.text("aabehté", max_size=80) | st.text("ab e'\n"), max_size=4))
def test_merges_match_tiktoken_for_short_and_long_words(vocabulary, library, texts):
    actual = encode_pieces(pa.array(texts, pa.string()), vocabulary)
    assert actual.to_pylist() == library.encode_ordinary_batch(texts)


def test_pre_tokenization_matches_tiktoken_for_every_code_point(vocabulary, library):
    # "'s" stays intact after a letter or digit, while a symbol is grouped with the apostrophe.
    code_points = [code for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    blocks = [
        code_points[start : start + 4096] for start in range(0, len(code_points), 4096)
    ]
    for text in ("".join(f"{chr(code)}'s " for code in block) for block in blocks):
        actual = encode_pieces(pa.array([text]), vocabulary)
        assert actual.flatten().to_numpy().tolist() == library.encode_ordinary(text)
