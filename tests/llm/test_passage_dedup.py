"""Test byte-level and word-level passage deduplication against brute-force implementations."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tallyhouse.llm.minimisers import Windows
from tallyhouse.llm.substring_dedup import remove_duplicate_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.units import WORD_PATTERN, Bytes, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    replace_random_words,
    generate_text,
)


def make_repetitive_texts() -> list[str | None]:
    rng = random.Random(1)
    passage = generate_text(rng, 70)
    original = generate_text(rng, 400)
    long_text = generate_text(rng, 40_000)
    letters = "".join(rng.choices("abcdefgh", k=399))
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 3,
        *[replace_random_words(rng, original, 5) for _ in range(6)],
        *[
            f"{generate_text(rng, n)} {passage}\n{generate_text(rng, 20 - n)}"
            for n in range(21)
        ],
        passage.replace(" ", "\t \n"),
        f"{long_text} {passage} {long_text[50_000:52_000]}",
        *[
            f"1{letters[:200]}2",
            f"3{letters[:200]}4",
            f"5{letters[200:]}6",
            f"7{letters[200:]}8",
        ],
        *["a" * 200, "b" * 201, "la " * 150, f"{'é' * 120}è", f"{'ü' * 99}ö"],
        *[long_text[:150], long_text[150:300]],
    ]
    rng.shuffle(texts)
    return texts


def find_contiguous_ranges(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def brute_force_byte_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    starts_by_doc = [range(len(text) - length + 1) for text in texts]
    window_counts = Counter(
        text[i : i + length]
        for text, starts in zip(texts, starts_by_doc)
        for i in starts
    )
    for (doc_id, _), text, starts in zip(rows, texts, starts_by_doc):
        removed = {
            i + j
            for i in starts
            if window_counts[text[i : i + length]] > 1
            for j in range(length)
        }
        kept_bytes = bytes(byte for pos, byte in enumerate(text) if pos not in removed)
        yield doc_id, len(text), len(removed), tuple(
            find_contiguous_ranges(removed)
        ), kept_bytes


def brute_force_word_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        words = re.findall(WORD_PATTERN, text or "")
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        seen.update(ngrams)
        kept_words = tuple(word for pos, word in enumerate(words) if pos not in removed)
        yield doc_id, len(words), len(removed), tuple(
            find_contiguous_ranges(removed)
        ), kept_words


def assert_bytes_removed(spark, rows, length=200, **options):
    result_df = remove_repeated_bytes(documents(spark, rows), length, **options)
    actual = result_df.collect()
    assert_passed_through(result_df, actual, "n_removed")
    assert Counter(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.removed_spans)),
            bytes(r.kept_bytes),
        )
        for r in actual
    ) == Counter(brute_force_byte_dedup(rows, length))


def assert_words_removed(spark, rows, window=13):
    result_df = remove_duplicate_passages(documents(spark, rows), window)
    actual = result_df.collect()
    assert_passed_through(result_df, actual, "n_removed")
    assert all(row.kept_text == (row.text or "") for row in actual if not row.n_removed)
    kept_words = [tuple(re.findall(WORD_PATTERN, row.kept_text)) for row in actual]
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            words,
        )
        for row, words in zip(actual, kept_words)
    ) == Counter(brute_force_word_dedup(rows, window))


@pytest.mark.parametrize("assert_removed", [assert_bytes_removed, assert_words_removed])
def test_handles_duplicate_documents_shared_passages_and_edge_cases(
    spark, assert_removed
):
    assert_removed(
        spark, [(n * 2**40 - 7, text) for n, text in enumerate(make_repetitive_texts())]
    )


@pytest.mark.parametrize("assert_removed", [assert_bytes_removed, assert_words_removed])
def test_handles_empty_input(spark, assert_removed):
    assert_removed(spark, [])


def make_random_repeat_docs(separator: str) -> list[tuple]:
    """Generate texts over a two-letter alphabet with overlapping repeats and null or duplicate IDs."""
    rng = random.Random(2)
    texts = [separator.join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    rows = [(rng.choice([None, *range(40)]), text) for text in texts]
    return [*rows, *rows[:4], (None, None)]


def test_byte_dedup_with_multiple_doubling_rounds_and_frequent_minimisers(
    spark, small_hot_keys
):
    assert_bytes_removed(spark, make_random_repeat_docs(""), length=15, first_length=3)


def test_word_dedup_with_frequent_minimisers(spark, small_hot_keys):
    assert_words_removed(spark, make_random_repeat_docs(" "))


@examples(deadline=None)
@given(
    st.lists(st.text("ab \né", max_size=40), max_size=5),
    st.sampled_from([Bytes, Words]),
)
def test_runs_cover_each_window_once_and_equal_windows_share_a_minimiser(
    texts, unit_type
):
    units = unit_type(pa.array(texts, pa.string()))
    minimiser_by_window, actual = {}, []
    for row, start, count, minimiser in zip(*Windows(unit_type, 5, 2).runs(units)):
        windows = [tuple(units.symbols[i : i + 5]) for i in range(start, start + count)]
        assert len(set(windows)) == count
        assert all(
            minimiser_by_window.setdefault(window, minimiser) == minimiser
            for window in windows
        )
        actual += [(row, start - units.offsets[row] + i) for i in range(count)]
    sizes = [
        len(text.encode() if unit_type is Bytes else text.split()) for text in texts
    ]
    assert actual == [
        (row, i) for row, size in enumerate(sizes) for i in range(size - 4)
    ]
