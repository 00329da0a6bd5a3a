"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import jaccard
from tallyhouse.llm.units import WORD_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    replace_random_words,
    generate_text,
    words,
)


def shingles(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(WORD_PATTERN, lowercased)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_clusters(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2):
        if x and labels[i] != labels[j] and 100 * len(x & y) >= 75 * len(x | y):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return Counter(
        (
            doc_id,
            len(shingle_sets[i]),
            rows[labels[i]][0],
            labels.count(labels[i]),
            labels[i] == i,
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def assert_clusters_match(spark, rows):
    result_df = jaccard.cluster_near_duplicates(documents(spark, rows))
    actual = result_df.collect()
    assert_passed_through(result_df, actual)
    assert brute_force_clusters(rows) == Counter(
        (r.doc_id, r.n_shingles, r.component_id, r.component_size, r.is_representative)
        for r in actual
    )
    return actual


def test_handles_large_clusters_transitive_matches_and_threshold_boundary(
    spark, monkeypatch
):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 9000)
    chain_words = words(rng, 300)
    unique_words = [f"w{i}" for i in range(84)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "ONE",
            "É",
            "é",
            "a b c d",
            "a b c d e",
            "a  B\tc\nd e",
            "la " * 50,
            "la " * 7,
        ],
        *[replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(200)],
        *[f"{generate_text(rng, rng.randint(1, 25))} {passage}" for _ in range(60)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)],
        *[long_text, replace_random_words(rng, long_text, 100)],
        # Sharing 60 of 80 shingles exactly meets the similarity threshold; 59 falls below it.
        *[
            " ".join(unique_words),
            " ".join(unique_words[:64]),
            " ".join(unique_words[21:]),
        ],
    ]
    rng.shuffle(texts)

    candidate_pairs = []
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        candidate_pairs.extend(pairs_df.collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    actual = assert_clusters_match(spark, list(enumerate(texts, start=-5)))
    assert max(row.component_size for row in actual) > 150
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 3 * len(texts)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = random.Random(4)
    original = generate_text(rng, 120)
    texts = [
        original,
        *[replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(30)],
        None,
        "",
    ]
    expected = {
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(map(shingles, texts)), 2)
        if x and 100 * len(x & y) >= 75 * len(x | y)
    }
    docs_df = documents(spark, [*enumerate(texts), (99, texts[7])])
    assert sorted(jaccard.find_similar_pairs(docs_df).collect()) == sorted(
        {*expected, (7, 99, 1.0)}
    )


def test_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    text_a = generate_text(random.Random(1), 40)
    text_b = generate_text(random.Random(2), 40)
    rows = [
        (4, text_a),
        (4, text_a),
        (4, text_b),
        (None, text_b),
        (None, "x"),
        (None, None),
    ]
    assert_clusters_match(spark, rows)


def test_handles_empty_input(spark):
    assert_clusters_match(spark, [])


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_suffix_bound_never_underestimates_overlap(x, y):
    bound = jaccard.overlap_upper_bound(np.array(sorted(x)), np.array(sorted(y)))
    assert len(x & y) <= bound <= min(len(x), len(y))
