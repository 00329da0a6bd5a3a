"""Test hierarchical token budget allocation against hand-computed results."""

from collections import Counter

import pytest

from tallyhouse.llm.mixing import MixtureLevel, mix_to_weights
from tests.llm.corpus import assert_passed_through, documents

SCHEMA = "doc_id long, text string, lang string, source string"


def test_redistributes_shortfall_to_siblings_before_other_branches(spark):
    doc_counts = {
        ("en", "a1"): 300,
        ("en", "a2"): 5,
        ("de", "a1"): 20,
        ("en", "b1"): 300,
    }
    doc_counts |= {("xx", "b1"): 50, ("en", "c1"): 10}
    leaves = [leaf for leaf, count in doc_counts.items() for _ in range(count)]
    docs_df = documents(
        spark, [(n, "two words", *leaf) for n, leaf in enumerate(leaves)], SCHEMA
    )
    domains = {source: source[0] for _, source in doc_counts}
    levels = [
        MixtureLevel("source", {"a": 2}, groups=domains),
        MixtureLevel("lang", {"xx": 0}),
        MixtureLevel("source"),
    ]
    result_df = mix_to_weights(docs_df, levels, total_tokens=2 * 320, max_epochs=2)
    actual = result_df.collect()
    assert_passed_through(result_df, actual, "n_tokens")

    # Domain c fills only 20 of its 80-document quota, so a gets 200 and b gets 100. Within a,
    # German fills 40 of 100, and within English, a2 fills 10 of 80.
    assert Counter((row.lang, row.source, row.epoch) for row in actual) == {
        ("en", "a1", 0): 150,
        ("en", "b1", 0): 100,
        **{("en", "a2", epoch): 5 for epoch in (0, 1)},
        **{("de", "a1", epoch): 20 for epoch in (0, 1)},
        **{("en", "c1", epoch): 10 for epoch in (0, 1)},
    }
    assert len({(row.doc_id, row.epoch) for row in actual}) == len(actual)


def test_skewed_leaf_sample_is_prefix_of_seeded_epoch_order(spark, small_hot_keys):
    docs_df = documents(
        spark, [(n, "w " * (1 + n % 7), "en", "s") for n in range(70)], SCHEMA
    )

    def collect_sample(share, seed):
        mixed_df = mix_to_weights(
            docs_df,
            [MixtureLevel("source")],
            corpus_share=share,
            max_epochs=2,
            seed=seed,
        )
        return [
            (row.doc_id, row.n_tokens)
            for row in mixed_df.orderBy("epoch", "position").collect()
        ]

    full_sample = collect_sample(5, seed=1)
    partial_sample = collect_sample(1.5, seed=1)
    assert len(full_sample) == 140 and full_sample[:70] != full_sample[70:]
    assert (
        partial_sample
        == full_sample[: len(partial_sample)]
        != collect_sample(1.5, seed=2)
    )
    assert (
        sum(n for _, n in partial_sample[:-1])
        < 1.5 * 280
        <= sum(n for _, n in partial_sample)
    )


def test_handles_edge_case_rows(spark):
    expected = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "w " * 90_000, "en", None),
    ]
    docs_df = documents(
        spark, [*expected, (2, None, "en", "s"), (3, " ", None, "s")], SCHEMA
    )
    actual = mix_to_weights(
        docs_df, [MixtureLevel("lang"), MixtureLevel("source")]
    ).collect()
    assert Counter(tuple(row)[:4] for row in actual) == Counter(expected)


def test_uses_precomputed_token_counts(spark):
    rows = [
        (1, None, "a", 10),
        (2, None, "a", 10),
        (3, None, "b", 1),
        (4, "words", "b", None),
    ]
    docs_df = documents(
        spark, rows, "doc_id long, text string, source string, length int"
    )
    mixed_df = mix_to_weights(
        docs_df, [MixtureLevel("source")], total_tokens=11, token_column="length"
    )
    assert sorted(mixed_df["source", "n_tokens"].collect()) == [("a", 10), ("b", 1)]


def test_handles_empty_input(spark):
    assert (
        mix_to_weights(documents(spark, [], SCHEMA), [MixtureLevel("source")]).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
