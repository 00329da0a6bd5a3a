"""Tests for toxicity feature values and held-out accuracy. All insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.toxicity import fit_toxicity
from tallyhouse.llm.toxicity_features import FEATURES, Lexicon, Terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def extract_features(texts, toxic_count=9, total_count=9, labels=None):
    lexicon = Lexicon(
        pa.array(["grobnik"]), np.array([toxic_count]), np.array([total_count])
    )
    return [
        dict(zip(FEATURES, row))
        for row in Terms(pa.array(texts)).features(lexicon, labels)
    ]


def test_features_match_hand_computed_values():
    aimed, distant, empty = extract_features(
        ["YOU are an 1d10t!!", "Grobnik, a b c d e f you", ""]
    )
    assert (
        aimed["abusive_density"]
        == aimed["aimed_rate"]
        == aimed["obfuscation_rate"]
        == 1 / 4
    )
    assert (aimed["capital_word_rate"], aimed["punctuation_rate"]) == (1 / 4, 2 / 4)
    assert distant["sure_word_density"] == distant["second_person_rate"] == 1 / 8
    assert distant["aimed_rate"] == distant["abusive_density"] == 0
    assert set(empty.values()) == {0}


def test_training_features_use_leave_one_out_counts():
    assert extract_features(["grobnik"], 3, 3)[0]["likely_word_variety"] == 1
    assert (
        extract_features(["grobnik"], 3, 3, labels=np.array([1]))[0][
            "likely_word_variety"
        ]
        == 0
    )


def test_learns_unlisted_insults_and_detects_them_in_held_out_texts(spark):
    rng = random.Random(6)

    def make_text(is_toxic, length=60):
        insults = rng.choices(
            ["grobnik", "zwulpig", "plarfy", "moron"], k=length // 20 * is_toxic
        )
        return " ".join(
            [generate_text(rng, rng.randint(length // 2, length)), *insults]
        )

    rows = [(n, make_text(n % 4 == 0)) for n in range(400)]
    rows += [
        (400, make_text(True, 20_000)),
        *[(401, text) for text in EDGE_CASE_TEXTS],
        (None, rows[1][1]),
    ]
    labels = [
        *[(n, int(n % 4 == 0)) for n in range(300)],
        (0, 1),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    docs = documents(spark, rows)
    model = fit_toxicity(
        docs, documents(spark, labels, LABEL_SCHEMA), max_examples=250, n_trees=3
    )
    assert "grobnik" in model.lexicon.terms.to_pylist()

    result = model.score(docs.withColumns({"features": docs.text, "score": docs.text}))
    actual = result.collect()
    assert_passed_through(result, actual)
    assert len(actual) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert all(
        row.predicted == (row.doc_id % 4 == 0)
        for row in actual
        if (row.doc_id or 0) >= 300
    )


@pytest.mark.parametrize("marks, score", [([], 0.0), ([(1, 1), (2, 1)], 1.0)])
def test_score_is_constant_with_empty_or_single_class_labels(spark, marks, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    model = fit_toxicity(docs, spark.createDataFrame(marks, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == [score, score]
    assert model.score(documents(spark, [])).collect() == []
