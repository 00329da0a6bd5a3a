"""Test quality metrics against a pure Python reference, and filtering on synthetic prose and junk."""

import math
import random
import re
from collections import Counter
from itertools import chain

import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.quality import evaluate_quality, measure_quality
from tallyhouse.llm.settings import FERTILITY_MODEL
from tallyhouse.llm.units import WORD_PATTERN
from tallyhouse.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    generate_text,
    words,
)

SCHEMA = "doc_id long, text string, lang string"


def brute_force_metrics(text, model):
    doc_words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
    ngram_counts = Counter(ngrams)
    tokens = [token for word in doc_words for token in model.encode(word)]
    n_tokens = max(len(tokens), 1)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    token_probs = [count / n_tokens for count in Counter(tokens).values()]
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "chars_per_token": sum(map(len, doc_words)) / n_tokens,
        "tokens_per_word": len(tokens) / max(len(doc_words), 1),
        "byte_fallback_share": sum(map(model.is_byte, tokens)) / n_tokens,
        "token_entropy": -sum(prob * math.log2(prob) for prob in token_probs),
    }


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    model_path = vocabulary_path(FERTILITY_MODEL)
    ngram = generate_text(rng, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        f"{ngram} x {ngram}",
        "a " * 9,
        "a\n\n \na\n \na \n#<b>|",
    ]
    texts += [
        generate_text(rng, 30_000),
        "привет мир",
        " ".join(rng.choices("ab", k=60)),
    ]
    rows = [(None, text, None) for text in texts]
    actual = measure_quality(documents(spark, rows, SCHEMA), model_path).collect()
    model = SentencePieceProcessor(model_file=model_path)
    for row in actual:
        expected = brute_force_metrics(row.text or "", model)
        assert {metric: row[metric] for metric in expected} == pytest.approx(expected)
    scripts = {row.text: row.script for row in actual}
    assert [scripts[text] for text in (None, "one", "привет мир")] == [
        "none",
        "latin",
        "cyrillic",
    ]


def test_computes_bands_per_language(spark):
    rng = random.Random(2)

    def generate_compound_text():
        return " ".join("".join(words(rng, 3)) for _ in range(55))

    clean = [(generate_text(rng, 150), "aa") for _ in range(60)] + [
        (generate_compound_text(), "bb") for _ in range(25)
    ]
    clean += [
        (generate_text(rng, 150), None),
        (generate_text(rng, 150), "rare"),
        (generate_text(rng, 20), "aa"),
    ]
    # Synthetic junk. The 100 duplicates count only once, so they do not skew the bands.
    junk = {
        "token_entropy": [(" | ".join(words(rng, 110)), "aa")] * 100,
        "tokens_per_word": [
            (generate_compound_text(), "aa"),
            (generate_compound_text(), None),
        ],
        "byte_fallback_share": [
            (generate_text(rng, 110) + " 𓀀𓁐" * 7 + " 𓂀𓃰" * 7, "aa")
        ],
    }
    repeated_phrase = generate_text(rng, 12)
    at_threshold, above_threshold = [
        f"{repeated_phrase} {generate_text(rng, n)} {repeated_phrase}" for n in (56, 55)
    ]
    base_failures = [
        (text, "aa") for text in (None, "", generate_text(rng, 19), above_threshold)
    ]
    cases = [*clean, (at_threshold, "aa"), *base_failures, *chain(*junk.values())]

    docs_df = documents(spark, [(i % 9, *case) for i, case in enumerate(cases)], SCHEMA)
    result_df = evaluate_quality(docs_df, vocabulary_path(FERTILITY_MODEL))
    rows = result_df.collect()
    assert_passed_through(result_df, rows, "n_tokens")
    rows_by_case = {(row.text, row.lang): row for row in rows}
    assert len(rows) == len(cases)
    assert {case for case, row in rows_by_case.items() if row.kept} == {
        *clean,
        (at_threshold, "aa"),
    }
    assert {case for case, row in rows_by_case.items() if row.base_failed} == set(
        base_failures
    )
    assert all(
        metric in rows_by_case[case].outside_bands
        for metric in junk
        for case in junk[metric]
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [], SCHEMA)
    assert evaluate_quality(docs_df, vocabulary_path(FERTILITY_MODEL)).collect() == []


def get_band_violations(spark, texts):
    docs_df = documents(
        spark, [(doc_id, text, "aa") for doc_id, text in enumerate(texts)], SCHEMA
    )
    rows = evaluate_quality(docs_df, vocabulary_path(FERTILITY_MODEL)).collect()
    assert len(rows) == len(texts) and not any(row.base_failed for row in rows)
    assert all(row.kept == (not row.outside_bands) for row in rows)
    return {row.text: row.outside_bands for row in rows}


def spam(rng, vocab_size, n_words):
    """Generate synthetic keyword spam by sampling from a small vocabulary."""
    return " ".join(rng.choices(words(rng, vocab_size), k=n_words))


def test_rare_length_falls_back_to_bands_across_all_lengths(spark):
    rng = random.Random(3)
    clean = [
        generate_text(rng, count)
        for count in (20, 40, 80, 150, 300, 600, 3000)
        for _ in range(4)
    ]
    # Synthetic junk that the fixed thresholds alone would not reject.
    compound_text = " ".join("".join(words(rng, 2)) for _ in range(300))
    keyword_spam = spam(rng, 35, 600)
    violations = get_band_violations(spark, [*clean, compound_text, keyword_spam])
    assert not any(violations[text] for text in clean)
    assert (
        "tokens_per_word" in violations[compound_text]
        and "token_entropy" in violations[keyword_spam]
    )


def test_rare_script_falls_back_to_fixed_thresholds(spark):
    rng = random.Random(4)
    # Synthetic sentences and junk.
    clean = [
        generate_text(rng, 60),
        "Last night we walked through the old town for hours and talked about how quickly life "
        "changes once the children grow up and leave",
        "Χθες το βράδυ περπατήσαμε πολλή ώρα στην παλιά πόλη και μιλήσαμε για το πόσο γρήγορα "
        "αλλάζει η ζωή όταν τα παιδιά μεγαλώνουν και φεύγουν",
    ]
    junk = {
        spam(rng, 8, 56): "token_entropy",
        " ".join("".join(rng.choices("αβγ", k=5)) for _ in range(60)): "token_entropy",
        " ".join(rng.randbytes(16).hex() for _ in range(40)): "tokens_per_word",
        generate_text(rng, 60) + " 𓀀𓁐" * 7: "byte_fallback_share",
    }
    violations = get_band_violations(spark, [*clean, *junk])
    assert not any(violations[text] for text in clean)
    assert all(metric in violations[text] for text, metric in junk.items())


@pytest.mark.parametrize("count", [1, 100])
def test_rejects_non_alphabetic_texts_regardless_of_frequency(spark, count):
    rng = random.Random(5)

    def generate_junk_texts(make_word):
        return [" ".join(make_word() for _ in range(60)) for _ in range(count)]

    # Synthetic dumps of digits, symbols, bytes and separators. The separators have prose-like metrics.
    junk = {
        "token_entropy": generate_junk_texts(lambda: str(rng.randrange(10**6))),
        "chars_per_token": generate_junk_texts(
            lambda: "".join(rng.choices("#$%&|~^@", k=2))
        ),
        "byte_fallback_share": generate_junk_texts(
            lambda: chr(0x13000 + rng.randrange(1000)) * 2
        ),
        "script": generate_junk_texts(
            lambda: rng.choice("#*=-_.~+/") * rng.randint(2, 16)
        ),
    }
    clean = [generate_text(rng, 150) for _ in range(count)]
    violations = get_band_violations(spark, [*clean, *chain(*junk.values())])
    assert {
        text for text, failed_metrics in violations.items() if not failed_metrics
    } == set(clean)
    assert all(metric in violations[text] for metric in junk for text in junk[metric])
