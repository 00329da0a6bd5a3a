"""Tests that work stays distributed across tasks for large corpora and skewed ids."""

import random

from tallyhouse.llm import fingerprints
from tallyhouse.llm.frames import add_doc_key, materialize_and_cleanup
from tallyhouse.llm.substring_dedup import remove_duplicate_passages
from tests.llm.corpus import documents, generate_text


def test_duplicate_rows_get_unique_ordered_keys_across_partitions(
    spark, small_hot_keys
):
    rows = [(5, "copy")] * 600 + [
        (5, "a"),
        (5, None),
        (5, "z"),
        (None, "b"),
        (1, "y"),
        (1, "x"),
    ]
    random.Random(1).shuffle(rows)
    keyed = sorted(
        add_doc_key(documents(spark, rows)).collect(), key=lambda record: record.doc
    )
    expected = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1] or ""))
    assert [(record.row.doc_id, record.row.text) for record in keyed] == expected
    assert len({record.doc for record in keyed}) == len(rows)
    # The upper bits of a key hold the id of the partition that generated it.
    assert len({record.doc >> 33 for record in keyed}) > 1


def test_bucket_count_scales_with_input_size_without_changing_results(
    spark, monkeypatch
):
    rng = random.Random(2)
    passage = generate_text(rng, 30)
    rows = [
        (doc_id, f"{generate_text(rng, 200)} w{doc_id} {passage}")
        for doc_id in range(60)
    ]
    docs = materialize_and_cleanup(documents(spark, rows))
    baseline_buckets = fingerprints.bucket_count(docs)

    monkeypatch.setattr(fingerprints, "_INPUT_BYTES_PER_BUCKET", 200)
    assert fingerprints.bucket_count(docs) > 10 * baseline_buckets
    assert (
        fingerprints.bucket_count(documents(spark, rows).filter("false"))
        == baseline_buckets
    )
    removed = dict(
        remove_duplicate_passages(docs).select("doc_id", "n_removed").collect()
    )
    assert removed == {doc_id: 30 if doc_id else 0 for doc_id in range(60)}
