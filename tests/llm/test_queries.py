"""Tests for the reports on sample tables, compared with SQL and digests computed in Python."""

import hashlib
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from tallyhouse.definitions import get_sql_definition
from tallyhouse.llm import queries
from tallyhouse.llm.pre_tokens import SPLIT_PATTERN
from tallyhouse.llm.settings import BPE_RANKS
from tallyhouse.llm.vocabularies import parse_ranks, vocabulary_path
from tests.llm.test_passage_dedup import brute_force_byte_dedup
from tests.support import assert_matches_sql, assert_same_rows, sample_dir


@pytest.fixture
def folder():
    return sample_dir("sf0.001")


@pytest.fixture
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["seen_passages_report", "url_verdicts", "near_duplicate_report"]
)
def test_report_matches_sql_definition(spark, folder, name):
    ctes = [
        f"{table} AS (FROM '{folder}/{table}.parquet')"
        for table in ("documents", "pages")
    ]
    sql = f"WITH {', '.join(ctes)} FROM ({get_sql_definition(name)})"
    assert_matches_sql(getattr(queries, name)(spark, folder), folder, sql)


def test_repeated_bytes_report(spark, folder, texts):
    reference = brute_force_byte_dedup(texts, 200)
    expected = [
        (*counts, len(spans), digest(deduped)) for *counts, spans, deduped in reference
    ]
    assert_same_rows(queries.repeated_bytes_report(spark, folder).collect(), expected)


def test_token_round_trips(spark, folder, texts):
    ranks = parse_ranks(Path(vocabulary_path(BPE_RANKS)).read_bytes())
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in texts:
        token_ids = encoder.encode_ordinary(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append((doc_id, len(token_ids), digest(packed), digest(text.encode())))
    assert_same_rows(queries.token_round_trips(spark, folder).collect(), expected)


def test_held_out_toxicity_recall_and_false_positive_rate(spark):
    folder = sample_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = (
        queries.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    )
    positive_rate_by_label = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
