"""Preprocess raw documents into token ids: filter, deduplicate, mix and encode.

Each stage writes its output as Parquet to the shared directory, where the next stage reads it. All
stages except the last return only the ``documents`` columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import decode_ids, encode_texts
from tallyhouse.llm.frames import compute_with_cleanup, read_table, text_or_empty
from tallyhouse.llm.jaccard import cluster_near_duplicates
from tallyhouse.llm.mixing import mix_to_weights
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.settings import BPE_RANKS, FERTILITY_MODEL, MIXTURE
from tallyhouse.llm.substring_dedup import remove_duplicate_passages
from tallyhouse.llm.vocabularies import vocabulary_path
from tallyhouse.session import release, start_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Target mixture size as a fraction of the deduplicated word count. Documents are never upsampled.
MIXTURE_CORPUS_SHARE = 0.8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    evaluated_df = evaluate_quality(
        docs.select(COLUMNS), vocabulary_path(FERTILITY_MODEL)
    )
    return evaluated_df.filter("kept").select(COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the lowest id, from each cluster of exact or near duplicates."""
    return (
        cluster_near_duplicates(docs.select(COLUMNS))
        .filter("is_representative")
        .select(COLUMNS)
    )


def cut_seen_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents this leaves empty."""
    deduped_df = remove_duplicate_passages(docs.select(COLUMNS))
    is_changed = F.col("n_removed") > 0
    new_values = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    updates = {
        name: F.when(is_changed, new_values[name]).otherwise(F.col(name))
        for name in new_values
    }
    remaining_df = deduped_df.filter(
        ~is_changed | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining_df.withColumns(updates).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target weights; a null language or source counts as another value."""
    return mix_to_weights(
        docs.select(COLUMNS), MIXTURE, corpus_share=MIXTURE_CORPUS_SHARE
    ).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (no tokens for null text) and check the round trip."""
    ranks_path = vocabulary_path(BPE_RANKS)
    decoded = decode_ids(spark, "token_ids", ranks_path)
    round_trips = (decoded == text_or_empty("text").cast("binary")).alias("round_trips")
    encoded_df = encode_texts(docs.select(COLUMNS), ranks_path)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trips
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_seen_passages),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = compute_with_cleanup(stage, spark, docs, sf_dir)
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(start_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
