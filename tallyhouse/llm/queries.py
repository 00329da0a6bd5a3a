"""Compact reports that run each operator on a full table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import decode_ids, encode_texts, pack_ids
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.frames import read_table
from tallyhouse.llm.hamming_search import nearest_codes, sign_code
from tallyhouse.llm.jaccard import cluster_near_duplicates
from tallyhouse.llm.mixing import mix_to_weights
from tallyhouse.llm.quality import DEFAULT_BANDS, apply_bands, measure_quality
from tallyhouse.llm.settings import BPE_RANKS, FERTILITY_MODEL, MIXTURE, URL_RULES
from tallyhouse.llm.substring_dedup import remove_duplicate_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.toxicity import fit_toxicity
from tallyhouse.llm.url_filter import apply_url_rules
from tallyhouse.llm.vocabularies import vocabulary_path


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes removed as repeats of 200+ bytes, and hash the rest."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def seen_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 13-grams of earlier documents, and hash the rest."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_duplicate_passages(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and which rule matched."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = spark.range(0, 1, 1, 1).select(
        F.inline(rule_array).alias("host", "path", "verdict")
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages")["page_id", "url"], rules
    ).drop("url")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the hashes of its token ids and decoded text."""
    ranks_path = vocabulary_path(BPE_RANKS)
    return encode_texts(
        read_table(spark, data_dir, "documents")["doc_id", "text"], ranks_path
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(pack_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, "token_ids", ranks_path), 256).alias("decoded_sha256"),
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mixture at the target weights, using at most two epochs."""
    mixed = mix_to_weights(
        read_table(spark, data_dir, "documents"), MIXTURE, max_epochs=2
    )
    domain = F.col("leaf")[0].alias("domain")
    return mixed.select(
        "doc_id", domain, "lang", "source", "epoch", "position", "n_tokens"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster at a Jaccard threshold of 0.75 over 5-word shingles."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest embeddings for every 50th id, by Hamming distance between sign codes."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    nearest = nearest_codes(codes, codes.filter(F.col("id") % 50 == 0), k=10)
    return nearest.withColumnRenamed("item_id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")["page_id", "url", "html"]
    return extract_main_text(pages).drop("html")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text counts, tokenizer metrics and quality filter result."""
    docs = read_table(spark, data_dir, "documents")["doc_id", "text", "lang"]
    evaluated = apply_bands(
        measure_quality(docs, vocabulary_path(FERTILITY_MODEL)).drop("text")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    fertility_columns = ["script", "n_tokens", *DEFAULT_BANDS]
    reasons = F.array_join("outside_bands", ",").alias("outside_bands")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", *fertility_columns, reasons
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% marked ``held_out`` from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")["doc_id", "text"]
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
