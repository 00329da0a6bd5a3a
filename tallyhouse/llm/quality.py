"""Document quality filtering based on simple counts and metrics from a public tokenizer.

A vocabulary trained on ordinary text encodes such text in few, varied tokens. Symbol runs and
encoded data take many tokens per word, out-of-vocabulary characters fall back to byte tokens, and
lists and keyword spam repeat the same tokens. Typical values vary by language and script, so each
document is compared with the medians of its peer group in the corpus, falling back to fixed limits.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    runs,
    to_struct_array,
    segment_sums,
    window_values,
)
from tallyhouse.llm.frames import (
    add_doc_key,
    make_text_udf,
    materialize_and_cleanup,
    text_or_empty,
    unpack_documents,
)
from tallyhouse.llm.units import WORD_PATTERN, Words
from tallyhouse.llm.vocabularies import broadcast_vocabulary
from tallyhouse.operators.joins import skew_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_REPEAT_WINDOW = 8
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_tokens",
)

# Entropy increases with text length up to about 2^11 tokens.
_MAX_LENGTH_BUCKET = 11
# Medians are computed from a log-scale histogram with this many bins per factor of e.
_HISTOGRAM_RESOLUTION = 500

_ENTROPY = "token_entropy"
_ENDLESS_ENTROPY = "endless_entropy"
# Entropy assumed for a text with no repeated tokens: a uniform distribution over 2^15 tokens.
_MAX_ENTROPY_BITS = 15

# Grouping keys for peer groups, from most to least specific.
_LENGTH_PEER_GROUPS = {
    "of_language": ["lang", "script", "length"],
    "of_script": ["script", "length"],
}
_ANY_LENGTH_PEER_GROUPS = {
    "all_of_language": ["lang", "script"],
    "all_of_script": ["script"],
}


@dataclass(frozen=True)
class ToleranceBand:
    """A metric's allowed deviation ``below`` and ``above`` the peer median, as fractions of it.

    Short texts have higher variance, so both fractions grow by ``noise`` / sqrt(word count).
    ``slack`` adds an absolute tolerance for metrics whose median is near 0.
    """

    below: float
    above: float
    noise: float = 0.0
    slack: float = 0.0

    def rejects(self, value: Column, median: Column, n_words: Column) -> Column:
        """Return whether the value is outside the band, or null if the median is null."""
        noise_margin = F.try_divide(F.lit(self.noise), F.sqrt(n_words))
        lower_bound = median * (1 - self.below - noise_margin) - self.slack
        return ~value.between(
            lower_bound, median * (1 + self.above + noise_margin) + self.slack
        )


DEFAULT_BANDS = {
    "chars_per_token": ToleranceBand(below=0.2, above=0.5, noise=1.0),
    "tokens_per_word": ToleranceBand(below=0.35, above=0.35, noise=1.5),
    "byte_fallback_share": ToleranceBand(below=1.0, above=1.0, slack=0.1),
    "token_entropy": ToleranceBand(below=0.05, above=0.25, noise=0.5),
}

# Fallback (min, max) limits for prose, used for texts without peers. Entropy limits apply to the
# asymptotic entropy. The vocabulary has subwords for only a few scripts. The others are encoded as
# single characters or bytes, and some of them have no spaces between words.
_SUBWORD_SCRIPTS = ("latin", "cyrillic")
_SUBWORD_LIMITS = {
    "chars_per_token": (1.25, 8.0),
    "tokens_per_word": (1.0, 6.0),
    "byte_fallback_share": (0.0, 0.2),
    "token_entropy": (5.0, inf),
}
_CHAR_LEVEL_LIMITS = {
    "chars_per_token": (0.3, 8.0),
    "tokens_per_word": (1.0, inf),
    "byte_fallback_share": (0.0, 0.9),
    "token_entropy": (3.5, inf),
}


def evaluate_quality(
    docs: DataFrame, model_path: str, bands: Mapping[str, ToleranceBand] = DEFAULT_BANDS
) -> DataFrame:
    """Add the output columns of :func:`measure_quality` and :func:`apply_bands` to the documents.

    Each text is tokenized once and only its metrics are materialized. Rows with a null or duplicate
    ``doc_id`` are evaluated like any other.
    """
    documents = add_doc_key(docs)
    metrics_df = measure_quality(
        documents.select("doc", "row.lang", "row.text"), model_path
    )
    evaluated = apply_bands(metrics_df.drop("text"), bands).drop("lang")
    output_columns = {name: F.col(name) for name in evaluated.columns if name != "doc"}
    return unpack_documents(
        documents.join(evaluated.hint("shuffle_hash"), "doc"), **output_columns
    )


def measure_quality(docs: DataFrame, model_path: str) -> DataFrame:
    """Add counts for each ``text``, plus metrics from a SentencePiece model with byte fallback.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines that contain a word and duplicate an earlier line),
    ``n_repeat_words`` (words in an 8-gram that repeats within the text) and ``n_tokens``. The
    metrics are those in :data:`DEFAULT_BANDS`, with entropy in bits, and the dominant ``script``.

    Texts that are null or have no words get zeros and the script ``none``. Each row is measured
    independently. Other columns pass through unless they collide with an output column.
    """
    model = broadcast_vocabulary(docs.sparkSession, model_path)
    schema = {
        **dict.fromkeys(_COUNT_COLUMNS, "long"),
        **dict.fromkeys(DEFAULT_BANDS, "double"),
    }
    schema["script"] = "string"

    def compute_metrics(texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        columns = {
            **_counts(texts, words),
            **_load_tokenizer(model.value).measures(words),
        }
        return to_struct_array(**{name: columns[name] for name in schema})

    metrics = make_text_udf(compute_metrics, ", ".join(map(" ".join, schema.items())))(
        text_or_empty("text")
    )
    metrics_df = docs.select(F.struct("*").alias("row"), metrics.alias("measures"))
    return unpack_documents(
        metrics_df, **{name: F.col("measures")[name] for name in schema}
    )


def apply_bands(
    metrics_df: DataFrame,
    bands: Mapping[str, ToleranceBand] = DEFAULT_BANDS,
    min_peers: int = 20,
) -> DataFrame:
    """Add ``base_failed``, ``outside_bands`` (the names of out-of-range metrics) and ``kept``.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or
    over 30% of its words are in repeats. A document's peers are the distinct texts that pass those
    rules and share its ``lang``, script and length bucket. If the language is null or there are
    fewer than ``min_peers``, the group widens to any language. If that is still too few, it widens
    to all lengths, first in the same language and then in any, with entropy adjusted to the
    document's length. If the script has too few texts overall, fixed limits apply, so every text
    with at least one word is evaluated.

    Texts without letter tokens never count as peers, however many there are. They are checked
    against the fixed limits, and since symbol runs can pass those, their ``script`` is flagged too.

    Duplicate rows get the same result, and band bounds are inclusive. Other columns pass through
    unless they collide with an output column. Empty input returns an empty result.
    """
    n_words = F.col("row.n_words")
    n_tokens = F.greatest("row.n_tokens", F.lit(1))
    too_repetitive = 100 * F.col("row.n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    length_bucket = F.least(F.floor(F.log2("row.n_tokens")), F.lit(_MAX_LENGTH_BUCKET))
    df = materialize_and_cleanup(metrics_df).select(
        F.struct("*").alias("row"), "lang", "script"
    )
    df = df.withColumn("failed", (n_words < MIN_WORDS) | too_repetitive)
    df = df.withColumn("length", length_bucket)

    metrics = {name: F.col("row")[name] for name in bands}
    if _ENTROPY in bands:
        metrics[_ENDLESS_ENTROPY] = _asymptotic_entropy(metrics[_ENTROPY], n_tokens)
    bins = {
        name: F.round(F.log1p(value) * _HISTOGRAM_RESOLUTION)
        for name, value in metrics.items()
    }
    signature = [F.col("row")[name].alias(name) for name in (*_COUNT_COLUMNS, *bands)]
    has_letters = F.col("script") != "none"
    peers = df.filter(~F.col("failed") & has_letters)
    peers = peers.select("lang", "script", "length", F.struct(*signature))
    peers = peers.toDF("lang", "script", "length", "row").distinct()
    bin_by_metric = F.create_map(
        *chain(*[(F.lit(name), bin_index) for name, bin_index in bins.items()])
    )
    peer_bins = peers.select(
        "lang", "script", "length", F.explode(bin_by_metric).alias("name", "step")
    )
    histogram = materialize_and_cleanup(peer_bins.groupBy(*peer_bins.columns).count())

    for name, keys in (_LENGTH_PEER_GROUPS | _ANY_LENGTH_PEER_GROUPS).items():
        medians = materialize_and_cleanup(
            _peer_medians(histogram, keys, min_peers).withColumnRenamed("medians", name)
        )
        df = skew_join(df, medians, keys, "left")
    length_medians = F.coalesce(*_LENGTH_PEER_GROUPS)
    any_length_medians = F.coalesce(*_ANY_LENGTH_PEER_GROUPS)

    def is_outlier(name: str) -> Column:
        any_length_metric = _ENDLESS_ENTROPY if name == _ENTROPY else name
        fallback_median = any_length_medians[any_length_metric]
        fallback_median = (
            _entropy_at_length(fallback_median, n_tokens)
            if name == _ENTROPY
            else fallback_median
        )
        outside_band = bands[name].rejects(
            metrics[name], F.coalesce(length_medians[name], fallback_median), n_words
        )
        outside_limits = _is_outside_limits(
            name, metrics[any_length_metric], F.col("script")
        )
        return F.coalesce(outside_band, (n_words > 0) & outside_limits)

    violations = [F.when(is_outlier(name), name) for name in bands]
    violations.append(F.when((n_words > 0) & ~has_letters, "script"))
    return unpack_documents(
        df.withColumn("outside", F.array_compact(F.array(*violations))),
        base_failed=F.col("failed"),
        outside_bands=F.col("outside"),
        kept=~F.col("failed") & (F.size("outside") == 0),
    )


def _asymptotic_entropy(entropy: Column, n_tokens: Column) -> Column:
    """Estimate the entropy a text would converge to at infinite length.

    A typical token occurs ``n_tokens`` * 2^-entropy times, counting itself. The fraction of the
    other tokens that repeat it is nearly independent of length.
    """
    repeat_rate = F.try_divide(n_tokens * F.pow(2.0, -entropy) - 1, n_tokens - 1)
    return -F.log2(F.greatest(repeat_rate, F.lit(2.0**-_MAX_ENTROPY_BITS)))


def _entropy_at_length(asymptotic_entropy: Column, n_tokens: Column) -> Column:
    """Return the expected entropy at ``n_tokens``; the inverse of :func:`_asymptotic_entropy`."""
    return F.log2(n_tokens / (1 + (n_tokens - 1) * F.pow(2.0, -asymptotic_entropy)))


def _is_outside_limits(name: str, value: Column, script: Column) -> Column:
    subword_range, char_range = (
        limits.get(name, (-inf, inf))
        for limits in (_SUBWORD_LIMITS, _CHAR_LEVEL_LIMITS)
    )
    use_subword_limits = script.isin(*_SUBWORD_SCRIPTS, "none")
    return ~F.when(use_subword_limits, value.between(*subword_range)).otherwise(
        value.between(*char_range)
    )


def _peer_medians(
    histogram: DataFrame, keys: Sequence[str], min_peers: int
) -> DataFrame:
    """Return a map of ``medians`` for each group with at least ``min_peers`` peers.

    Histogram binning bounds the number of rows in each window partition.
    """
    counts = histogram.groupBy(*keys, "name", "step").agg(F.sum("count").alias("count"))
    window = Window.partitionBy(*keys, "name")
    peer_count = F.sum("count")
    totals = {
        "up_to": peer_count.over(window.orderBy("step")),
        "all": peer_count.over(window),
    }
    median_bins = counts.withColumns(totals).filter(
        f"all >= {min_peers} AND 2 * up_to >= all AND 2 * (up_to - count) < all"
    )
    entries = F.collect_list(
        F.struct("name", F.expm1(F.col("step") / _HISTOGRAM_RESOLUTION))
    )
    return median_bins.groupBy(*keys).agg(F.map_from_entries(entries).alias("medians"))


def _counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    vocab_bytes, offsets = to_byte_buffer(words.vocabulary)
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    line_rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    duplicate_positions, _ = _find_duplicate_positions(
        line_rows, lines.flatten().filter(has_word)
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_symbols": words.totals(
            segment_sums(np.isin(vocab_bytes, _SYMBOLS), offsets)
        ),
        "n_dup_lines": np.bincount(
            line_rows[duplicate_positions], minlength=len(texts)
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    counts = np.maximum(np.diff(words.offsets) - _REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    windows = window_values(words.symbols, starts, _REPEAT_WINDOW)
    duplicates = _find_duplicate_positions(
        group_indices(counts), to_binary_array(windows, np.arange(len(starts) + 1))
    )
    is_repeated = np.zeros(words.offsets[-1], bool)
    is_repeated[
        starts[np.concatenate(duplicates), None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return segment_sums(is_repeated, words.offsets)


def _find_duplicate_positions(
    rows: np.ndarray, values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of duplicate values within each row and of their previous occurrences."""
    keys = (rows.astype(np.int64) << 32) + values.dictionary_encode().indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates + 1], order[duplicates]


class _Tokenizer:
    """A SentencePiece model with a token-to-script lookup."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        tokens = range(self.model.vocab_size())
        self.is_byte = np.array([self.model.is_byte(token) for token in tokens])
        script_names = ["none", *[self._script(token) for token in tokens]]
        self.scripts = list(dict.fromkeys(script_names))
        self.script_of = np.array(
            [self.scripts.index(name) for name in script_names[1:]]
        )

    def _script(self, token: int) -> str:
        letters = [char for char in self.model.id_to_piece(token) if char.isalpha()]
        if self.is_byte[token] or not letters:
            return "none"
        return unicodedata.name(letters[0], "none").split()[0].lower()

    def measures(self, words: Words) -> dict[str, np.ndarray | pa.Array]:
        """Compute each text's metrics. Tokens never span words, so distinct words are encoded once."""
        encoded_words = self.model.encode(words.vocabulary.to_pylist(), num_threads=1)
        lengths = np.fromiter(map(len, encoded_words), np.int64)
        tokens = np.fromiter(chain.from_iterable(encoded_words), np.int64)
        tokens = tokens[
            concat_ranges(
                counts_to_offsets(lengths)[words.symbols], lengths[words.symbols]
            )
        ]
        n_tokens = words.totals(lengths)

        row_token_keys = np.sort((group_indices(n_tokens) << 32) + tokens)
        run_starts, counts = runs(row_token_keys)
        rows, tokens = np.divmod(row_token_keys[run_starts], 2**32)
        probs = counts / n_tokens[rows]
        n_texts = len(n_tokens)
        script_counts = np.zeros((n_texts, len(self.scripts)), np.int64)
        np.add.at(
            script_counts,
            (rows, self.script_of[tokens]),
            counts * (self.script_of[tokens] > 0),
        )

        n_chars = words.totals(
            pc.utf8_length(words.vocabulary.view(pa.string())).to_numpy()
        )
        return {
            "word_chars": n_chars,
            "n_tokens": n_tokens,
            "chars_per_token": n_chars / np.maximum(n_tokens, 1),
            "tokens_per_word": n_tokens / np.maximum(np.diff(words.offsets), 1),
            "byte_fallback_share": np.bincount(
                rows, probs * self.is_byte[tokens], n_texts
            )
            + 0.0,
            "token_entropy": np.bincount(rows, -probs * np.log2(probs), n_texts) + 0.0,
            "script": pa.array(self.scripts).take(script_counts.argmax(axis=1)),
        }


@lru_cache(maxsize=1)
def _load_tokenizer(model: bytes) -> _Tokenizer:
    return _Tokenizer(model)
