"""Score toxicity using gradient-boosted trees over dense features, with isotonic calibration.

A fixed word list covers few languages and goes out of date, so a second lexicon is learned from the
labelled texts. The trees combine the match densities of both lexicons with features for
second-person address, capitalisation, punctuation and obfuscation. A held-out set is used to
calibrate their output to a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array, slice_batches
from tallyhouse.llm.frames import (
    Batches,
    map_batches,
    make_text_udf,
    materialize_and_cleanup,
    text_or_empty,
    unpack_documents,
)
from tallyhouse.llm.toxicity_features import (
    LIKELY_SHARE,
    Lexicon,
    Terms,
    wilson_lower_bound,
)

_CALIBRATION_MODULUS = 4
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by :func:`fit_toxicity`. Without ``trees``, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and ``predicted`` (score >= 0.5).

        The score depends only on the full text, so duplicate rows get the same score. Null texts
        are scored as empty strings. Other columns pass through unless their names collide with an
        output column. Empty input produces an empty result.
        """
        rows = docs.select(F.struct("*").alias("row"))
        if self.trees is None:
            scored = rows.withColumn("score", F.lit(self.base_rate))
        else:
            features_df = rows.withColumn(
                "features", _build_features(self.lexicon, "row.text")
            )
            scored = self.calibration.transform(_with_margin(features_df, self.trees))
        return unpack_documents(
            scored, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
    n_trees: int = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Training uses a seeded sample of at most ``max_examples`` labelled rows, and the learned lexicon
    keeps its top ``max_terms`` terms. These two limits bound all collected or broadcast data.

    Labels with a null id or value are ignored. Examples are deduplicated by id and by text, and are
    labelled toxic if any duplicate is. If all examples belong to one class, every score equals that
    label. If there are no examples, every score is 0.
    """
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sample = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(max_examples)
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    examples = texts.join(F.broadcast(sample), "doc_id").groupBy("text")
    is_calibration = F.pmod(F.xxhash64(F.lit(seed), "text"), _CALIBRATION_MODULUS) == 0
    examples = materialize_and_cleanup(
        examples.agg(F.max("label").alias("label")).withColumn("held", is_calibration)
    )

    split_counts = examples.groupBy("label", "held").count().collect()
    n_examples = sum(row["count"] for row in split_counts)
    base_rate = sum(row["count"] * row.label for row in split_counts) / max(
        n_examples, 1
    )
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    lexicon = _learn_lexicon(examples, max_terms)
    features_df = examples.withColumn(
        "features", _build_features(lexicon, "text", "label")
    ).drop("text")
    features_df = materialize_and_cleanup(features_df).coalesce(
        1 + n_examples // _EXAMPLES_PER_TASK
    )
    train_df = calibration_df = features_df
    if len(split_counts) == 4:
        # Both splits contain both classes, so the calibration set can be held out.
        train_df = features_df.filter("NOT held")
        calibration_df = features_df.filter("held")
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=3, maxBins=128, stepSize=0.2, seed=seed
    )
    trees = classifier.fit(train_df)
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="score")
    calibration = isotonic.fit(_with_margin(calibration_df, trees))
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select terms that are likely toxic, or would be if one non-toxic example were left out."""

    def count_terms(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield Terms(batch["text"]).document_counts(batch["label"].to_numpy())

    counts = map_batches(
        examples, count_terms, "term string, toxic long, total long"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    lower_bound = wilson_lower_bound(
        F.col("toxic"), F.greatest("toxic", F.col("total") - 1, F.lit(1))
    )
    top_terms = (
        counts.filter(lower_bound >= LIKELY_SHARE)
        .orderBy(lower_bound.desc(), "term")
        .take(max_terms)
    )
    return Lexicon(
        terms=pa.array([row.term for row in top_terms], pa.string()),
        toxic=np.array([row.toxic for row in top_terms], np.int64),
        total=np.array([row.total for row in top_terms], np.int64),
    )


def _build_features(lexicon: Lexicon, text_column: str, *label_columns: str) -> Column:
    def extract_features(texts: pa.Array, *labels: pa.Array) -> pa.Array:
        matrix = Terms(texts).features(
            lexicon, *[column.to_numpy() for column in labels]
        )
        return to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )

    return array_to_vector(
        make_text_udf(extract_features, "array<double>")(
            text_or_empty(text_column), *label_columns
        )
    )


def _with_margin(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "margin", vector_to_array("rawPrediction")[1]
    )
