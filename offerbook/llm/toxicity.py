"""Toxicity scoring and filtering of documents with a convolutional classifier.

The classifier is trained on a bounded sample, using text only. A rejection threshold is then
calibrated for each language on all labelled documents outside that sample. Texts are scored in
their input partitions and are never shuffled.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.llm.arrays import apply_text_udf
from offerbook.llm.corpus import prefilter_by_doc_ids, text_or_empty, join_annotations
from offerbook.llm.textcnn import Settings, TextCNN
from offerbook.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100
# Hold out one in N labelled texts from training, so that even a small corpus has calibration data.
_OVERSAMPLING_FACTOR = 10
# Penalty, in misclassifications, for moving a threshold from the default all the way to 0 or 1.
_THRESHOLD_REGULARIZATION = 4


@dataclass(frozen=True)
class ToxicityFilter:
    """A toxicity classifier and its ``(lang, threshold)`` table."""

    model: TextCNN
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        most_examples: int = 4096,
        most_bytes: int = 2**24,
        false_negative_cost: float = 1.0,
        settings: Settings = Settings(),
    ) -> "ToxicityFilter":
        """Train and calibrate on ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

        Training uses at most ``most_examples`` distinct, untruncated texts and ``most_bytes`` of
        text per class. ``false_negative_cost`` is relative to the cost of a false positive.

        Null labels are ignored, and a document is toxic if any of its labels is positive. Without
        labels, nothing is rejected.
        """
        is_toxic = F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
        labels = (
            labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
        )
        labels = materialize(labels)
        sample = _sample_training_examples(docs, labels, most_examples, most_bytes)
        model = TextCNN.fit(*_collect_training_examples(docs, sample), settings)

        holdout = prefilter_by_doc_ids(
            docs.select("doc_id", "lang", "text"), labels
        ).join(
            F.broadcast(sample),
            F.xxhash64(text_or_empty()) == F.col("text_hash"),
            "left_anti",
        )
        scored = with_scores(holdout, model).drop("text").join(labels, "doc_id")
        return cls(model, materialize(language_thresholds(scored, false_negative_cost)))

    def with_verdicts(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the ``threshold`` for the row's ``lang``, and a ``rejected`` flag.

        A null ``lang`` is treated as a separate language. Languages without labelled documents
        default to 0.5. Scores at or above the threshold are rejected.
        """

        def build_verdict_columns(match: Column) -> dict[str, Column]:
            threshold = F.coalesce(match["threshold"], F.lit(DEFAULT_THRESHOLD))
            return {"threshold": threshold, "rejected": F.col("score") >= threshold}

        join_key = F.array("lang")
        thresholds = self.thresholds.select(join_key.alias("key"), "threshold")
        return join_annotations(
            with_scores(docs, self.model), thresholds, join_key, build_verdict_columns
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving the input schema."""
        classified = self.with_verdicts(
            docs.select("text", "lang", F.struct("*").alias("row"))
        )
        return classified.filter(~F.col("rejected")).select("row.*")


def with_scores(docs: DataFrame, model: TextCNN) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text. Texts without words all score the same."""

    def score_batch(texts: list[str]) -> pa.Array:
        return pa.array(model.score(texts))

    return docs.withColumn("score", apply_text_udf(docs, "double", lambda: score_batch))


def language_thresholds(
    scored: DataFrame, false_negative_cost: float = 1.0
) -> DataFrame:
    """Return the ``score`` threshold that minimises misclassification cost for each ``lang``.

    Thresholds are searched in steps of 0.01. Near-ties resolve to the one closest to 0.5.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", "toxic", score_bin).count()
    rejected = F.col("step") >= F.col("cut")
    toxic = F.col("toxic")
    loss = (
        F.when(toxic & ~rejected, false_negative_cost)
        .when(~toxic & rejected, 1.0)
        .otherwise(0.0)
    )
    costs = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(F.sum(loss * F.col("count")).alias("cost"))
    )
    regularized_cost = F.col("cost") + 2 * _THRESHOLD_REGULARIZATION * F.abs(
        F.col("threshold") - DEFAULT_THRESHOLD
    )
    best_threshold = F.min_by("threshold", F.struct(regularized_cost, "threshold"))
    return costs.groupBy("lang").agg(best_threshold.alias("threshold"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, most_examples: int, most_bytes: int
) -> DataFrame:
    """Sample ``(doc_id, text_hash, toxic)`` rows in hash order, within the per-class limits."""
    text_hash = F.xxhash64(text_or_empty())
    size = F.octet_length(text_or_empty())
    candidates = materialize(
        prefilter_by_doc_ids(docs, labels)
        .select("doc_id", text_hash.alias("text_hash"), size.alias("size"))
        .filter(F.pmod("text_hash", _OVERSAMPLING_FACTOR) != 0)
        .join(labels, "doc_id")
        .groupBy("text_hash", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.bool_or("toxic").alias("toxic"))
    )
    sample = []
    for toxic in (False, True):
        remaining_bytes = most_bytes
        for row in (
            candidates.filter(F.col("toxic") == toxic)
            .sort("text_hash")
            .take(most_examples)
        ):
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                sample.append(row.asDict())
    schema = pa.schema(
        {"doc_id": pa.int64(), "text_hash": pa.int64(), "toxic": pa.bool_()}
    )
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(sample, schema))


def _collect_training_examples(
    docs: DataFrame, sample: DataFrame
) -> tuple[list[str], list[bool]]:
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = texts.withColumn("text_hash", F.xxhash64("text")).join(
        F.broadcast(sample), ["doc_id", "text_hash"]
    )
    rows = sorted(examples.distinct().collect(), key=lambda row: row.text_hash)
    return [row.text for row in rows], [row.toxic for row in rows]
