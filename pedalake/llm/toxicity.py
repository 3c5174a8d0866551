"""Toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., NeurIPS 2017)."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.llm.arrays import (
    column,
    flatten_list_array,
    parent_indices,
    mix64,
    to_list_array,
)
from pedalake.llm.tables import broadcast_if_small, hash_sample
from pedalake.llm.words import Words, build_byte_class_table, map_text_batches
from pedalake.session import materialize, materialize_with_metrics

_SEPARATORS = build_byte_class_table((string.whitespace + string.punctuation).encode())
# Word prefixes (stems) are used alongside whole words so that inflected forms share features.
_STEM_LENGTHS_BYTES = (5, 7)
# Maximum number of times a feature is counted per text.
_MAX_TERM_FREQUENCY = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for training.

    Training uses hash-based samples of at most ``max_positives`` and ``max_unlabelled`` documents. It selects up to
    ``max_features`` words and stems most enriched in the positives, with a G statistic of at least ``min_evidence``.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 30_000
    max_features: int = 4096
    min_evidence: float = 10.0
    sparsity: float = 0.003
    steps: int = 200
    learning_rate: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over word and stem counts. Counts aren't normalised, so long texts don't dilute toxic terms."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(
        self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns and a ``score`` from 0 to 1 for each row, based only on its text.

        Null and empty texts get the same score as texts with no known features. Long texts aren't truncated and
        duplicate rows are preserved. Other columns are ignored, and empty input returns no rows. Requires no shuffle.
        """
        input_df = documents.select(F.struct(*keep).alias("kept"), "text")
        schema = input_df.select("kept", F.lit(0.0).alias("score")).schema.toNullable()
        return map_text_batches(input_df, self._score_batches, schema).select(
            "kept.*", "score"
        )

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, feature_indices = _match_features(
                batch["text"], self.features
            )
            logits = self.bias + np.bincount(
                text_indices, self.weights[feature_indices], len(batch)
            )
            yield pa.record_batch({"kept": batch["kept"], "score": _sigmoid(logits)})


def fit_toxicity_model(
    documents: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model with ``positive_ids`` as the positive set and all ``documents`` as the unlabelled set.

    ``prior`` is the toxic fraction of the unlabelled set. No negative labels are required. Sampling drops null ids
    and deduplicates by doc_id. If there are no positives, the model always predicts the prior.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    ids = materialize(documents.select("doc_id").dropna().distinct())
    positives = hash_sample(
        ids.join(positive_ids, "doc_id", "left_semi"), "doc_id", config.max_positives
    )
    unlabelled = hash_sample(ids, "doc_id", config.max_unlabelled).withColumn(
        "unlabelled", F.lit(1)
    )
    labels = positives.withColumn("positive", F.lit(1)).join(
        unlabelled, "doc_id", "full"
    )
    texts = documents.select("doc_id", "text").join(
        broadcast_if_small(labels.fillna(0)), "doc_id"
    )
    sample, sizes = materialize_with_metrics(
        texts.groupBy("doc_id", "positive", "unlabelled").agg(
            F.max("text").alias("text")
        ),
        positive=F.sum("positive"),
        unlabelled=F.sum("unlabelled"),
    )
    if not sizes["positive"]:
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior)))
        )

    features = _select_enriched_features(
        sample, sizes["positive"], sizes["unlabelled"], config
    )
    examples = (
        map_text_batches(
            sample,
            partial(_encode_examples, features=features),
            "features array<short>, positive int, unlabelled int",
        )
        .groupBy("features")
        .agg(*[(F.sum(label) / size).alias(label) for label, size in sizes.items()])
        .orderBy("features")
        .toArrow()
    )
    return ToxicityModel(
        features,
        *_minimise_risk(examples, len(features), prior, sizes["positive"], config),
    )


def _select_enriched_features(
    sample: DataFrame,
    positive_count: int,
    unlabelled_count: int,
    config: TrainingConfig,
) -> np.ndarray:
    counts = map_text_batches(
        sample, _count_features, "feature long, positive double, unlabelled double"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("positive").alias("positive"), F.sum("unlabelled").alias("unlabelled")
    )
    pooled_rate = (F.col("positive") + F.col("unlabelled")) / (
        positive_count + unlabelled_count
    )

    def g_term(label: str, size: int) -> Column:
        return F.coalesce(
            2 * F.col(label) * F.log(F.col(label) / (pooled_rate * size)), F.lit(0.0)
        )

    g_statistic = g_term("positive", positive_count) + g_term(
        "unlabelled", unlabelled_count
    )
    enriched = totals.where(
        (F.col("positive") > pooled_rate * positive_count)
        & (g_statistic >= config.min_evidence)
    )
    return column(
        enriched.orderBy(g_statistic.desc(), "feature")
        .limit(config.max_features)
        .toArrow(),
        "feature",
    )


def _minimise_risk(
    examples: pa.Table,
    feature_count: int,
    prior: float,
    positive_count: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the PU risk with Adam, using sigmoid loss, an L1 penalty and non-negative weights.

    The negative-class risk is estimated as the unlabelled risk minus the positives' contribution. An estimate
    below zero indicates overfitting, in which case the step performs gradient ascent on that term instead.
    """
    feature_indices, lengths = flatten_list_array(examples["features"])
    row_indices = parent_indices(lengths)
    positive_weights = prior * column(examples, "positive")
    negative_weights = column(examples, "unlabelled") - positive_weights
    l1_penalty = config.sparsity * prior / np.sqrt(positive_count)

    parameters = np.append(np.zeros(feature_count), np.log(prior / (1 - prior)))
    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        scores = _sigmoid(
            parameters[-1]
            + np.bincount(row_indices, parameters[feature_indices], len(lengths))
        )
        is_overfitting = negative_weights @ scores < 0
        logit_grads = (
            scores
            * (1 - scores)
            * (
                -negative_weights
                if is_overfitting
                else negative_weights - positive_weights
            )
        )
        gradient = np.append(
            np.bincount(feature_indices, logit_grads[row_indices], feature_count)
            + l1_penalty,
            logit_grads.sum(),
        )

        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= config.learning_rate * (1 - step / config.steps) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_feature_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem in ``texts``."""
    words = Words.split(texts, _SEPARATORS)
    text_indices = [words.owners()]
    hashes = [words.hashes()]
    for stem_length in _STEM_LENGTHS_BYTES:
        has_stem = words.lengths > stem_length
        text_indices.append(text_indices[0][has_stem])
        hashes.append(mix64(words.hashes(stem_length)[has_stem]))
    return np.concatenate(text_indices).astype(np.int64), np.concatenate(hashes).view(
        np.int64
    )


def _sort_and_cap_pairs(
    text_indices: np.ndarray, features: np.ndarray, max_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | features)
    pairs = np.delete(
        pairs, np.flatnonzero(pairs[max_repeats:] == pairs[:-max_repeats])
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _match_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature index of each match, capped at the maximum term frequency."""
    text_indices, hashes = _extract_feature_hashes(texts)
    feature_indices = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    return _sort_and_cap_pairs(
        text_indices[feature_indices >= 0],
        feature_indices[feature_indices >= 0],
        _MAX_TERM_FREQUENCY,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_text_indices, hashes = _extract_feature_hashes(batch["text"])
        encoded = pa.array(hashes).dictionary_encode()
        text_indices, feature_indices = _sort_and_cap_pairs(
            all_text_indices, encoded.indices.to_numpy(), 1
        )
        counts = {
            label: np.bincount(feature_indices, column(batch, label)[text_indices])
            * 1.0
            for label in ("positive", "unlabelled")
        }
        yield pa.record_batch({"feature": encoded.dictionary, **counts})


def _encode_examples(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_indices, feature_indices = _match_features(batch["text"], features)
        feature_lists = to_list_array(
            feature_indices.astype(np.int16),
            np.bincount(text_indices, minlength=len(batch)),
        )
        yield pa.record_batch(
            {
                "features": feature_lists,
                "positive": batch["positive"],
                "unlabelled": batch["unlabelled"],
            }
        )
