"""Selects documents that resemble a target set by importance resampling (Xie et al., NeurIPS 2023)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.llm.arrays import GOLDEN_GAMMA, column, run_start_mask
from pedalake.llm.prefix_sums import with_prefix_sums
from pedalake.llm.tables import broadcast_if_small, hash_sample, row_key
from pedalake.llm.words import Words, map_text_batches, hash_ngrams

# Each feature family (unigrams and bigrams, of words and of word shapes) has its own range of hash buckets.
_FAMILY_BITS = 13
_BUCKETS = 4 << _FAMILY_BITS
# Map ASCII letters and digits to their character class. Non-ASCII bytes count as lowercase; symbols are unchanged.
_BYTE_SHAPES = np.arange(256, dtype=np.uint8)
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")


def fit_log_ratios(
    documents: DataFrame,
    target_ids: DataFrame,
    max_targets: int = 200_000,
    smoothing: float = 30.0,
) -> np.ndarray:
    """Estimate the log ratio of target to raw probability for each n-gram bucket.

    The raw model is fitted on all ``documents``. The target model is fitted on those whose doc_id is in a sample of at
    most ``max_targets`` of ``target_ids``. Both add ``smoothing`` pseudo-counts per bucket, at the target's scale,
    which shrinks the log ratios of sparse buckets towards 0. Without any target text, all log ratios are 0.
    """
    targets = hash_sample(target_ids.select("doc_id").distinct(), "doc_id", max_targets)
    labelled = documents.select("doc_id", "text").join(
        broadcast_if_small(targets.withColumn("is_target", F.lit(True))),
        "doc_id",
        "left",
    )
    counts = map_text_batches(
        labelled, _count_ngrams, "bucket long, raw long, target long"
    )
    totals = (
        counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, target = (
        np.bincount(column(totals, "bucket"), column(totals, name), _BUCKETS)
        for name in ("raw", "target")
    )
    return np.log(
        (target + smoothing) / (raw * target.sum() / max(raw.sum(), 1) + smoothing)
    )


def resample(
    documents: DataFrame,
    log_ratios: np.ndarray,
    count: int | None = None,
    tolerance: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``count`` documents without replacement, in proportion to their importance weights.

    Returns one row per input row: doc_id, n_words, log_weight, sample_rank (1-based), kept and row_key. The sample is
    the exact global top-k by log weight plus Gumbel noise. ``count`` defaults to the number of documents that resemble
    the target, meaning that their log weight per word is at least ``-tolerance``.

    Null and blank texts have a null weight and rank and are never sampled. The noise is derived from a hash of id and
    text, so results are deterministic. Duplicate rows get consecutive ranks. Texts are never truncated. Other columns
    are ignored, and empty input returns no rows.
    """
    weights = map_text_batches(
        documents.select(row_key("text").alias("row_key"), "text"),
        partial(_compute_log_weights, log_ratios=log_ratios),
        "row_key struct<doc_id: long, content: long>, n_words long, log_weight double",
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 12) + 0.5
    ) / 2**52
    has_words = F.col("n_words") > 0
    scored = weights.withColumns(
        {
            "draw": F.when(
                has_words, F.log(-F.log(uniform)) - F.col("log_weight")
            ).otherwise(float("inf")),
            "plausible": (
                has_words & (F.col("log_weight") >= -tolerance * F.col("n_words"))
            ).cast("long"),
        }
    )
    ranked, plausible_count = with_prefix_sums(scored, ["draw", "row_key"], "plausible")
    return ranked.select(
        "row_key.doc_id",
        "n_words",
        F.when(has_words, F.col("log_weight")).alias("log_weight"),
        F.when(has_words, F.col("rows_before") + 1).alias("sample_rank"),
        (
            has_words
            & (F.col("rows_before") < (plausible_count if count is None else count))
        ).alias("kept"),
        "row_key",
    )


def filter_sampled(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Filter ``documents`` to the rows selected by ``resample``. If any duplicate was rejected, all are dropped."""
    rejected_keys = broadcast_if_small(sample.where("NOT kept").select("row_key"))
    keyed = documents.select(
        row_key("text").alias("row_key"), F.struct("*").alias("document")
    )
    return keyed.join(rejected_keys, "row_key", "left_anti").select("document.*")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts = np.zeros(_BUCKETS, np.int64)
    target_counts = np.zeros(_BUCKETS, np.int64)
    for batch in batches:
        is_target = batch["is_target"].is_valid().to_numpy(zero_copy_only=False)
        for buckets, doc_indices in _hashed_ngrams(Words.split(batch["text"])):
            raw_counts += np.bincount(buckets, minlength=_BUCKETS)
            target_counts += np.bincount(
                buckets[is_target[doc_indices]], minlength=_BUCKETS
            )
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "target": target_counts[nonzero],
        }
    )


def _compute_log_weights(
    batches: Iterator[pa.RecordBatch], log_ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words.split(batch["text"])
        log_weights = np.zeros(len(batch))
        for buckets, doc_indices in _hashed_ngrams(words):
            log_weights += np.bincount(doc_indices, log_ratios[buckets], len(batch))
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "n_words": words.counts,
                "log_weight": log_weights,
            }
        )


def _hashed_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and document indices of the n-grams in each feature family."""
    hashes = words.hashes()
    doc_indices = words.owners()
    families = (
        hash_ngrams(tokens, doc_indices, width)
        for tokens in (hashes, _word_shape_features(words, hashes, doc_indices))
        for width in (1, 2)
    )
    for family, (ngrams, ngram_doc_indices) in enumerate(families):
        buckets = (ngrams * GOLDEN_GAMMA >> np.uint64(64 - _FAMILY_BITS)).view(np.int64)
        yield buckets + (family << _FAMILY_BITS), ngram_doc_indices


def _word_shape_features(
    words: Words, hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Encode language-independent word shapes: leading and trailing byte classes, plus short-word and repeat flags."""
    content = np.frombuffer(words.content, np.uint8)
    shapes = np.zeros((len(hashes), 8), np.uint8)
    for feature, offsets in enumerate(
        [words.starts, words.starts + 1, words.starts + words.lengths - 1]
    ):
        shapes[:, feature] = _BYTE_SHAPES[content[offsets]]
    shapes[:, 3] = words.lengths <= 4
    shapes[:, 4] = run_start_mask(hashes) | run_start_mask(doc_indices)
    return shapes.view(np.uint64).ravel()
