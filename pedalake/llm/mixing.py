"""Mix sources to target weights, assigning blocks of documents to shards as a global random shuffle would."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    mix64,
)
from pedalake.llm.prefix_sums import with_prefix_sums
from pedalake.llm.tables import fetch_documents, row_key
from pedalake.session import materialize, create_report_df, task_count

WORD = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires a population of fewer than a billion items.
_MAX_BLOCKS = 900_000_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix. Sizes are in words.

    ``weights`` is either a mapping from source to weight (default 0) or a function that computes weights from the list
    of sources, sorted by code point with null last. The mix is ``volume`` times the corpus size and includes each
    document at most ``max_epochs`` times. Blocks of about ``block_words`` are assigned to shards of about
    ``shard_words``.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_words: int = 2_000_000
    seed: int = 0


def mix_sources(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Build the corpus planned by ``plan_mix``: one row per sampled copy, with epoch, shard and shard_order added.

    Each shard is in a single partition, randomly ordered by shard_order. The added columns overwrite any existing
    columns with the same names.
    """
    copies = plan_mix(documents, recipe).select("row_key", F.inline("copies"))
    sampled_docs = fetch_documents(copies, documents, row_key("source", "text"))
    return sampled_docs.repartition(
        task_count(documents.sparkSession), "shard"
    ).sortWithinPartitions("shard", "shard_order")


def plan_mix(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Plan how many times each document is sampled and which shard gets each copy, without shuffling any text.

    Returns one row per input row: doc_id, size, source_size, target, taken (sampled words, including repeats), source,
    row_key and copies, an array of (epoch, shard, shard_order).

    Each source is a stream of its documents in a seeded random order, repeated until its target is reached.
    Documents are never split: one is sampled if its midpoint is before the target, so a source misses its target by
    at most half a document. Streams are divided into blocks, and a splitting tree allocates exact counts to shards.

    Null is treated as a regular source. Null and blank texts have size 0 and are never sampled. Duplicate rows and
    rows with a null id count as separate documents. More than ``MAX_SOURCES`` sources raises ``ValueError``.
    Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = materialize(
        documents.select(
            "source",
            word_count.alias("size"),
            row_key("source", "text").alias("row_key"),
        )
    )
    names, sizes = _source_sizes(doc_sizes)
    weights = (
        recipe.weights(names)
        if callable(recipe.weights)
        else [recipe.weights.get(name, 0) for name in names]
    )
    targets = capped_targets(
        np.array(weights, float), recipe.max_epochs * sizes, recipe.volume * sizes.sum()
    )

    sources = create_report_df(
        spark,
        list(
            zip(
                names,
                range(len(names)),
                sizes.tolist(),
                lengths_to_offsets(sizes).tolist(),
                targets.tolist(),
            )
        ),
        "name string, source_number int, source_size long, source_start long, target double",
    )
    with_source_stats = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    with_sort_key = with_source_stats.withColumn(
        "draw", F.xxhash64(F.lit(recipe.seed), "row_key")
    )
    streams, _ = with_prefix_sums(with_sort_key, ["source_number", "draw"], "size")

    copy_struct = F.struct(
        "epoch",
        "shard",
        F.xxhash64("draw", "rows_before", "epoch").alias("shard_order"),
    )
    plan = (
        _place(streams, targets, recipe)
        .groupBy("rows_before", "row_key", "size", "source_size", "target", "source")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("shard").isNotNull(), copy_struct))
            ).alias("copies")
        )
    )
    sampled_words = (F.col("size") * F.size("copies")).alias("taken")
    return plan.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "row_key",
        "copies",
    )


def capped_targets(weights: np.ndarray, caps: np.ndarray, budget: float) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess until no target exceeds its cap."""
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("Weights must be finite and not negative.")
    targets = np.zeros(len(weights))
    below_cap = weights > 0
    while below_cap.any():
        remaining = budget - targets[~below_cap].sum()
        targets[below_cap] = remaining * weights[below_cap] / weights[below_cap].sum()
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        below_cap &= ~over_cap
    return targets


def shard_block_ranges(
    quotas: np.ndarray, shard: int, shard_count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks assigned to preceding shards and the number assigned to ``shard``.

    Each tree node splits its blocks between the two halves of its shard range with a multivariate hypergeometric
    sample. Sampling is seeded per node, so shards can traverse the tree independently and get consistent results.
    """
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shard_count
    while high - low > 1:
        mid = (low + high) // 2
        left_total = (
            total_blocks * mid // shard_count - total_blocks * low // shard_count
        )
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_total)
        if shard < mid:
            high, quotas = mid, left_quotas
        else:
            low = mid
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
    return offsets, quotas


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""
    indices = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = (np.log2(sizes) // 2 + 1).astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = indices[pending] >> bits
        right = indices[pending] & mask
        key = keys[pending]
        for _ in range(4):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ (mix64(right + key) & mask)
        indices[pending] = (left << bits) | right
        pending = pending[indices[pending] >= sizes[pending]]
    return indices.astype(np.int64)


def _source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], np.ndarray]:
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES} sources; map them to coarser ones first."
        )
    return [name for name, _ in totals], np.array(
        [size for _, size in totals], np.int64
    )


def _place(streams: DataFrame, targets: np.ndarray, recipe: MixRecipe) -> DataFrame:
    """Return one row per sampled copy with its epoch and shard. Unsampled documents get one row with both null."""
    spark = streams.sparkSession
    block_words = max(recipe.block_words, math.ceil(targets.sum() / _MAX_BLOCKS))
    shard_count = math.ceil(targets.sum() / recipe.shard_words)
    quotas = np.ceil(targets / block_words).astype(np.int64)
    shards = spark.range(
        0, shard_count, numPartitions=max(1, min(shard_count, task_count(spark)))
    )
    sample_blocks = partial(
        _sample_blocks, quotas=quotas, shard_count=shard_count, seed=recipe.seed
    )
    blocks = shards.mapInArrow(
        sample_blocks, "source_number int, block long, shard int"
    )

    midpoint = F.col("amount_before") - F.col("source_start") + F.col("size") / 2
    last_epoch = (
        F.ceil(F.try_divide(F.col("target") - midpoint, "source_size")).cast("int") - 1
    )
    epochs = F.when(
        (F.col("size") > 0) & (last_epoch >= 0), F.sequence(F.lit(0), last_epoch)
    )
    block = F.floor((F.col("epoch") * F.col("source_size") + midpoint) / block_words)
    # Give unsampled documents unique, non-matching block ids to avoid the skew that null join keys would cause.
    copies = streams.withColumn("epoch", F.explode_outer(epochs))
    copies = copies.withColumn("block", F.coalesce(block, -1 - F.col("rows_before")))
    return copies.join(blocks.hint("shuffle_hash"), ["source_number", "block"], "left")


def _sample_blocks(
    batches: Iterator[pa.RecordBatch], quotas: np.ndarray, shard_count: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Assign shards disjoint ranges of a per-source permutation, so every block is sampled exactly once."""
    keys = np.random.default_rng(seed).integers(
        1 << 63, size=len(quotas), dtype=np.uint64
    )
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, counts = shard_block_ranges(quotas, shard, shard_count, seed)
            source_ids = parent_indices(counts)
            block_ids = permute(
                offsets[source_ids] + positions_in_runs(counts),
                quotas[source_ids],
                keys[source_ids],
            )
            yield pa.record_batch(
                {
                    "source_number": source_ids,
                    "block": block_ids,
                    "shard": np.full_like(source_ids, shard),
                }
            )
