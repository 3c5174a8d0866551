"""Word shingling and a lossless prefilter for documents that share enough shingles to have a near duplicate."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pedalake.llm.arrays import (
    column,
    flatten_list_array,
    lengths_to_offsets,
    coalesce_batches,
    mix64,
    run_start_mask,
    to_list_array,
)
from pedalake.llm.words import Words, map_text_batches, hash_ngrams
from pedalake.session import task_count

_SHINGLE_BATCH_SIZE = 700_000
_SHINGLES_PER_BUCKET = 2_000_000
_POSTINGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "holders": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int32()),
        "codes": pa.list_(pa.int32()),
        "repeated": pa.list_(pa.int32()),
    }
)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the 64-bit hashes of each text's distinct shingles, and the shingle count per text.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = Words.split(texts)
    hashes = words.hashes()
    word_doc_indices = words.owners()
    shingles, doc_indices = hash_ngrams(hashes, word_doc_indices, width)
    for word_count in set(words.counts[(words.counts > 0) & (words.counts < width)]):
        word_mask = (words.counts == word_count)[word_doc_indices]
        short_shingles, short_docs = hash_ngrams(
            hashes[word_mask], word_doc_indices[word_mask], word_count
        )
        pos = np.searchsorted(doc_indices, short_docs)
        shingles = np.insert(shingles, pos, short_shingles)
        doc_indices = np.insert(doc_indices, pos, short_docs)

    shingles = mix64(shingles)
    for doc_shingles in np.split(shingles, np.flatnonzero(run_start_mask(doc_indices))):
        doc_shingles.sort()
    is_first = run_start_mask(shingles) | run_start_mask(doc_indices)
    return shingles[is_first], np.bincount(doc_indices[is_first], minlength=len(texts))


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Compute the shingle set of each (id, text) row and return id, size and shingles."""
    return map_text_batches(
        documents,
        partial(_compute_shingle_sets, width=width),
        "id long, size long, shingles array<long>",
    )


def set_fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """Return id, content, size and a 128-bit fingerprint of the shingle set for each (id, content, text) row."""
    schema = (
        "id long, content long, size long, fingerprint struct<low: long, high: long>"
    )
    return map_text_batches(
        documents, partial(_compute_fingerprints, width=width), schema
    )


def count_shared_shingles(
    documents: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """For each (id, text) row, return id and ``shared``, an upper bound on the shingles it shares with other rows.

    Ids with no shared shingles are omitted. Shingles are shuffled as packed 32-bit codes in buckets of bounded size,
    so hash collisions are rare and can only increase a count. A shingle duplicated within a task is counted map-side
    and shuffled only once, so a passage common to every document costs no more than a rare one.
    """
    bucket_count = max(
        task_count(documents.sparkSession),
        math.ceil(total_shingles / _SHINGLES_PER_BUCKET),
    )
    postings = map_text_batches(
        documents,
        partial(_build_postings, width=width, bucket_count=bucket_count),
        "bucket long, holders array<long>, counts array<int>, codes array<int>, repeated array<int>",
    )
    partial_counts = postings.groupBy("bucket").applyInArrow(
        lambda bucket: _count_shared_in_bucket(bucket, bucket_count),
        "bucket long, holders array<long>, counts array<long>",
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _sum_shared_counts, "id long, shared long"
    )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, sizes = hash_shingles(batch["text"], width)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": sizes,
                "shingles": to_list_array(shingles.view(np.int64), sizes),
            }
        )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, sizes = hash_shingles(batch["text"], width)
        prefix_sums = (
            np.cumsum(np.insert(lane, 0, 0))[lengths_to_offsets(sizes)]
            for lane in (shingles, mix64(shingles))
        )
        sums = pa.StructArray.from_arrays(
            [np.diff(lane).view(np.int64) for lane in prefix_sums], ["low", "high"]
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "content": batch["content"],
                "size": sizes,
                "fingerprint": sums,
            }
        )


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, bucket_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield one postings row per bucket for each coalesced batch.

    ``codes`` lists the shingles that occur once in the batch, with their document ids run-length encoded in
    ``holders`` and ``counts``. ``repeated`` lists the duplicated codes. An extra row with null codes carries the
    per-document counts of shingles already known to be shared.
    """
    shingle_batches = _compute_shingle_sets(batches, width)
    for batch in coalesce_batches(
        shingle_batches,
        _SHINGLE_BATCH_SIZE,
        lambda b: len(b["shingles"].values) + len(b),
    ):
        shingles, sizes = flatten_list_array(batch["shingles"])
        doc_ids = np.repeat(column(batch, "id"), sizes)
        keys = (shingles >> 32) % bucket_count << 32 | shingles & 0xFFFFFFFF
        is_duplicate, duplicate_keys = _find_duplicates(keys)

        matched_ids, counts = np.unique(doc_ids[is_duplicate], return_counts=True)
        arbitrary_bucket = hash(tuple(matched_ids[:8].tolist())) % bucket_count
        yield pa.RecordBatch.from_pylist(
            [{"bucket": arbitrary_bucket, "holders": matched_ids, "counts": counts}],
            _POSTINGS_SCHEMA,
        )

        keys = keys[~is_duplicate]
        doc_ids = doc_ids[~is_duplicate]
        order = np.argsort(
            (keys >> 32).astype(np.min_scalar_type(bucket_count)), kind="stable"
        )
        yield _pack_postings(keys[order], doc_ids[order], duplicate_keys)


def _pack_postings(
    keys: np.ndarray, doc_ids: np.ndarray, duplicate_keys: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket.

    Keys store the bucket in the high 32 bits and the code in the low 32 bits, and must be sorted by bucket.
    """
    run_starts = np.flatnonzero(run_start_mask(keys >> 32) | run_start_mask(doc_ids))
    buckets = np.union1d(keys[run_starts] >> 32, duplicate_keys >> 32)

    def group_by_bucket(values: np.ndarray, value_keys: np.ndarray) -> pa.ListArray:
        return to_list_array(
            values,
            np.diff(np.searchsorted(value_keys >> 32, buckets), append=len(values)),
        )

    columns = [
        group_by_bucket(doc_ids[run_starts], keys[run_starts]),
        group_by_bucket(
            np.diff(run_starts, append=len(keys)).astype(np.int32), keys[run_starts]
        ),
        group_by_bucket(keys.astype(np.int32), keys),
        group_by_bucket(duplicate_keys.astype(np.int32), duplicate_keys),
    ]
    return pa.record_batch([buckets, *columns], _POSTINGS_SCHEMA)


def _count_shared_in_bucket(bucket: pa.Table, bucket_count: int) -> pa.Table:
    """Count each document's shared shingles in this bucket, then rebucket by id hash for the final aggregation."""
    preaggregated = bucket.filter(bucket["codes"].is_null())
    postings = bucket.filter(bucket["codes"].is_valid())
    doc_ids, counts, codes, duplicates = (
        flatten_list_array(postings[name])[0] for name in _POSTINGS_SCHEMA.names[1:]
    )
    is_shared, _ = _find_duplicates(np.concatenate([codes, duplicates]))
    doc_ids, counts = np.unique(
        np.repeat(doc_ids, counts)[is_shared[: len(codes)]], return_counts=True
    )
    doc_ids = np.concatenate([doc_ids, flatten_list_array(preaggregated["holders"])[0]])
    counts = np.concatenate([counts, flatten_list_array(preaggregated["counts"])[0]])

    doc_buckets = (mix64(doc_ids.view(np.uint64)) % bucket_count).view(np.int64)
    order, (buckets, sizes) = np.argsort(doc_buckets, kind="stable"), np.unique(
        doc_buckets, return_counts=True
    )
    packed = {
        "holders": to_list_array(doc_ids[order], sizes),
        "counts": to_list_array(counts[order], sizes),
    }
    return pa.table({"bucket": buckets, **packed})


def _sum_shared_counts(credits: pa.Table) -> pa.Table:
    ids, inverse = np.unique(
        flatten_list_array(credits["holders"])[0], return_inverse=True
    )
    return pa.table(
        {
            "id": ids,
            "shared": np.bincount(
                inverse, flatten_list_array(credits["counts"])[0]
            ).astype(np.int64),
        }
    )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur more than once, and the distinct duplicated values in ascending order."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_first = run_start_mask(sorted_values)
    is_last = np.roll(is_first, -1)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[~(is_first & is_last)]] = True
    return is_duplicate, sorted_values[is_first & ~is_last]
