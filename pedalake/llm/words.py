"""Vectorized word tokenization and hashing over the UTF-8 bytes of text batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pedalake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    mix64,
    run_start_mask,
)
from pedalake.session import set_default

# Hashing needs about 20 times the text size in working memory.
_SLICE_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Batches = Iterator[pa.RecordBatch]


def build_byte_class_table(members: bytes) -> bytes:
    """Build a translation table that maps bytes in ``members`` to 1 and all others to 0."""
    return bytes(value in members for value in range(256))


WHITE_SPACE = build_byte_class_table(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Words:
    """Words from a batch of texts, stored as byte ranges of ``content``. ``counts`` holds the word count per text."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into words on ``separators``, which must include the space. Null texts produce no words."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        content = b" ".join([b"", *encoded, b" " * 8])
        is_separator = np.frombuffer(content.translate(separators), bool)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        starts = np.ascontiguousarray(boundaries[::2])
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        return cls(
            content,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, text_starts)),
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes, after ASCII lowercasing."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        uint64_windows = np.ndarray(
            len(self.content) - 7, "<u8", self.content.lower(), strides=(1,)
        )
        hashes = mix64(
            uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        offsets = 8 * (positions_in_runs(extra_chunk_counts) + 1)
        chunks = (
            uint64_windows[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return parent_indices(self.counts)


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram of ``width`` words. N-grams never cross text boundaries."""
    count = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, width):
        ngram_hashes = mix64(ngram_hashes) + hashes[offset : offset + count]
    within_text = text_indices[:count] == text_indices[width - 1 : width - 1 + count]
    return ngram_hashes[within_text], text_indices[:count][within_text]


def map_text_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with low memory use: each batch holds about 1 MB of ``text``, or one longer text."""
    # By default Spark buffers 64 MB per task and holds several copies off-heap.
    set_default(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", 4 * _SLICE_BYTES
    )

    def process_partition(batches: Batches) -> Batches:
        yield from function(_split_batches(batches))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES)
        )
        for start, end in zip(slice_starts, [*slice_starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)
