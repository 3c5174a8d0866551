"""Byte-level BPE encoding and decoding with Spark higher-order functions."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalake.files import normalize_uri, task_filesystem
from pedalake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    coalesce_batches,
    run_start_mask,
    to_list_array,
)
from pedalake.llm.expressions import large_literal, let
from pedalake.llm.vocabulary import Vocabulary
from pedalake.llm.words import Batches, map_text_batches
from pedalake.session import materialize, task_count

_RANK_BUCKETS = 1 << 15
_LONG_WORD_BYTES = 48
_WORDS_PER_TASK = 50_000
# A text is a list of runs. Each holds either the token ids of consecutive common words or one index into new_words.
_RUN_COLUMNS = (
    "known_ids array<array<int>>, new_word array<int>, new_words array<binary>"
)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    common_words: int = 1_000_000,
    block_words: int = 1_000_000,
) -> DataFrame:
    """Tokenize ``documents``, returning the ``keep`` columns and the ``token_ids`` of the full text for each row.

    Up to ``common_words`` of the most frequent words are encoded once into a lookup table in shared scratch storage.
    Tasks look up about ``block_words`` words at a time and encode each document's remaining distinct words on the
    fly. Only word counts are shuffled, and neither setting affects the token ids.

    Null and empty texts produce no ids. Special token names are encoded as ordinary text. Duplicate rows are
    preserved. Texts and words have no length limit. Columns not in ``keep`` are ignored; empty input returns no rows.
    """
    rank_map = _rank_map(documents.sparkSession, vocabulary)
    texts = documents.select(
        F.struct(*keep).alias("kept"), F.make_valid_utf8("text").alias("text")
    )
    frequent_words = _common_words(texts, vocabulary.pattern, common_words)
    lookup_table = materialize(
        frequent_words.withColumn("ids", _WordMerger(F.col("word"), rank_map).ids())
    )
    lookup_uris = [normalize_uri(uri) for uri in lookup_table.inputFiles()]
    schema = StructType(
        [*texts.select("kept").schema.toNullable(), *StructType.fromDDL(_RUN_COLUMNS)]
    )
    runs = map_text_batches(
        texts,
        partial(
            _lookup_common_words,
            pattern=vocabulary.pattern,
            size=block_words,
            common=lookup_uris,
        ),
        schema,
    )

    def resolve_runs(new_ids: Column) -> Column:
        return F.zip_with(
            "known_ids",
            "new_word",
            lambda ids, index: F.coalesce(F.get(new_ids, index), ids),
        )

    token_ids = F.flatten(
        let(
            F.transform("new_words", lambda word: _WordMerger(word, rank_map).ids()),
            resolve_runs,
        )
    )
    return runs.select("kept.*", token_ids.alias("token_ids"))


def decode(
    token_ids: Column | str, vocabulary: Vocabulary, spark: SparkSession | None = None
) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and an out-of-vocabulary id raises an error.

    Use the returned column with DataFrames from ``spark``, which defaults to the active session.
    """
    pieces = large_literal(
        spark or SparkSession.active(), pa.array(vocabulary.pieces, pa.binary())
    )
    unknown_id_error = F.raise_error(F.lit("A token id is not in the vocabulary."))
    token_bytes = F.transform(
        token_ids,
        lambda token_id: F.coalesce(F.get(pieces, token_id), unknown_id_error),
    )
    # Use strings as raw byte containers, since only strings can be concatenated in linear time.
    return F.array_join(token_bytes.cast("array<string>"), "").cast("binary")


@dataclass(frozen=True)
class _WordMerger:
    """Builds the column expressions that apply BPE merges to one word.

    Each byte starts as its own piece. A merge removes the boundary between the lowest-ranked pair of adjacent pieces,
    leftmost first. Merging stops when no pair has a rank.
    """

    content: Column
    rank_map: Column

    def ids(self) -> Column:
        length = F.length(self.content)
        bounds = F.sequence(F.lit(1), length + 1)
        steps = F.array_repeat(F.lit(0), length - 1)
        short_word_ids = F.aggregate(
            steps,
            bounds,
            lambda acc, _: self._merge_first(acc),
            lambda acc: self._ids_of(acc),
        )
        long_word_ids = F.aggregate(
            steps,
            F.struct(bounds.alias("bounds"), F.lit(True).alias("changed")),
            lambda acc, _: F.when(
                acc["changed"], self._merge_all(acc["bounds"])
            ).otherwise(acc),
            lambda acc: self._ids_of(acc["bounds"]),
        )
        return F.when(length <= _LONG_WORD_BYTES, short_word_ids).otherwise(
            long_word_ids
        )

    def _merge_first(self, bounds: Column) -> Column:
        """Merge the leftmost lowest-ranked pair. Rank and index are bit-packed so that one minimum finds both."""
        pairs = self._spans(bounds, 2)
        packed_ranks = F.transform(
            pairs, lambda pair, index: F.shiftleft(self._rank(pair), 8).bitwiseOR(index)
        )
        inner_bound = F.get(bounds, F.array_min(packed_ranks).bitwiseAND(255) + 1)
        return F.coalesce(F.array_remove(bounds, inner_bound), bounds)

    def _merge_all(self, bounds: Column) -> Column:
        """Merge all lowest-ranked pairs at once, so that a long word needs far fewer steps than it has bytes.

        This is equivalent to merging one at a time, because a trained token ranks after its constituent tokens.
        """

        def mark_merges(ranks: Column) -> Column:
            matches = let(
                F.array_min(ranks),
                lambda lowest: F.transform(
                    ranks, lambda rank: F.when(rank == lowest, "x")
                ),
            )
            # Like BPE merges, regex replacement is left to right and non-overlapping. "i" marks a boundary to remove.
            return F.regexp_replace(F.array_join(matches, "", "-"), "x.", "-i").cast(
                "binary"
            )

        def drop_marked_bounds(marks: Column) -> Column:
            remaining = F.filter(
                bounds, lambda _, index: F.substring(marks, index + 1, 1) != b"i"
            )
            return F.struct(
                remaining.alias("bounds"),
                F.contains(marks, F.lit(b"i")).alias("changed"),
            )

        ranks = F.transform(self._spans(bounds, 2), lambda pair: self._rank(pair))
        return let(let(ranks, mark_merges), drop_marked_bounds)

    def _ids_of(self, bounds: Column) -> Column:
        return F.transform(
            F.array_compact(self._spans(bounds, 1)), lambda piece: self._rank(piece)
        )

    def _spans(self, bounds: Column, pieces: int) -> Column:
        """Return the bytes of the next ``pieces`` pieces at each boundary, or null if too few remain."""
        ends = F.slice(bounds, pieces + 1, F.size(bounds))
        return F.zip_with(
            bounds,
            ends,
            lambda start, end: F.substring(self.content, start, end - start),
        )

    def _rank(self, piece: Column) -> Column:
        return F.get(self.rank_map, F.crc32(piece).bitwiseAND(_RANK_BUCKETS - 1))[piece]


def _rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build the piece-to-rank lookup as small maps bucketed by CRC32, since Spark map lookups are linear scans."""
    buckets = np.fromiter(map(zlib.crc32, vocabulary.pieces), np.int64) % _RANK_BUCKETS
    ranks = pa.array(np.argsort(buckets, kind="stable"), pa.int32())
    offsets = pa.array(
        lengths_to_offsets(np.bincount(buckets, minlength=_RANK_BUCKETS)), pa.int32()
    )
    pieces = pa.array(vocabulary.pieces, pa.binary()).take(ranks)
    return large_literal(spark, pa.MapArray.from_arrays(offsets, pieces, ranks))


def _common_words(texts: DataFrame, pattern: str, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short words as bytes, bounding both row count and row size."""
    words = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(f"(?U){pattern}"), 0)).alias(
            "word"
        )
    )
    counts = materialize(
        words.where(F.octet_length("word") <= _LONG_WORD_BYTES).groupBy("word").count()
    )

    # The histogram is safe to collect: there are at most sqrt(2 * total occurrences) distinct counts.
    common_count, cutoff = 0, 1
    for frequency, word_count in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if frequency == 1 or common_count + word_count > limit:
            cutoff = frequency
            break
        common_count += word_count
    frequent_words = counts.where(F.col("count") > cutoff).select(
        F.col("word").cast("binary")
    )
    num_partitions = min(
        task_count(texts.sparkSession), 1 + common_count // _WORDS_PER_TASK
    )
    return frequent_words.repartition(num_partitions)


def _lookup_common_words(
    batches: Batches, pattern: str, size: int, common: list[str]
) -> Batches:
    find_words = regex.compile(pattern).findall
    lookup_table = None

    def split_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [
            find_words(text or "", concurrent=False)
            for text in batch["text"].to_pylist()
        ]
        return pa.record_batch(
            {"kept": batch["kept"], "words": pa.array(words, pa.list_(pa.binary()))}
        )

    for block in coalesce_batches(
        map(split_words, batches),
        size,
        lambda batch: len(batch["words"].values) + len(batch),
    ):
        if lookup_table is None:
            lookup_table = pa.concat_tables(map(_read_file, common))
        runs = _build_run_columns(block["words"].combine_chunks(), lookup_table)
        yield pa.record_batch({"kept": block["kept"].combine_chunks(), **runs})


def _read_file(location: str) -> pa.Table:
    filesystem, path = task_filesystem(location)
    with pq.ParquetFile(path, filesystem=filesystem) as file:
        return file.read(use_threads=False)


def _build_run_columns(
    texts: pa.ListArray, common: pa.Table
) -> dict[str, pa.ListArray]:
    """Build the ``_RUN_COLUMNS`` arrays from texts that are already split into words."""
    encoded = texts.flatten().dictionary_encode()
    text_indices = parent_indices(texts.value_lengths().to_numpy())
    words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    matched = common.filter(pc.is_in(common["word"], words))
    ids = (
        matched["ids"]
        .combine_chunks()
        .take(pc.index_in(words, matched["word"]).take(codes))
    )

    is_new = ids.is_null().to_numpy(zero_copy_only=False)
    run_starts = np.flatnonzero(
        run_start_mask(text_indices) | run_start_mask(is_new) | is_new
    )
    pairs, pair_indices = np.unique(
        text_indices[is_new] * np.int64(len(words)) + codes[is_new], return_inverse=True
    )
    new_text_indices, new_codes = np.divmod(pairs, len(words))
    run_counts, new_counts = (
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices[run_starts], new_text_indices)
    )

    new_word = np.full(len(run_starts), -1, np.int32)
    new_word[is_new[run_starts]] = (
        pair_indices - lengths_to_offsets(new_counts)[text_indices[is_new]]
    )
    known_ids = pa.ListArray.from_arrays(
        ids.offsets.take(np.append(run_starts, len(ids))), ids.values
    )
    return {
        "known_ids": to_list_array(known_ids, run_counts),
        "new_word": to_list_array(new_word, run_counts),
        "new_words": to_list_array(words.take(new_codes), new_counts),
    }
