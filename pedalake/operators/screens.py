"""Bloom filters that select candidate rows for a join or deduplication, so all other rows can skip the shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.session import materialize, materialize_with_metrics

KEY_HASH_COLUMN = "_key_hash"
BLOOM_FILTER_BYTES = 128 << 20

# Memory footprint of one 64-bit word in a broadcast hash table.
_BYTES_PER_WORD = 64
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def key_hash(key: str) -> Column:
    """Return the hash column that identifies a key in the Bloom filter. Nulls are hashed too, so null matches null."""
    return F.xxhash64(key).alias(KEY_HASH_COLUMN)


@dataclass(frozen=True)
class KeyScreen:
    """A Bloom filter over a set of keys, stored as a broadcast table of bounded size.

    There are no false negatives, but false positives are possible, so an exact check must follow. Rows with equal
    keys always get the same result. Exceeding the filter's capacity only raises the false positive rate.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def of(
        cls, hashes: DataFrame, count: int, max_bytes: int = BLOOM_FILTER_BYTES
    ) -> "KeyScreen":
        """Build a filter from ``key_hash`` values, sized for about ``count`` rows."""
        word_count = min(count // _KEYS_PER_WORD, max_bytes // _BYTES_PER_WORD) or 1
        words = hashes.groupBy(_word(word_count).alias("_word")).agg(
            F.bit_or(_bits()).alias("_bits")
        )
        return cls(materialize(words), word_count)

    @classmethod
    def of_repeats(
        cls, hashes: DataFrame, max_bytes: int = BLOOM_FILTER_BYTES
    ) -> "KeyScreen":
        """Build a filter from the ``key_hash`` values that occur more than once."""
        duplicates = (
            hashes.groupBy(KEY_HASH_COLUMN)
            .count()
            .where("count > 1")
            .select(KEY_HASH_COLUMN)
        )
        duplicates, metrics = materialize_with_metrics(duplicates, keys=F.count("*"))
        return cls.of(duplicates, metrics["keys"], max_bytes)

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean column that flags candidate rows. ``key`` must have the same type as the filter's keys."""
        hashed = df.select("*", key_hash(key))
        joined = hashed.join(
            F.broadcast(self.words), _word(self.word_count) == F.col("_word"), "left"
        )
        all_bits_set = F.col("_bits").bitwiseAND(_bits()).eqNullSafe(_bits())
        return joined.withColumn(output_col, all_bits_set).drop(
            KEY_HASH_COLUMN, "_word", "_bits"
        )

    def candidates(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.mark(df, key, "_candidate").where("_candidate").drop("_candidate")

    def others(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter; the complement of ``candidates``."""
        return (
            self.mark(df, key, "_candidate").where("NOT _candidate").drop("_candidate")
        )


def _word(word_count: int) -> Column:
    return F.shiftrightunsigned(KEY_HASH_COLUMN, 6 * _BITS_PER_KEY) % word_count


def _bits() -> Column:
    bit_positions = (
        f"int(shiftright({KEY_HASH_COLUMN}, {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
