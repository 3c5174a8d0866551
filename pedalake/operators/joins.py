"""Join helpers for skewed and nullable keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a lookup table so that adaptive query execution (AQE) can split skewed keys across tasks.

    Spark broadcasts the lookup if its runtime size allows. Otherwise it splits skewed partitions, but only when
    both sides read directly from a shuffle, which is not the case for a lookup just aggregated by ``keys``.
    Adding the key hash as a join key forces a new shuffle on both sides.
    """
    key_hash = F.xxhash64(*keys)
    hashed_lookup = lookup.withColumn("_key_hash", key_hash)
    return (
        facts.withColumn("_key_hash", key_hash)
        .join(hashed_lookup, ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns, using null-safe equality."""
    return _null_safe_join(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys_df``; the complement of ``semi_join``."""
    return _null_safe_join(df, keys_df, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join with null-safe equality. Spark reshuffles both sides, so skewed keys are split as in ``join_lookup``."""
    renamed = keys_df.toDF(*[f"_key_{name}" for name in keys_df.columns])
    return df.join(
        renamed,
        [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys_df.columns],
        how,
    )
