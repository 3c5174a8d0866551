"""Compact summaries of the trip table: quantile sketches, distinct-count sketches and a stratified sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalake.models.gold import trip_count
from pedalake.models.silver import filter_eligible_trips
from pedalake.operators.sequences import cumulative_window
from pedalake.schemas import STATION_PAIR_KEYS
from pedalake.session import materialize

_PERCENTILES = (50, 90, 99)
_SKETCH_ENTITIES = ("route", "station", "bike")

# 2^14 registers take 16 KB at most and have a standard error of 0.8 percent.
_SKETCH_BITS = 14

_SAMPLE_HASH_BITS = 48


def duration_quantiles(silver: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate duration percentiles per start station and overall (null id). Rank error is at most n/accuracy."""
    estimates = F.percentile_approx(
        "trip_duration_seconds", [p / 100 for p in _PERCENTILES], accuracy
    )
    columns = [estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(_PERCENTILES)]
    return (
        filter_eligible_trips(silver)
        .rollup("start_station_id")
        .agg(trip_count(), *columns)
    )


def monthly_sketches(silver: DataFrame) -> DataFrame:
    """Compute each month's trip count and HyperLogLog sketches of its routes, start stations and bikes."""
    hashes = {
        "route": F.xxhash64(*STATION_PAIR_KEYS),
        "station": F.xxhash64("start_station_id"),
        "bike": F.when(F.col("bike_id").isNotNull(), F.xxhash64("bike_id")),
    }
    sketches = [
        F.hll_sketch_agg(hashes[name], _SKETCH_BITS).alias(f"{name}_sketch")
        for name in _SKETCH_ENTITIES
    ]
    return (
        filter_eligible_trips(silver)
        .groupBy(F.date_format("started_at", "yyyy-MM").alias("month"))
        .agg(trip_count(), *sketches)
    )


def distinct_usage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes, stations and bikes per month, per year and overall by merging monthly sketches."""
    periods = sketches.withColumn(
        "period", F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all")))
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(f"{name}_count")
        for name in _SKETCH_ENTITIES
    ]
    return periods.groupBy("period").agg(
        F.sum("trip_count").alias("trip_count"), *estimates
    )


def stratified_sample(silver: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample exactly ceil(n/one_in) trips per era and month, taking the lowest ride id hashes. Adds trip_month.

    The cutoff hash lies near 1/``one_in`` of the hash range, and closer for larger strata. Hashes are therefore
    counted in buckets that halve in width towards that point. Earlier buckets are selected in full, and only the
    bucket containing the cutoff is sorted. Its row count is about the square root of the sample size.
    """
    stratum_keys = ["schema_era", "trip_month"]
    ride_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "ride_id"), 64 - _SAMPLE_HASH_BITS
    )
    offset = ride_hash - 2**_SAMPLE_HASH_BITS // one_in
    bucket = (F.signum(offset) * F.ceil(F.log2(F.abs(offset) + 1))).cast("int")
    trips = silver.withColumns(
        {"trip_month": F.date_format("started_at", "yyyyMM"), "lot": bucket}
    )

    bucket_counts = trips.groupBy(*stratum_keys, "lot").agg(F.count("*").alias("held"))
    sample_size = F.ceil(F.sum("held").over(Window.partitionBy(*stratum_keys)) / one_in)
    preceding_count = F.sum("held").over(
        cumulative_window(stratum_keys, "lot")
    ) - F.col("held")
    selected_buckets = materialize(
        bucket_counts.withColumn("wanted", sample_size - preceding_count).where(
            "wanted > 0"
        )
    )

    rank_window = Window.partitionBy(
        *stratum_keys, F.when(F.col("wanted") >= F.col("held"), ride_hash)
    ).orderBy(ride_hash, "ride_id")
    ranked = trips.join(selected_buckets, [*stratum_keys, "lot"]).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.where("place <= wanted").select(*silver.columns, "trip_month")
