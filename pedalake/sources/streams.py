"""Helpers for streaming Parquet files and replaying stored tables as streams."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalake.files import SharedPath, literal_path
from pedalake.session import new_scratch_path, task_count

# Without maxFileAge, Spark ignores late-arriving files with an old modification time. Without recursiveFileLookup,
# a glob character in one file name makes Spark read the other files in that micro-batch twice.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}

MAX_BATCH_BYTES = 256 << 30
REPLAY_BATCHES = 3
_FILES_PER_REPLAY_BATCH = 8


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, regardless of their age."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, **FILE_STREAM_OPTIONS
    )
    return reader.parquet(literal_path(input_dir))


def replay_batch_bytes(
    spark: SparkSession, location: str, num_batches: int = REPLAY_BATCHES
) -> int:
    """Return the batch size that replays a folder in about ``num_batches`` batches, capped at ``MAX_BATCH_BYTES``.

    The size includes headroom, because batches contain whole files and so fall slightly short of the limit.
    """
    return min(
        math.ceil(SharedPath(spark, location).total_bytes() / (num_batches - 0.5)) + 1,
        MAX_BATCH_BYTES,
    )


def replay(spark: SparkSession, location: str, schema: StructType | str) -> DataFrame:
    """Replay an entire stored table as a stream of several micro-batches, to backfill a job.

    Files are read in place. A table with fewer files than batches is first split into more files, in row order.
    """
    df = spark.read.schema(schema).parquet(literal_path(location))
    if len(df.inputFiles()) < REPLAY_BATCHES:
        file_count = REPLAY_BATCHES * _FILES_PER_REPLAY_BATCH
        location = new_scratch_path(spark, "replay")
        partition_id = (
            F.col("_metadata.row_index") * file_count / max(df.count(), 1)
        ).cast("int")
        df.repartitionById(file_count, partition_id).write.parquet(location)
    return read_parquet_stream(
        spark, location, schema, replay_batch_bytes(spark, location)
    )


def replay_in_order(df: DataFrame, sort_key: Column) -> DataFrame:
    """Replay ``df`` as several micro-batches in ascending ``sort_key`` order. Ties may span multiple files."""
    spark = df.sparkSession
    location = new_scratch_path(spark, "replay")
    df.repartitionByRange(
        task_count(spark), sort_key, F.xxhash64(*df.columns)
    ).write.parquet(location)
    SharedPath(spark, location).date_children_by_name()
    return read_parquet_stream(
        spark, location, df.schema, replay_batch_bytes(spark, location)
    )
