"""Distributed file listing. Folders are listed in tasks, so large listings are never collected in one process."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalake.files import SharedPath, task_filesystem
from pedalake.session import create_report_df, task_count

# size_bytes is null for folders.
_LISTING_SCHEMA = "location string, size_bytes bigint, modified_at timestamp"


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Return each file's location, size_bytes, modified_at and file_path (relative to ``folder``).

    Unlike Spark's file sources, this also lists empty and hidden files.
    """
    root = SharedPath(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"There is no folder {folder}")
    entries_df = create_report_df(
        spark, [(root.qualified(), None, None)], _LISTING_SCHEMA
    )
    entries_df = entries_df.mapInArrow(
        partial(_expand_folders, recursive=False), _LISTING_SCHEMA
    )
    if recursive:
        entries_df = entries_df.repartition(task_count(spark)).mapInArrow(
            partial(_expand_folders, recursive=True), _LISTING_SCHEMA
        )
    relative_path = F.substr("location", F.lit(len(root.qualified()) + 2))
    return entries_df.where("size_bytes IS NOT NULL").withColumn(
        "file_path", relative_path
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for location in (
            batch["location"].filter(batch["size_bytes"].is_null()).to_pylist()
        ):
            filesystem, path = task_filesystem(location)
            entries = filesystem.get_file_info(FileSelector(path, recursive=recursive))
            rows = [
                (location + entry.path.removeprefix(path), entry.size, entry.mtime)
                for entry in entries
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(batch.schema.names, row)) for row in rows], batch.schema
            )
