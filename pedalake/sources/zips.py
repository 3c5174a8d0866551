"""Reads zip archives on executors in two passes: first their central directories, then each selected member once.

Members are streamed, so a task's memory use doesn't depend on an archive's uncompressed size.
"""

import io
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import IO
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalake.files import literal_path, task_filesystem
from pedalake.session import materialize, set_default, task_count
from pedalake.sources.listing import list_files
from pedalake.sources.pieces import CHUNK_SCHEMA, ChunkWriter, read_header
from pedalake.sources.streams import FILE_STREAM_OPTIONS

_ENTRY_SCHEMA = f"archive_name string, member_path string, size_bytes bigint, problem string, {CHUNK_SCHEMA}"
# holder is the path of the nested zip that contains the entry, or null for top-level entries.
_DIRECTORY_SCHEMA = "problem string, entries array<struct<member_path: string, size_bytes: bigint, holder: string>>"
_CORRUPTION_ERRORS = (
    EOFError,
    RuntimeError,
    ValueError,
    OverflowError,
    zlib.error,
    lzma.LZMAError,
)
_BYTES_PER_TASK = 32 << 20
_IN_MEMORY_BYTES = 256 << 20
_BATCH_BYTES = 4 << 20

MemberReader = Callable[[IO[bytes]], dict]


def read_archive_folder(
    spark: SparkSession, folder: str, bytes_per_task: int = _BYTES_PER_TASK
) -> DataFrame:
    """List a folder's zip files. They are read in place, so may exceed 2 GB; large ones are split across tasks."""
    zips_df = list_files(spark, folder, recursive=False).where(
        F.col("file_path").rlike(r"^[^._].*\.zip\z")
    )
    return materialize(_with_split_counts(zips_df, bytes_per_task))


def read_archive_stream(
    spark: SparkSession, folder: str, bytes_per_task: int = _BYTES_PER_TASK
) -> DataFrame:
    """Stream non-empty zip files as they arrive, with the same schema as ``read_archive_folder``."""
    reader = spark.readStream.format("binaryFile").options(
        pathGlobFilter="*.zip", **FILE_STREAM_OPTIONS
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    stream_df = reader.schema(schema).load(literal_path(folder))
    return _with_split_counts(
        stream_df.selectExpr("path AS location", "length AS size_bytes"), bytes_per_task
    )


def list_entry_paths(archives: DataFrame) -> DataFrame:
    """Return archive_name and member_path for each entry in a readable central directory, without decompressing."""
    directories_df = _with_zip_directories(
        _build_source_splits(archives, F.lit(None)), keep=["archive_name"]
    )
    return directories_df.select(
        "archive_name", F.explode("entries.member_path").alias("member_path")
    )


def read_entries(
    archives: DataFrame,
    nested_pattern: Column,
    path_filter: Callable[[Column], Column],
    pieces: str | None = None,
) -> DataFrame:
    """List the entries of archives from ``read_archive_folder``, or from rows of archive_name and zip_bytes.

    Each archive produces a status row with a null member_path, whose ``problem`` is the error if it is unreadable.
    Readable archives also produce a row per entry. Folder paths end in a slash, and duplicate paths keep the last
    entry. An entry that matches the archive's ``nested_pattern`` and is a readable zip is replaced by its own entries.

    Only members that pass ``path_filter`` are decompressed, so corruption in other members is ignored. Their rows
    include the header and, if ``pieces`` names a folder for chunk files, the file and byte range of their data records.
    """
    splits_df = _build_source_splits(archives, nested_pattern)
    flagged_entries = F.transform(
        "entries",
        lambda entry: entry.withField("wanted", path_filter(entry["member_path"])),
    )
    directories_df = _with_zip_directories(
        splits_df, keep=["archive_name", "source"]
    ).withColumn("entries", flagged_entries)
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    unpacked_df = directories_df.mapInArrow(
        partial(_unpack, pieces=pieces, schema=to_arrow_schema(schema)), schema
    )
    if "zip_bytes" in archives.columns:
        return unpacked_df

    unpacked_df = materialize(unpacked_df)
    status_df = unpacked_df.groupBy("archive_name").agg(
        F.min("problem").alias("problem")
    )
    corrupt_df = status_df.where(F.col("problem").isNotNull())
    entries_df = unpacked_df.where(F.col("member_path").isNotNull()).join(
        corrupt_df, "archive_name", "left_anti"
    )
    return entries_df.unionByName(status_df, allowMissingColumns=True)


def _with_split_counts(listing_df: DataFrame, bytes_per_task: int) -> DataFrame:
    return listing_df.select(
        F.substring_index("location", "/", -1).alias("archive_name"),
        "location",
        (F.floor(F.col("size_bytes") / bytes_per_task) + 1).alias("share_count"),
    )


def _build_source_splits(archives: DataFrame, nested_pattern: Column) -> DataFrame:
    """Return one row per archive split, with the archive's bytes or location as ``source``."""
    df = archives.withColumn("nested", nested_pattern.cast("string"))
    if "zip_bytes" in archives.columns:
        return df.selectExpr(
            "archive_name",
            "zip_bytes AS source",
            "nested",
            "0 AS share",
            "1 AS share_count",
        )
    split_expr = "explode(sequence(0, share_count - 1)) AS share"
    splits_df = df.selectExpr(
        "archive_name", "location AS source", "nested", split_expr, "share_count"
    )
    return splits_df.repartition(task_count(archives.sparkSession))


def _with_zip_directories(splits_df: DataFrame, keep: list[str]) -> DataFrame:
    # Limit memory use: Spark sends workers 64 MB Arrow batches by default, and both passes hold several copies of each.
    set_default(
        splits_df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        _BATCH_BYTES,
    )
    directory_schema = StructType.fromDDL(_DIRECTORY_SCHEMA)
    arrow_schema = to_arrow_schema(directory_schema)

    def read_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = zip(*batch.drop_columns("archive_name").columns)
            directories = [
                _read_zip_directory(*(value.as_py() for value in split))
                for split in splits
            ]
            columns = (
                batch.select(keep).columns
                + pa.RecordBatch.from_pylist(directories, arrow_schema).columns
            )
            yield pa.record_batch(columns, keep + directory_schema.names)

    return splits_df.mapInArrow(
        read_directories,
        StructType(splits_df.select(*keep).schema.fields + directory_schema.fields),
    )


def _read_zip_directory(
    source: bytes | str, nested_pattern: str | None, split_index: int, split_count: int
) -> dict:
    entries = {}
    try:
        with _open_zip(source) as archive:
            for entry in _deduplicate_entries(archive)[split_index::split_count]:
                is_nested = nested_pattern and re.fullmatch(
                    nested_pattern, entry.filename, re.ASCII
                )
                for entry_info in (
                    _list_nested_entries(archive, entry)
                    if is_nested
                    else [_describe_entry(entry)]
                ):
                    entries.setdefault(entry_info["member_path"], entry_info)
    except BadZipFile as error:
        return {"problem": f"damaged: {error}"}
    return {"entries": list(entries.values())}


def _list_nested_entries(archive: ZipFile, entry: ZipInfo) -> list[dict]:
    try:
        with _open_nested_zip(archive, entry) as nested_zip:
            return [
                _describe_entry(member, entry.filename)
                for member in _deduplicate_entries(nested_zip)[::-1]
            ]
    except BadZipFile:
        return [_describe_entry(entry)]


def _describe_entry(entry: ZipInfo, holder: str | None = None) -> dict:
    path = entry.filename if holder is None else f"{holder}/{entry.filename}"
    return {"member_path": path, "size_bytes": entry.file_size, "holder": holder}


def _deduplicate_entries(archive: ZipFile) -> list[ZipInfo]:
    """Return the entries in reverse order, keeping only the archive's last entry for each path."""
    return [
        entry
        for entry in reversed(archive.infolist())
        if archive.getinfo(entry.filename) is entry
    ]


def _unpack(
    batches: Iterator[pa.RecordBatch], pieces: str | None, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    with closing(ChunkWriter(pieces)) as writer:
        for batch in batches:
            rows = []
            for archive in zip(*batch.columns):
                name, source, problem, entries = (value.as_py() for value in archive)
                try:
                    members = (
                        []
                        if problem
                        else _read_selected_members(
                            source, entries, writer.add if pieces else read_header
                        )
                    )
                except BadZipFile as error:
                    problem, members = f"damaged: {error}", []
                rows += [
                    {"archive_name": name} | row
                    for row in [{"problem": problem}, *members]
                ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _read_selected_members(
    source: bytes | str, entries: list[dict], read_member: MemberReader
) -> list[dict]:
    """Read all selected members before returning any, so that a corrupt zip never produces partial results."""

    def read_if_selected(entry: dict, holder: ZipFile, name: str) -> dict:
        return (
            entry | read_member(_open_member(holder, holder.getinfo(name)))
            if entry["wanted"]
            else entry
        )

    members = []
    with _open_zip(source) as archive:
        for holder, group in groupby(entries, itemgetter("holder")):
            if holder is None:
                members += [
                    read_if_selected(entry, archive, entry["member_path"])
                    for entry in group
                ]
                continue
            try:
                with _open_nested_zip(archive, archive.getinfo(holder)) as nested_zip:
                    members += [
                        read_if_selected(
                            entry, nested_zip, entry["member_path"][len(holder) + 1 :]
                        )
                        for entry in group
                    ]
            except BadZipFile:
                members.append(_describe_entry(archive.getinfo(holder)))
    return members


@contextmanager
def _open_zip(source: bytes | str) -> Iterator[ZipFile]:
    if isinstance(source, bytes):
        stream = io.BytesIO(source)
    else:
        filesystem, path = task_filesystem(source)
        stream = io.BufferedReader(filesystem.open_input_file(path), 1 << 20)
    with stream, _reraise_as_bad_zip():
        yield ZipFile(stream)


@contextmanager
def _open_nested_zip(archive: ZipFile, entry: ZipInfo) -> Iterator[ZipFile]:
    """Open a nested zip. Large ones are read in place, which takes several passes but avoids buffering in memory."""
    with _reraise_as_bad_zip(), _open_member(archive, entry) as member:
        yield ZipFile(
            member if entry.file_size > _IN_MEMORY_BYTES else io.BytesIO(member.read())
        )


def _open_member(archive: ZipFile, entry: ZipInfo) -> IO[bytes]:
    if entry.header_offset < 0:
        raise BadZipFile("An entry lies before the start of the file")
    return archive.open(entry)


@contextmanager
def _reraise_as_bad_zip() -> Iterator[None]:
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise BadZipFile(error) from error
    except OSError as error:
        # bzip2 reports corruption with this message. Any other OSError comes from storage and must fail the task.
        if str(error) != "Invalid data stream":
            raise
        raise BadZipFile(error) from error
