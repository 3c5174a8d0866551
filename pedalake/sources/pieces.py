"""Pieces: files on shared storage in which a task collects the data records of its CSV members, as clean CSV."""

import csv
import io
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import IO

from pedalake.files import task_filesystem

CHUNK_SCHEMA = "header array<string>, record_count bigint, piece string, piece_start bigint, piece_bytes bigint"
CHUNK_RANGE_COLUMNS = ["piece", "piece_start", "piece_bytes"]

_RECORDS_PER_BATCH = 4096


class ChunkWriter:
    """Appends members to one chunk file. Each task attempt uses a unique name, so retries never overwrite live data."""

    def __init__(self, folder: str | None):
        self._location = f"{folder}/{uuid.uuid4().hex}.csv"
        self._stream = None
        self._size = 0

    def add(self, member: IO[bytes]) -> dict:
        """Append a member's records, excluding the header, and return its ``CHUNK_SCHEMA`` values."""
        if self._stream is None:
            filesystem, path = task_filesystem(self._location)
            filesystem.create_dir(path.rpartition("/")[0])
            self._stream = filesystem.open_output_stream(path)
        records = read_csv_records(member)
        header = next(records, None)
        start_offset = self._size
        record_count = 0
        for batch in _batch_records(records):
            self._size += self._stream.write(to_csv_bytes(batch))
            record_count += len(batch)
        chunk_range = {
            "piece": self._location,
            "piece_start": start_offset,
            "piece_bytes": self._size - start_offset,
        }
        return {"header": header, "record_count": record_count} | chunk_range

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()


def read_header(member: IO[bytes]) -> dict:
    """Return a member's header record. The rest is decompressed only to verify the checksum."""
    records = read_csv_records(member)
    header = next(records, None)
    while member.read(1 << 20):
        pass
    return {"header": header}


def iter_member_streams(members: Iterable[dict]) -> Iterator[tuple[dict, IO[bytes]]]:
    """Yield each member with a stream of its staged records. Consecutive members of a chunk share a file handle."""
    for location, chunk_members in groupby(members, itemgetter("piece")):
        filesystem, path = task_filesystem(location)
        with filesystem.open_input_file(path) as chunk_file:
            for member in chunk_members:
                yield member, chunk_file.get_stream(
                    member["piece_start"], member["piece_bytes"]
                )


def read_csv_records(
    stream: IO[bytes], encoding: str = "utf-8-sig"
) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return csv.reader(
        io.TextIOWrapper(stream, encoding=encoding, errors="replace", newline="")
    )


def _batch_records(records: Iterable[list[str]]) -> Iterator[list[list[str]]]:
    """Yield records in batches of bounded size, skipping empty lines."""
    non_empty_records = filter(None, records)
    while batch := list(islice(non_empty_records, _RECORDS_PER_BATCH)):
        yield batch


def to_csv_bytes(records: list[list[str]]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue().encode()
