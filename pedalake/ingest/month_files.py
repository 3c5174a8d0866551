"""Combines each month's CSV archive members, ordered by archive name and member path.

Unzipping, decoding and parsing run in parallel across archives. The records are staged as chunks on shared
storage, so only one small metadata row per member is shuffled. Each output file is limited to a single writer task,
which just copies bytes in constant memory.
"""

import io
import logging
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.files import SharedPath, write_file_atomically, task_filesystem
from pedalake.ingest.archives import (
    PUBLICATION_SCHEDULE,
    SKIPPED_TABLE,
    Publication,
    is_accepted,
    route_entries,
    skipped_archives,
)
from pedalake.operators.row_streams import map_rows
from pedalake.operators.sequences import with_running_totals
from pedalake.session import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    task_count,
)
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.landing import month_file_path
from pedalake.sources.pieces import (
    CHUNK_RANGE_COLUMNS,
    to_csv_bytes,
    read_csv_records,
    iter_member_streams,
)

LANDING_FOLDER = "landing"
MONTHS_TABLE = "reports.landed_months"

_FILE_SCHEMA = "month_key string, landing_path string, member_count bigint, header array<string>, record_count bigint"
_RECORD_SCHEMA = "month_key string, record_no bigint, archive_name string, member_path string, fields array<string>"

log = logging.getLogger(__name__)


def land_archives(
    archives: DataFrame,
    warehouse: Warehouse,
    schedule: Publication = PUBLICATION_SCHEDULE,
) -> DataFrame:
    """Write or overwrite one CSV per month in the warehouse's landing folder, and report skipped archives.

    Returns one row per written month.
    """
    with SharedPath(
        warehouse.spark, warehouse.folder("work")
    ).temporary_child() as staging_dir:
        entries = route_entries(archives, staging_dir, schedule)
        routed, metrics = materialize_with_metrics(
            entries, taken=F.count_if(is_accepted()), unreadable=F.count("problem")
        )
        log.info(
            "Taking %d CSV files; %d archives are damaged or unexpected",
            metrics["taken"],
            metrics["unreadable"],
        )
        months = write_month_files(
            routed.where(is_accepted()), warehouse.folder(LANDING_FOLDER)
        )
        return warehouse.replace_all(
            {MONTHS_TABLE: months, SKIPPED_TABLE: skipped_archives(routed)}
        )[MONTHS_TABLE]


def month_records(
    archives: DataFrame, schedule: Publication = PUBLICATION_SCHEDULE
) -> DataFrame:
    """Return each month's records with their source member, numbered in the order of the combined file.

    Running totals of the record counts give each member's starting offset, so the records are never shuffled.
    """
    spark = archives.sparkSession
    members = materialize(
        route_entries(archives, new_scratch_path(spark, "pieces"), schedule).where(
            is_accepted()
        )
    )
    with_totals = with_running_totals(
        members,
        ["month_key"],
        F.col("archive_name"),
        ["member_path"],
        last=F.col("record_count"),
    )

    def enumerate_records(member_rows: Iterator[dict]) -> Iterator[dict]:
        for member, stream in iter_member_streams(member_rows):
            records = read_csv_records(io.BufferedReader(stream), "utf-8")
            for record_no, fields in enumerate(
                records, member["last"] - member["record_count"] + 1
            ):
                yield member | {"record_no": record_no, "fields": fields}

    partitioned = with_totals.repartition(
        task_count(spark), *CHUNK_RANGE_COLUMNS
    ).sortWithinPartitions(*CHUNK_RANGE_COLUMNS)
    return map_rows(partitioned, enumerate_records, _RECORD_SCHEMA)


def write_month_files(members: DataFrame, landing_root: str) -> DataFrame:
    """Return a lazy plan that concatenates member records into one file per month and yields one row per file."""

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            _write_file(landing_root, month, group)
            for month, group in groupby(rows, itemgetter("month_key"))
        )

    by_month = members.repartition(task_count(members.sparkSession), "month_key")
    ordered = by_month.sortWithinPartitions("month_key", "archive_name", "member_path")
    return map_rows(
        ordered.select("month_key", "header", "record_count", *CHUNK_RANGE_COLUMNS),
        write_partition,
        _FILE_SCHEMA,
    )


def _write_file(landing_root: str, month_key: str, members: Iterator[dict]) -> dict:
    filesystem, root = task_filesystem(landing_root)
    path = month_file_path(month_key)
    summary = {"member_count": 0, "header": None, "record_count": 0}

    def iter_chunks() -> Iterator[bytes]:
        for member, stream in iter_member_streams(members):
            if summary["header"] is None and member["header"] is not None:
                summary["header"] = member["header"]
                yield to_csv_bytes([member["header"]])
            while chunk := stream.read(1 << 20):
                yield chunk
            summary["member_count"] += 1
            summary["record_count"] += member["record_count"]

    write_file_atomically(filesystem, f"{root}/{path}", iter_chunks())
    return {"month_key": month_key, "landing_path": path} | summary
