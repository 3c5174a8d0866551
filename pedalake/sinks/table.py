"""A Parquet table with atomic, idempotent writes.

Spark's overwrite and append modes expose partial writes to readers and repeat them after a restart. Here every write
is an ordinary Parquet write to a new folder, committed by a small numbered JSON version pointer that lists the
table's current folders and the batches they contain. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pedalake.files import SharedPath, literal_path

POINTER_FOLDER = "versions"

_PARTITION_COLUMN = "part"
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class _VersionPointer:
    number: int = 0
    schema: dict = field(default_factory=StructType().jsonValue)
    paths: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)


def rebalance_for_write(df: DataFrame, by: Column) -> DataFrame:
    """Rebalance on ``by`` so that small partitions are written as one file each and large ones are split."""
    return (
        df.withColumn(_PARTITION_COLUMN, by)
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


class Table:
    """A versioned Parquet table. A write tagged with ``batch_ids`` is a no-op if they are all already committed.

    For IDs such as ``stream#7`` and ``stream#8`` only the latest is kept, since a stream retries only its last batch.
    ``by`` partitions a write by an expression, whose values must be low-cardinality, non-null and path-safe.
    Rows are shuffled on it first, unless ``arranged`` indicates that each task already has only a few of its values.
    ``staged`` lists previously written folders to commit along with the new rows, without copying them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        on_publish: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.location = location
        self._on_publish = on_publish
        self._latest_seen = _VersionPointer()

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def schema(self) -> StructType:
        """Return the table schema, which is empty before the first write."""
        return StructType.fromJson(self._current().schema)

    def locations(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data folders, optionally filtered by partition. Any Parquet reader can read them."""
        paths = self._current().paths
        return [
            path
            for path in paths
            if partitions is None
            or path.rpartition(f"/{_PARTITION_COLUMN}=")[2] in partitions
        ]

    def batches(self) -> set[str]:
        """Return the committed batch IDs."""
        return set(self._current().batches)

    def holds(self, *batch_ids: str) -> bool:
        """Return whether all the given batches are already committed, or False if none are given."""
        return bool(batch_ids) and self.batches().issuperset(batch_ids)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, which later writes do not affect. Columns missing from older files are null."""
        return self.read_folders(self.locations(partitions))

    def read_last_write(self) -> DataFrame:
        """Read only the rows added by the latest write."""
        return self.read_folders(self._current().added)

    def read_folders(self, locations: Iterable[str]) -> DataFrame:
        """Read a subset of the table's ``locations``."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.location}")
        if paths := sorted(map(literal_path, locations)):
            return self.spark.read.schema(self.schema()).parquet(
                *paths, recursiveFileLookup=True
            )
        return self.spark.createDataFrame([], self.schema()).limit(0)

    def adopt(self, location: str) -> None:
        """Initialize the table from existing Parquet files, which are never copied or modified."""
        if self.exists():
            raise FileExistsError(f"{self.location} already holds a table")
        schema = self.spark.read.parquet(
            literal_path(location), recursiveFileLookup=True
        ).schema
        paths = [SharedPath(self.spark, location).qualified()]
        self._publish(_VersionPointer(1, schema.jsonValue(), paths, added=paths))

    def stage(self, df: DataFrame, by: str) -> dict[str, str]:
        """Write rows without committing. Return a folder per value of column ``by``, which the files omit."""
        folder = self._new_folder()
        prefix = f"{_PARTITION_COLUMN}="
        df.withColumnRenamed(by, _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder, compression=_COMPRESSION)
        children = sorted(SharedPath(self.spark, folder).child_names())
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in children
            if name.startswith(prefix)
        }

    def replace(
        self,
        df: DataFrame,
        *batch_ids: str,
        by: Column | None = None,
        arranged: bool = False,
        staged: Collection[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df``, reset its committed batches to ``batch_ids`` and return the stored rows."""
        if not self.holds(*batch_ids):
            self._write(
                _VersionPointer(self.version()), (), df, batch_ids, by, arranged, staged
            )
        return self.read()

    def append(self, df: DataFrame, *batch_ids: str, by: Column | None = None) -> None:
        """Append rows, creating the table if needed. New columns extend the schema without rewriting existing files."""
        self.swap((), df, *batch_ids, by=by)

    def swap(
        self,
        locations: Collection[str],
        df: DataFrame,
        *batch_ids: str,
        by: Column | None = None,
        arranged: bool = False,
        staged: Collection[str] = (),
    ) -> None:
        """Replace a subset of the table's ``locations`` with ``df``. Earlier batches stay recorded as committed."""
        if not self.holds(*batch_ids):
            self._write(self._current(), locations, df, batch_ids, by, arranged, staged)

    def _write(
        self,
        base: _VersionPointer,
        removed_paths: Collection[str],
        df: DataFrame,
        batch_ids: Iterable[str],
        by: Column | None,
        arranged: bool,
        staged: Collection[str],
    ) -> None:
        if by is None:
            folder = self._new_folder()
            df.write.parquet(folder, compression=_COMPRESSION)
            added_paths = [*staged, folder]
        else:
            partitioned_df = (
                df if arranged else rebalance_for_write(df, by)
            ).withColumn(_PARTITION_COLUMN, by)
            added_paths = [
                *staged,
                *self.stage(partitioned_df, _PARTITION_COLUMN).values(),
            ]

        base_schema = StructType.fromJson(base.schema)
        schema = StructType(
            base_schema.fields
            + [column for column in df.schema if column.name not in base_schema.names]
        )
        retained_paths = [path for path in base.paths if path not in removed_paths]
        committed_ids = list(
            {
                batch_id.partition("#")[0]: batch_id
                for batch_id in [*base.batches, *batch_ids]
            }.values()
        )
        self._publish(
            _VersionPointer(
                base.number + 1,
                schema.jsonValue(),
                retained_paths + added_paths,
                committed_ids,
                added_paths,
            )
        )

    def _new_folder(self) -> str:
        return f"{self.location}/data/{self.version() + 1:08}-{uuid.uuid4().hex[:12]}"

    def _publish(self, pointer: _VersionPointer) -> None:
        self._file_of(pointer.number).create_text(json.dumps(asdict(pointer)))
        self._latest_seen = pointer
        if self._on_publish:
            self._on_publish(self)

    def _current(self) -> _VersionPointer:
        """Return the latest pointer. Versions have no gaps, so exponential search keeps long histories cheap."""
        version, step = self._latest_seen.number, 1
        while step:
            if self._file_of(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._latest_seen.number:
            self._latest_seen = _VersionPointer(
                **json.loads(self._file_of(version).read_text())
            )
        return self._latest_seen

    def _file_of(self, version: int) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.location}/{POINTER_FOLDER}/{version:08}.json"
        )
