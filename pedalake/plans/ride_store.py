"""Maintains silver with incremental merges instead of rebuilding it from the full history."""

from collections import Counter
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from pedalake.files import literal_path
from pedalake.models.silver import (
    DEFAULT_RULES,
    SILVER_TABLE,
    SilverRules,
    deduplicate_rides,
    dedup_order,
    with_quality_flags,
)
from pedalake.operators.dates import MULTI_MONTH_PARTITION, interval_month_partition
from pedalake.operators.joins import union_all
from pedalake.operators.ranking import top_n_per_group
from pedalake.operators.screens import (
    KEY_HASH_COLUMN,
    BLOOM_FILTER_BYTES,
    KeyScreen,
    key_hash,
)
from pedalake.plans.loads import list_loads
from pedalake.schemas import TRIP_COLUMNS, RawTrips
from pedalake.session import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    small_splits,
)
from pedalake.sinks.table import Table, rebalance_for_write
from pedalake.sinks.warehouse import Warehouse

_SYNC_MARKER_PREFIX = "rides as of version#"
_MERGE_START_PREFIX = "merged since version#"

# Batches up to this size are repartitioned by month, since each task would otherwise write a tiny file per month.
_SMALL_BATCH_ROWS = 250_000
# A month partition that reaches this many folders is compacted into one.
_MAX_FOLDERS = 8


class _StagedBatch(NamedTuple):
    """A batch written to staging. The ``placed`` trips are in ``folders``, which are committed to silver as is.

    ``rivals`` are potential duplicates. ``loose`` trips are unique, but invalid or not yet partitioned by month.
    ``sole_folders`` contain everything except the potential duplicates.
    """

    folders: list[str]
    sole_folders: list[str]
    placed: DataFrame
    rivals: DataFrame
    loose: DataFrame


class RideStore:
    """Merges ride records into a silver table partitioned by month, updating only the affected partitions.

    The store maintains three kinds of state. A narrow index maps each ride to every month it has been stored in.
    Tombstones retain a ride's latest record when it is invalid, so an older valid record can't restore a deleted ride
    and merges are order-independent. A change log records the rows each merge removed and added. Silver is committed
    last, so an interrupted merge is safe to retry despite any partial state it wrote.

    Only rides with multiple records, existing or incoming, are shuffled for deduplication. A Bloom filter of at most
    ``broadcast_bytes`` identifies them. The other valid trips in a large batch are written once, without a shuffle,
    to folders shared by silver and the change log.
    """

    broadcast_bytes = BLOOM_FILTER_BYTES

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = SILVER_TABLE,
        rules: SilverRules = DEFAULT_RULES,
    ):
        self.warehouse = warehouse
        self.rules = rules
        self.table = warehouse.table(name)
        self._state = f"state.{name.partition('.')[2]}"
        self._index = warehouse.table(f"{self._state}_months")
        self._tombstones = warehouse.table(f"{self._state}_tombstones")

    def silver(self) -> DataFrame:
        """Read the silver table."""
        return self.table.read()

    def silver_in(self, months: list[str]) -> DataFrame:
        """Read the partitions covering trips that start or end in the given months. May include other trips."""
        return self.table.read([*months, MULTI_MONTH_PARTITION])

    def needs_rebuild(self) -> bool:
        """Return whether a full build has overwritten silver, leaving no usable merge state."""
        return self.table.exists() and not _max_batch_number(
            self.table, _MERGE_START_PREFIX
        )

    def rebuild(self, raw: RawTrips) -> None:
        """Rebuild silver and the merge state from all of bronze."""
        with small_splits(self.warehouse.spark):
            self._start(
                self.rules.conform(raw), *[load.name for load in list_loads(*raw)]
            )

    def merge_loads(self, raw: RawTrips) -> None:
        """Merge each bronze load that has not been applied yet, oldest first."""
        if self.needs_rebuild():
            self.rebuild(raw)
        for load in list_loads(*raw):
            if not self.table.holds(load.name):
                self.merge(self.rules.conform(raw.where(load.holds_row())), load.name)
        if not self.table.exists():
            self.rebuild(raw)

    def merge(self, trips: DataFrame, *batch_names: str) -> None:
        """Atomically upsert and delete by ride ID, appending to a month partition unless rows are removed from it.

        ``trips`` is evaluated twice and must produce the same ride IDs both times.
        """
        if self.needs_rebuild():
            raise RuntimeError(
                "A full build has replaced silver; rebuild the store before merging."
            )
        with small_splits(self.warehouse.spark):
            if not self.table.exists():
                self._start(trips, *batch_names)
            elif not self.table.holds(*batch_names):
                self._merge(trips, batch_names)

    def mark(self) -> str:
        """Return the batch name that marks a derived table as synced to the current silver version."""
        return f"{_SYNC_MARKER_PREFIX}{self.table.version()}"

    def version_in(self, derived_table: Table) -> int:
        """Return the silver version in a derived table's latest ``mark``, or 0 if not synced since the last rebuild."""
        version = _max_batch_number(derived_table, _SYNC_MARKER_PREFIX)
        return (
            version
            if version >= _max_batch_number(self.table, _MERGE_START_PREFIX) > 0
            else 0
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the silver rows removed (weight -1) and added (weight 1) since ``version``, or all rows if it is 0."""
        if not version:
            return self.silver().withColumn("weight", F.lit(1))
        change_logs = [
            self._changes(number).read()
            for number in range(version + 1, self.table.version() + 1)
        ]
        deltas = union_all(
            [self.table.read([]).withColumn("weight", F.lit(1)), *change_logs]
        )
        # Rides without duplicates are logged without a weight, so treat them as inserts.
        return deltas.fillna(1, "weight").where(
            (F.col("weight") != 0) & self.rules.accepts()
        )

    def _start(self, trips: DataFrame, *batch_names: str) -> None:
        hashes, row_count = _materialize_id_hashes(trips)
        staged = self._stage(
            trips, row_count, KeyScreen.of_repeats(hashes, self.broadcast_bytes)
        )
        deduplicated = staged.loose.unionByName(
            materialize(deduplicate_rides(staged.rivals))
        )
        invalid = deduplicated.where(~self.rules.accepts())
        self._side_by_side(
            lambda: self._index.replace(
                _build_index_rows(deduplicated.unionByName(staged.placed))
            ),
            lambda: self._tombstones.swap(
                self._tombstones.locations(), invalid, by=_tombstone_partition()
            ),
        )
        silver = with_quality_flags(deduplicated.where(self.rules.accepts()))
        start_marker = f"{_MERGE_START_PREFIX}{self.table.version() + 1}"
        self.table.replace(
            silver,
            start_marker,
            *batch_names,
            by=_trip_partition(),
            staged=staged.folders,
        )

    def _merge(self, trips: DataFrame, batch_names: tuple[str, ...]) -> None:
        hashes, row_count = _materialize_id_hashes(trips)
        duplicate_filter, matched_months = self._contested(hashes, row_count)
        months_to_compact = self._crowded_months()
        staged = self._stage(trips, row_count, duplicate_filter, months_to_compact)
        tombstones = self._tombstones.read({month[:4] for month in matched_months})
        existing_dfs = [
            self.table.read(matched_months | months_to_compact).select(*TRIP_COLUMNS),
            tombstones,
        ]
        deltas, months_with_deletes = self._judge(
            staged, *[duplicate_filter.candidates(df, "ride_id") for df in existing_dfs]
        )
        is_valid = self.rules.accepts()
        weight = F.col("weight")
        new_records = deltas.where(weight > 0).drop("weight").unionByName(staged.loose)

        self._index.append(_build_index_rows(new_records.unionByName(staged.placed)))
        self._tombstones.append(new_records.where(~is_valid), by=_tombstone_partition())
        months_to_rewrite = months_to_compact | months_with_deletes
        retained = deltas.where(
            (weight > 0) | ((weight == 0) & _trip_partition().isin(*months_to_rewrite))
        ).drop("weight")
        if months_to_compact:
            retained = retained.unionByName(
                duplicate_filter.others(
                    self.table.read(months_to_compact), "ride_id"
                ).select(*TRIP_COLUMNS)
            )
        unchanged = duplicate_filter.others(
            self.table.read(months_to_rewrite - months_to_compact), "ride_id"
        )
        rows_to_rebalance = with_quality_flags(
            retained.unionByName(staged.loose).where(is_valid)
        )
        updated = unchanged.unionByName(
            rebalance_for_write(rows_to_rebalance, _trip_partition())
        )
        stale_locations = self.table.locations(months_to_rewrite)
        self.table.swap(
            stale_locations,
            updated,
            *batch_names,
            by=_trip_partition(),
            arranged=True,
            staged=staged.folders,
        )

    def _judge(
        self, staged: _StagedBatch, existing: DataFrame, tombstones: DataFrame
    ) -> tuple[DataFrame, set[str]]:
        """Write the next version's change log. Return the potential duplicates' deltas and the months with deletes."""
        change_log = self._changes(self.table.version() + 1)
        observation = Observation()
        months = F.collect_set(
            F.when(self.rules.accepts() & (F.col("weight") < 0), _trip_partition())
        ).alias("months")
        deltas = with_quality_flags(
            _compute_merge_deltas(existing, tombstones, staged.rivals)
        )
        change_log.replace(
            deltas.observe(observation, months), staged=staged.sole_folders
        )
        written_deltas = change_log.read_folders(
            set(change_log.locations()).difference(staged.sole_folders)
        )
        return written_deltas.select(*TRIP_COLUMNS, "weight"), set(
            observation.get["months"]
        )

    def _contested(
        self, hashes: DataFrame, row_count: int
    ) -> tuple[KeyScreen, set[str]]:
        """Return a key filter for incoming rides with duplicates, and the months those rides have been stored in."""
        candidates = KeyScreen.of(hashes, row_count, self.broadcast_bytes).candidates(
            self._index.read(), "ride_id"
        )
        matches = candidates.select(key_hash("ride_id"), "month").join(
            hashes, KEY_HASH_COLUMN, "left_semi"
        )
        matches, metrics = materialize_with_metrics(
            matches, months=F.collect_set("month")
        )
        return KeyScreen.of_repeats(
            hashes.union(matches.select(KEY_HASH_COLUMN)), self.broadcast_bytes
        ), set(metrics["months"])

    def _crowded_months(self) -> set[str]:
        folder_counts = Counter(
            location.rpartition("=")[2] for location in self.table.locations()
        )
        return {
            month for month, count in folder_counts.items() if count >= _MAX_FOLDERS
        }

    def _stage(
        self,
        trips: DataFrame,
        row_count: int,
        duplicate_filter: KeyScreen,
        months_to_compact: Collection[str] = (),
    ) -> _StagedBatch:
        """Cast and stage a batch in one pass, partitioning its rows by the processing they still need."""
        is_final = (
            F.lit(row_count > _SMALL_BATCH_ROWS)
            & self.rules.accepts()
            & ~_trip_partition().isin(*months_to_compact)
        )
        staging_partition = (
            F.when(F.col("is_rival"), "rivals")
            .when(is_final, _trip_partition())
            .otherwise("loose")
        )
        flagged_trips = with_quality_flags(trips)
        classified_trips = (
            duplicate_filter.mark(flagged_trips, "ride_id", "is_rival")
            .withColumn("place", staging_partition)
            .drop("is_rival")
        )
        folders = self.table.stage(classified_trips, "place")

        def read_staged(*partitions: str) -> DataFrame:
            if paths := [
                literal_path(folders[name]) for name in partitions if name in folders
            ]:
                reader = self.warehouse.spark.read.schema(flagged_trips.schema)
                return reader.parquet(*paths, recursiveFileLookup=True).select(
                    *TRIP_COLUMNS
                )
            return (
                self.warehouse.spark.createDataFrame(
                    [], flagged_trips.schema.toNullable()
                )
                .select(*TRIP_COLUMNS)
                .limit(0)
            )

        months = [name for name in folders if name not in ("rivals", "loose")]
        unique_ride_folders = [
            folder for name, folder in folders.items() if name != "rivals"
        ]
        return _StagedBatch(
            [folders[month] for month in months],
            unique_ride_folders,
            read_staged(*months),
            read_staged("rivals"),
            read_staged("loose"),
        )

    def _changes(self, version: int) -> Table:
        return self.warehouse.table(f"{self._state}_changes/{version:08}")

    def _side_by_side(self, *writes) -> None:
        run_concurrently(self.warehouse.spark, lambda write: write(), writes)


def _materialize_id_hashes(trips: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the hash of each row's ride ID, and return the hashes and the row count."""
    hashes, metrics = materialize_with_metrics(
        trips.select(key_hash("ride_id")), count=F.count("*")
    )
    return hashes, metrics["count"]


def _compute_merge_deltas(
    existing: DataFrame, tombstones: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the incoming records to apply (weight 1) and the existing records, superseded (-1) or unchanged (0).

    Existing records take precedence in a tie. At most three records per ride are needed: its existing row, its latest
    tombstone and its latest incoming record. Each task drops any beyond three before the shuffle.
    """
    ride_window = Window.partitionBy("ride_id")
    is_new = F.col("is_new")
    records = existing.unionByName(deduplicate_rides(tombstones)).withColumn(
        "is_new", F.lit(False)
    )
    records = records.unionByName(incoming.withColumn("is_new", F.lit(True)))
    records = top_n_per_group(records, ["ride_id"], [is_new, *dedup_order()], 3, "seat")
    row_number = F.row_number().over(ride_window.orderBy(*dedup_order(), is_new))
    ranked = records.withColumn("wins", row_number == 1).withColumn(
        "challenged", F.max(is_new).over(ride_window)
    )
    weight = F.when(is_new, 1).when(F.expr("challenged AND NOT wins"), -1).otherwise(0)
    return ranked.where("wins OR NOT is_new").select(
        *TRIP_COLUMNS, weight.alias("weight")
    )


def _trip_partition() -> Column:
    return interval_month_partition("started_at", "ended_at")


def _tombstone_partition() -> Column:
    """Partition tombstones by year, since there are so few that monthly partitions would produce tiny files."""
    return F.substring(_trip_partition(), 1, 4)


def _build_index_rows(trips: DataFrame) -> DataFrame:
    return trips.select("ride_id", _trip_partition().alias("month"))


def _max_batch_number(table: Table, prefix: str) -> int:
    return max(
        (
            int(name.removeprefix(prefix))
            for name in table.batches()
            if name.startswith(prefix)
        ),
        default=0,
    )
