"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame

from pedalake.ingest.bronze import Bronze
from pedalake.models.conform import conform
from pedalake.session import small_splits
from pedalake.sinks.warehouse import Warehouse


class StreamJob(ABC):
    """Applies a stream's micro-batches to tables with idempotent writes.

    On restart, Spark replays the unfinished batch with the same ID, and tables that have already committed it
    skip the write. The stream's checkpoint is stored in the same warehouse as those tables.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process one micro-batch. Implementations must pass ``batch_id`` to every table write."""

    def follow(
        self,
        stream: DataFrame,
        interval: str | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Process all new data and stop, or keep running if given a trigger ``interval`` such as "5 minutes".

        ``transform`` converts each micro-batch into the input that the job expects.
        """

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            self.absorb(transform(batch_df), f"{self.name}#{batch_number}")

        writer = stream.writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        writer = writer.option(
            "checkpointLocation", self.warehouse.folder(f"streams/{self.name}")
        )
        # Set the split size here because Spark plans each batch's scan before invoking the foreachBatch callback.
        with small_splits(stream.sparkSession):
            writer.start().awaitTermination()

    def follow_bronze(self, interval: str | None = None) -> None:
        """Run ``follow`` on the bronze tables as conformed trips, reading only committed rows that were not retracted."""
        bronze = Bronze(self.warehouse)
        self.follow(
            bronze.write_stream(),
            interval,
            lambda writes: conform(bronze.rows_of(writes)),
        )
