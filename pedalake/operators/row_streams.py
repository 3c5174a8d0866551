"""Sequential row processing within a partition, such as writing a file, using Arrow batches for data transfer."""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema_ddl: str,
    rows_at_once: int = 4096,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as dicts. Output keys not in ``schema_ddl`` are dropped."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(rows_at_once)
        )
        results = transform(row for chunk in chunks for row in chunk.to_pylist())
        while output_rows := list(islice(results, rows_at_once)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(transform_batches, schema_ddl)
