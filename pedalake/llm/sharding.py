"""Contiguous shards of equal byte size, cut from global prefix sums. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.llm.prefix_sums import with_prefix_sums
from pedalake.llm.tables import fetch_documents, row_key
from pedalake.operators.joins import join_lookup
from pedalake.session import materialize, materialize_with_metrics, task_count


def assign_shards(
    documents: DataFrame, shard_count: int, group_slack: float = 0.01
) -> DataFrame:
    """One row per row of ``documents``: doc_id, size, text_crc32, shard, slot and row_key.

    Documents are laid end to end in the order of their texts' hashes, which shuffles the corpus and puts equal texts
    side by side. The line is cut at equal byte targets, and a document falls in the shard that holds its middle.
    Equal texts move as one, unless together they exceed both the largest document and ``group_slack`` of a shard:
    balance comes first. Slots count from 0 in each shard.

    A size is the text's UTF-8 bytes plus one for a separator. A null text counts as empty, with checksum 0. Repeated
    rows and null ids get slots of their own. With too few documents, or one longer than a shard, some shards stay
    empty. Other columns are ignored, and an empty table gives no rows.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1.")
    content = F.coalesce("text", F.lit("")).cast("binary")
    measured = documents.select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
        row_key("text").alias("row_key"),
    )
    summed, total = with_prefix_sums(measured, ["text_hash", "doc_id"], "size")
    line, seen = materialize_with_metrics(summed, largest=F.max("size"))

    movable_bytes = max(seen["largest"] or 0, int(group_slack * total / shard_count))
    groups = (
        line.groupBy("text_hash")
        .agg(
            F.min("amount_before").alias("amount_before"),
            F.sum("size").alias("size"),
            F.count("*").alias("copies"),
        )
        .where((F.col("copies") > 1) & (F.col("size") <= movable_bytes))
        .select(
            "text_hash", _shard_by_midpoint(shard_count, total).alias("group_shard")
        )
    )
    shard = F.coalesce("group_shard", _shard_by_midpoint(shard_count, total))
    placed = materialize(
        join_lookup(line, groups, ["text_hash"], "left").withColumn("shard", shard)
    )

    first_rows = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    slot = (F.col("rows_before") - F.col("first_row")).alias("slot")
    numbered = placed.join(F.broadcast(first_rows), "shard")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot, "row_key")


def write_shards(documents: DataFrame, folder: str, shard_count: int) -> None:
    """Write the documents as Parquet to a new ``folder``, with a ``slot`` column and a subfolder ``shard=N`` each.

    Many tasks share a shard. Its files, taken in the order of their names, hold its documents in slot order. Columns
    named shard or slot are replaced.
    """
    plan = assign_shards(documents, shard_count).select("row_key", "shard", "slot")
    placed = fetch_documents(plan, documents, row_key("text"))
    ranges = placed.repartitionByRange(
        task_count(documents.sparkSession), "shard", "slot"
    )
    ranges.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _shard_by_midpoint(shard_count: int, total: int) -> Column:
    """In decimals, since bytes times shards can exceed 64 bits."""
    return F.expr(
        f"int(CAST(2 * amount_before + size AS DECIMAL(20)) * {shard_count} DIV {2 * max(total, 1)})"
    )
