"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.session import materialize, materialize_with_metrics


def label_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Replace ``node_col`` with the label of its connected component in the graph defined by ``edges`` (a, b).

    Each iteration hashes the nodes with a new seed and merges each node into the lowest-hashed of itself and its
    neighbours. This shrinks any graph by a constant factor, so even a long chain takes O(log n) iterations.
    """
    label_mappings = []
    remaining_edges, edge_count = _to_undirected_edges(edges)
    while edge_count:
        seed = F.lit(len(label_mappings))
        node, neighbour = (
            F.struct(
                F.xxhash64(seed, endpoint).alias("order"),
                F.col(endpoint).alias("label"),
            )
            for endpoint in "ab"
        )
        representatives = remaining_edges.groupBy("a").agg(
            F.min(F.least(node, neighbour))["label"].alias("_label")
        )
        label_mappings.append(materialize(representatives))
        remaining_edges, edge_count = _to_undirected_edges(
            _relabel(
                _relabel(remaining_edges, "a", label_mappings[-1]),
                "b",
                label_mappings[-1],
            )
        )
    for mapping in label_mappings:
        df = _relabel(df, node_col, mapping)
    return df


def _to_undirected_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    undirected, metrics = materialize_with_metrics(
        edges.where("a != b").select(F.inline(both_directions)).distinct(),
        links=F.count("*"),
    )
    return undirected, metrics["links"]


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labelled = df.join(mapping.toDF(column, "_label"), column, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
