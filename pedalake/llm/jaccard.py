"""Exact Jaccard similarity self-join of documents on word n-grams (shingles), using signature trees.

A single tree over the corpus would prune nothing because its upper bitmaps would be saturated. The corpus is therefore
partitioned first, without losing any links: identical sets are deduplicated into one class, classes that share too few
shingles with the rest are filtered out, and the remaining ones are grouped by their rarest shingles. Tasks then
traverse the trees of size-bounded blocks. Above the block level, Spark runs the same traversal on min/max ranges only.

Text is split on ASCII whitespace, with A to Z lowercased. Shingles are compared by 64-bit hash. A text shorter than
the shingle width is a single shingle; null and blank texts never match. Rows with a null id are excluded, and duplicate
ids resolve to the row with the smallest text hash. Texts are never truncated.
Other columns are ignored regardless of name, and empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalake.llm.arrays import column, flatten_list_array
from pedalake.llm.components import (
    LINK_SCHEMA,
    connected_components,
    local_connected_components,
)
from pedalake.llm.prefix_sums import with_prefix_sums
from pedalake.llm.shingles import set_fingerprints, count_shared_shingles, shingle_sets
from pedalake.llm.signature_tree import similar_sets
from pedalake.llm.tables import broadcast_if_small
from pedalake.operators.joins import join_lookup
from pedalake.session import materialize, materialize_with_metrics, task_count

_FANOUT = 32
# A set's weight is its shingle count plus this overhead, which also limits the number of sets per block.
_SET_WEIGHT = 1000


@dataclass(frozen=True)
class JaccardRule:
    """Documents are linked if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` percent.

    ``block_weight`` limits the number of shingles per block and does not affect results.
    """

    width: int = 5
    percent: int = 75
    block_weight: int = 500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100.")


def near_duplicate_groups(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Return one row per id: doc_id, n_shingles, component_id (smallest id in its connected component) and class_id.

    Pairs already known to be connected are pruned, so a large near-duplicate group has roughly linear cost rather
    than quadratic.
    """
    return _assign_components(documents, rule).selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "class_id"
    )


def drop_near_duplicates(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, plus all null-id rows. Columns are unchanged."""
    duplicates = _assign_components(documents, rule).where(
        "id != component_id OR rows > 1"
    )
    duplicates = broadcast_if_small(
        duplicates.selectExpr("id", "content", "id = component_id AS stays")
    )
    keyed_docs = documents.select(
        *_document_key_columns(), F.struct("*").alias("document")
    )
    deduplicated = keyed_docs.join(
        duplicates.where("stays"), ["id", "content"], "left_semi"
    ).dropDuplicates(["id"])
    return (
        keyed_docs.join(duplicates, "id", "left_anti")
        .unionByName(deduplicated)
        .select("document.*")
    )


def similar_pairs(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all links (a, b, jaccard) with a < b between classes of identical sets, and (doc_id, class_id) per id."""
    classes, sets, members = _build_components(documents, rule)
    links = _find_cross_component_links(
        members.withColumn("component", F.lit(None).cast("long")),
        sets,
        rule,
        spanning=False,
    )
    return links, classes.selectExpr("id AS doc_id", "class_id")


def _assign_components(documents: DataFrame, rule: JaccardRule) -> DataFrame:
    classes, sets, members = _build_components(documents, rule)

    # Hash-partition multi-block groups twice with different salts, which connects nearly all of their dense clusters.
    block_counts = members.groupBy("group").agg(
        F.ceil(4 * F.sum("weight") / rule.block_weight).alias("blocks")
    )
    members, metrics = materialize_with_metrics(
        join_lookup(members, block_counts, ["group"]),
        split=F.count_if(F.col("blocks") > 1),
    )
    block_assignments = (
        members.join(sets.select("id", "shingles"), "id")
        .withColumn(
            "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
        )
        .withColumn("block", F.pmod(F.xxhash64("deal", "id"), "blocks"))
        .select(
            "group", "deal", "block", "id", F.array("id").alias("labels"), "shingles"
        )
    )
    components = connected_components(
        _join_blocks(block_assignments, ["group", "deal", "block"], rule, spanning=True)
    )

    if metrics["split"]:
        missed_links = _find_cross_component_links(
            members.where("blocks > 1").join(components, "id", "left"),
            sets,
            rule,
            spanning=True,
        )
        components = connected_components(missed_links.union(components))
    labelled = classes.join(
        components.toDF("class_id", "component"), "class_id", "left"
    )
    return labelled.withColumn("component_id", F.coalesce("component", "class_id"))


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("content"),
    ]


def _build_components(
    documents: DataFrame, rule: JaccardRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the class of each id, the shingle sets of candidate classes, and the group of each candidate."""
    texts = documents.select(*_document_key_columns(), "text").where("id IS NOT NULL")
    representative = F.min(F.struct("content", "size", "fingerprint")).alias("chosen")
    per_id = (
        set_fingerprints(texts, rule.width)
        .groupBy("id")
        .agg(representative, F.count("*").alias("rows"))
    )
    fingerprints, metrics = materialize_with_metrics(
        per_id.select("id", "rows", "chosen.*"), shingles=F.sum("size")
    )

    fingerprint_groups = (
        fingerprints.where("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("first"), F.count("*").alias("ids"))
    )
    classes = join_lookup(
        fingerprints, fingerprint_groups.where("ids > 1"), ["fingerprint"], "left"
    )
    classes = materialize(
        classes.selectExpr(
            "id", "content", "rows", "size", "coalesce(first, id) AS class_id"
        )
    )

    distinct_texts = texts.join(
        broadcast_if_small(classes.where("id != class_id").select("id")),
        "id",
        "left_anti",
    )
    shared_counts = count_shared_shingles(
        distinct_texts.select("id", "text"), rule.width, metrics["shingles"] or 0
    )
    candidate_classes = classes.join(shared_counts, "id").where(
        100 * F.col("shared") >= rule.percent * F.col("size")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_classes.select("id", "content")),
        ["id", "content"],
        "left_semi",
    )
    sets = materialize(shingle_sets(candidate_texts.dropDuplicates(["id"]), rule.width))

    groups = connected_components(_prefix_filter_links(sets, rule)).toDF("id", "group")
    return (
        classes,
        sets,
        sets.select("id", "size", (F.col("size") + _SET_WEIGHT).alias("weight")).join(
            groups, "id"
        ),
    )


def _prefix_filter_links(sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Apply prefix filtering: for each of a set's rarest shingles, link the set to the smallest id containing it.

    Two similar sets share at least ``percent`` of each set's shingles, so at least that share of each sorts at or
    after their rarest common shingle in document frequency order. Boilerplate sorts last and creates no links.
    """
    postings = sets.select("id", "size", F.explode("shingles").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("id").alias("first")
    )
    shared_postings = postings.join(
        materialize(doc_frequencies.where("holders > 1")), "shingle"
    )
    posting_counts = shared_postings.groupBy("id", "size", "holders", "first").count()
    suffix_size = F.sum("count").over(
        Window.partitionBy("id").orderBy(F.desc("holders"), F.desc("first"))
    )
    prefixes = posting_counts.withColumn(
        "in_prefix", 100 * suffix_size >= rule.percent * F.col("size")
    ).where("in_prefix")
    return prefixes.selectExpr("id AS a", "first AS b")


def _find_cross_component_links(
    members: DataFrame, sets: DataFrame, rule: JaccardRule, spanning: bool
) -> DataFrame:
    """Find links between members whose ``component`` differs or is null."""
    with_offsets, total_weight = with_prefix_sums(
        members, ["group", "component", "size", "id"], "weight"
    )
    block = (F.col("amount_before") / rule.block_weight).cast("long")
    block_assignments = materialize(
        with_offsets.withColumns(
            {"block": block, "component": F.coalesce("component", "id")}
        )
    )
    pairs = _candidate_block_pairs(
        block_assignments, total_weight // rule.block_weight + 1, rule.percent
    )

    exploded_pairs = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    pair_members = block_assignments.join(sets.select("id", "shingles"), "id").join(
        exploded_pairs, "block"
    )
    labels = F.array(
        "component",
        F.when(F.col("left") == F.col("right"), F.col("id")).otherwise(F.col("block")),
    )
    labelled_sets = pair_members.select(
        "left", "right", "id", labels.alias("labels"), "shingles"
    )
    return _join_blocks(labelled_sets, ["left", "right"], rule, spanning)


def _candidate_block_pairs(
    block_assignments: DataFrame, block_count: int, percent: int
) -> DataFrame:
    """Traverse the tree of block min/max ranges to find the (left, right) block pairs that may contain a new link."""
    bounds = [
        f"{agg}({name}) AS {agg}_{name}"
        for name in ("group", "component", "size")
        for agg in ("min", "max")
    ]
    ranges = F.struct(*map(F.expr, bounds)).alias("ranges")
    may_link = F.expr(
        f"""
        l.max_group >= r.min_group
        AND least(l.min_component, r.min_component) != greatest(l.max_component, r.max_component)
        AND 100 * least(l.max_size, r.max_size) >= {percent} * greatest(l.min_size, r.min_size)"""
    )

    spans = [1]
    while spans[-1] * _FANOUT < block_count:
        spans.append(spans[-1] * _FANOUT)
    pairs = block_assignments.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    for span in reversed(spans):
        nodes = materialize(
            block_assignments.groupBy(F.expr(f"block DIV {span}").alias("node")).agg(
                ranges
            )
        )
        for side in ("left", "right"):
            children = F.sequence(
                F.col(side) * _FANOUT, F.col(side) * _FANOUT + _FANOUT - 1
            )
            pairs = pairs.withColumn(side, F.explode(children)).join(
                nodes.toDF(side, side[0]), side
            )
        pairs = materialize(
            pairs.where((F.col("left") <= F.col("right")) & may_link).select(
                "left", "right"
            )
        )
    return pairs


def _join_blocks(
    df: DataFrame, group_keys: list[str], rule: JaccardRule, spanning: bool
) -> DataFrame:
    """Self-join the sets in each ``group_keys`` group. If ``spanning``, return just enough links for connectivity."""
    grouped = df.repartition(task_count(df.sparkSession), *group_keys).groupBy(
        *group_keys
    )
    if spanning:
        return grouped.applyInArrow(
            lambda sets: _spanning_links(_compute_jaccard_links(sets, rule.percent)),
            LINK_SCHEMA,
        )
    return grouped.applyInArrow(
        lambda sets: _compute_jaccard_links(sets, rule.percent),
        f"{LINK_SCHEMA}, jaccard double",
    )


def _compute_jaccard_links(sets: pa.Table, percent: int) -> pa.Table:
    ids, (shingles, sizes) = column(sets, "id"), flatten_list_array(sets["shingles"])
    labels = flatten_list_array(sets["labels"])[0].reshape(len(ids), -1)
    left, right, overlap = similar_sets(shingles, sizes, labels, percent)
    a, b = np.sort([ids[left], ids[right]], axis=0)
    return pa.table(
        {"a": a, "b": b, "jaccard": overlap / (sizes[left] + sizes[right] - overlap)}
    )


def _spanning_links(links: pa.Table) -> pa.Table:
    return pa.table(
        list(local_connected_components(column(links, "a"), column(links, "b"))),
        ["a", "b"],
    )
