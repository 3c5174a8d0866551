"""Packs conversations into prefix trees, so that shared leading turns are computed only once."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256
from itertools import groupby, islice, takewhile
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalake.llm.chat_template import ChatTokenizer, parse, unescape
from pedalake.llm.prefix_sums import with_prefix_sums
from pedalake.llm.vocabulary import Vocabulary
from pedalake.llm.words import map_text_batches
from pedalake.operators.joins import join_lookup
from pedalake.operators.row_streams import map_rows
from pedalake.session import materialize_with_metrics, task_count

PACK_SCHEMA = """
    token_ids array<int>, position_ids array<long>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, ancestors: array<struct<start: int, end: int>>, conversations: int,
        ancestor_parts: struct<conv_id: long, last_part: long, tokens: long>>>,
    conversations array<struct<conv_id: long, part: long, last_node: int>>"""
_DECODED_SCHEMA = """
    conv_id long, part long, turns array<struct<role: string, text: string>>, loss_text string, formatted string"""
_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"""

# Fixed overhead added to each turn's byte size, which also bounds the number of turns per part.
_TURN_BYTES = 1000
_DIGEST_BATCH_SIZE = 4096

Turn = tuple[str, str]


def pack_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    pack_tokens: int = 16_384,
    part_bytes: int = 1 << 18,
) -> DataFrame:
    """Pack (conv_id, turn, role, text) rows into training sequences, one ``PACK_SCHEMA`` row per sequence.

    A pack stores prefix trees of turns in depth-first order. Position ids count along the path from the root. A
    node's tokens attend to its ``ancestors`` (intervals within the pack) and causally to each other; its
    ``conversations`` count is its loss weight. Sorting by turns co-locates shared prefixes and splits a large tree
    across packs and tasks, each of which duplicates only the path to its branch.

    A pack exceeds ``pack_tokens`` only to hold a single longer conversation. Conversations over about ``part_bytes``
    are split into parts 1, 2 and so on to bound task memory. All others, including any that fit in one pack, stay
    unsplit as part 0.

    The parts form a single path with continuous position ids. From part 2 on, a node has ``ancestor_parts``: before
    its ``ancestors``, it attends to all ``tokens`` of parts 1 to ``last_part`` of that ``conv_id``. Each such part is
    the path to its ``last_node`` in the pack that lists it, so the trainer must carry over its KV cache.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows become repeated turns. A null role
    or text is treated as empty. Rows with a null conv_id are dropped. Other columns are ignored, and empty input
    returns no packs.
    """
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", F.struct("role", "text").alias("said")))
    )["said"]
    parts = _with_parts(turns, vocabulary, pack_tokens, part_bytes)
    conversations = parts.groupBy("conv_id", "part", "first_position", "history").agg(
        sorted_turns.alias("turns")
    )
    sort_keys = ["path", "conv_id", "part"]
    paths = conversations.withColumn(
        "path", F.transform("turns", lambda turn: F.xxhash64("history", turn))
    )
    sorted_paths = paths.repartitionByRange(
        task_count(turns.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    pack_partition = partial(
        _build_packs, vocabulary=vocabulary, pack_tokens=pack_tokens
    )
    return map_rows(
        sorted_paths.drop("path"), pack_partition, PACK_SCHEMA, rows_at_once=32
    )


def decode_packs(packs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packs into one row per conversation part: conv_id, part, turns, loss_text and the formatted text."""
    return packs.drop("position_ids").mapInArrow(
        partial(_decode_conversations, vocabulary=vocabulary), _DECODED_SCHEMA
    )


def conversation_digests(packs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute counts and SHA-256 digests of the decoded ``packs`` for reconciliation against the source.

    Returns one row per conv_id with n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars. Hashing is
    sequential, so the parts of a long conversation stream through a single task in order, one batch at a time.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    lines = F.array_join(lines, "")
    parts = decode_packs(packs, vocabulary).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        # Hash unsplit conversations before the shuffle.
        F.when(F.col("part") == 0, F.sha2(lines, 256)).otherwise(lines).alias("text"),
        F.when(F.col("part") == 0, F.sha2("loss_text", 256))
        .otherwise(F.col("loss_text"))
        .alias("loss_text"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_text_batches(sorted_parts, _compute_digests, _DIGEST_SCHEMA)


def _with_parts(
    turns: DataFrame, vocabulary: Vocabulary, pack_tokens: int, part_bytes: int
) -> DataFrame:
    """Add each turn's part, along with that part's first_position and history (a hash of any preceding turns)."""
    cleaned = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "struct(turn IS NULL AS unnumbered, turn AS number) AS turn",
        *[
            f"make_valid_utf8(coalesce({name}, '')) AS {name}"
            for name in ("role", "text")
        ],
    )
    cleaned = cleaned.withColumn(
        "weight",
        (F.octet_length("role") + F.octet_length("text")).cast("long") + _TURN_BYTES,
    )
    totals = cleaned.groupBy("conv_id").agg(F.sum("weight").alias("total"))
    long_ids, metrics = materialize_with_metrics(
        totals.where(F.col("total") > part_bytes).drop("total"), count=F.count("*")
    )
    unsplit = cleaned.selectExpr(
        "*", "0L AS part", "0L AS first_position", "bigint(NULL) AS history"
    )
    if not metrics["count"]:
        return unsplit

    oversized = _with_token_counts(
        cleaned.join(long_ids, "conv_id", "left_semi"), vocabulary
    )
    oversized, _ = with_prefix_sums(
        oversized, ["conv_id", "turn", "role", "text"], "weight"
    )
    starts = oversized.groupBy("conv_id").agg(F.min("amount_before").alias("start"))
    sliced = join_lookup(oversized, starts, ["conv_id"]).withColumn(
        "offset", F.col("amount_before") - F.col("start")
    )
    sliced = sliced.withColumn("slice", F.expr(f"offset DIV {part_bytes}"))
    sliced = join_lookup(
        sliced, _assign_slices_to_parts(sliced, pack_tokens), ["conv_id", "slice"]
    )
    return unsplit.join(long_ids, "conv_id", "left_anti").unionByName(
        sliced.select(*unsplit.columns)
    )


def _with_token_counts(turns: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_tokens(rows: Iterator[dict]) -> Iterator[dict]:
        tokenizer = None
        for row in rows:
            # Build the tokenizer lazily, since most partitions contain no long conversations.
            tokenizer = tokenizer or ChatTokenizer(vocabulary)
            yield row | {
                "tokens": len(tokenizer.encode_turn(row["role"], row["text"])[0])
            }

    return map_rows(
        turns, count_tokens, f"{turns.schema.toDDL()}, tokens long", rows_at_once=256
    )


def _assign_slices_to_parts(turns: DataFrame, pack_tokens: int) -> DataFrame:
    """Compute part, first_position and history per (conv_id, slice). Windows run over one narrow row per slice."""
    content_hash = F.bit_xor(F.xxhash64("offset", "role", "text"))
    slices = turns.groupBy("conv_id", "slice").agg(
        F.sum("tokens").alias("tokens"), content_hash.alias("content")
    )
    conversation_window = Window.partitionBy("conv_id")
    ordered_window = conversation_window.orderBy("slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    is_split = F.sum("tokens").over(conversation_window) > pack_tokens
    return slices.select(
        "conv_id",
        "slice",
        F.when(is_split, F.row_number().over(ordered_window))
        .otherwise(0)
        .alias("part"),
        F.coalesce(
            F.when(is_split, F.sum("tokens").over(preceding_window)), F.lit(0)
        ).alias("first_position"),
        F.when(is_split, F.bit_xor("content").over(preceding_window)).alias("history"),
    )


@dataclass
class _PackBuilder:
    """Accumulates one pack. ``path`` holds the (turn, node index) pairs of the most recent conversation.

    The path continues from ``ancestor_parts``, if set. Paths with the same ``origin`` have the same preceding turns.
    """

    token_ids: list[int] = field(default_factory=list)
    position_ids: list[int] = field(default_factory=list)
    loss_mask: list[bool] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[tuple[Turn, int]] = field(default_factory=list)
    origin: tuple | None = None
    ancestor_parts: dict | None = None

    def shared_turns(self, origin: tuple | None, turns: list[Turn]) -> int:
        path = self.path if origin == self.origin else []
        return sum(
            takewhile(
                bool, (turn == path_turn for turn, (path_turn, _) in zip(turns, path))
            )
        )

    def start_tree(
        self, origin: tuple | None, conv_id: int, part: int, first_position: int
    ) -> None:
        self.origin = origin
        self.ancestor_parts = (
            {"conv_id": conv_id, "last_part": part - 1, "tokens": first_position}
            if origin
            else None
        )

    def add_node(self, turn: Turn, token_ids: list[int], loss_mask: list[bool]) -> None:
        ancestors = (
            _attention_intervals(self.nodes[self.path[-1][1]]) if self.path else []
        )
        position = sum(span["end"] - span["start"] for span in ancestors)
        start = len(self.token_ids)
        position += self.ancestor_parts["tokens"] if self.ancestor_parts else 0
        self.path.append((turn, len(self.nodes)))
        node = {
            "start": start,
            "end": start + len(token_ids),
            "ancestors": ancestors,
            "conversations": 0,
        }
        self.nodes.append(node | {"ancestor_parts": self.ancestor_parts})
        self.token_ids += token_ids
        self.position_ids += range(position, position + len(token_ids))
        self.loss_mask += loss_mask

    def end_conversation(self, conv_id: int, part: int) -> None:
        for _, node_index in self.path:
            self.nodes[node_index]["conversations"] += 1
        self.conversations.append(
            {"conv_id": conv_id, "part": part, "last_node": self.path[-1][1]}
        )


def _attention_intervals(node: dict) -> list[dict]:
    """Return the intervals a node's last token attends to (its ancestors' and its own), merging adjacent ones."""
    spans = list(node["ancestors"])
    start = (
        spans.pop()["start"]
        if spans and spans[-1]["end"] == node["start"]
        else node["start"]
    )
    return [*spans, {"start": start, "end": node["end"]}]


def _build_packs(
    conversations: Iterable[dict], vocabulary: Vocabulary, pack_tokens: int
) -> Iterator[dict]:
    tokenizer = ChatTokenizer(vocabulary)
    pack = _PackBuilder()
    for conversation in conversations:
        turns = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
        conv_id, part, first_position = (
            conversation[name] for name in ("conv_id", "part", "first_position")
        )
        origin = (first_position, conversation["history"]) if part > 1 else None
        prefix_len = pack.shared_turns(origin, turns)
        encoded = [tokenizer.encode_turn(*turn) for turn in turns[prefix_len:]]
        new_token_count = sum(len(token_ids) for token_ids, _ in encoded)
        overflows = (
            new_token_count > 0 and len(pack.token_ids) + new_token_count > pack_tokens
        )
        if pack.nodes and (overflows or len(pack.conversations) >= pack_tokens):
            yield vars(pack)
            pack, encoded, prefix_len = (
                _PackBuilder(),
                [tokenizer.encode_turn(*turn) for turn in turns[:prefix_len]] + encoded,
                0,
            )
        del pack.path[prefix_len:]
        if not prefix_len:
            pack.start_tree(origin, conv_id, part, first_position)
        for turn, (token_ids, loss_mask) in zip(turns[prefix_len:], encoded):
            pack.add_node(turn, token_ids, loss_mask)
        pack.end_conversation(conv_id, part)
    if pack.nodes:
        yield vars(pack)


def _decode_conversations(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    tokenizer = ChatTokenizer(vocabulary)
    for batch in batches:
        for pack in batch.to_struct_array():
            token_ids, loss_mask = (
                np.asarray(pack[name].values) for name in ("token_ids", "loss_mask")
            )
            nodes = pack["nodes"].as_py()
            conversations = pack["conversations"].as_py()
            for conversation in conversations:
                spans = _attention_intervals(nodes[conversation.pop("last_node")])
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                formatted = tokenizer.decode(token_ids[indices].tolist())
                loss_text = tokenizer.decode(
                    token_ids[indices][loss_mask[indices]].tolist()
                )
                conversation.update(
                    turns=parse(formatted),
                    loss_text=unescape(loss_text),
                    formatted=formatted,
                )
            yield pa.RecordBatch.from_pylist(conversations)


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        _digest_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(rows, _DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk)


def _digest_conversation(conv_id: int, parts: Iterable[dict]) -> dict:
    """Aggregate a conversation's ordered parts into one digest row. For part 0, the text fields are already hashed."""
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["text"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest() if part["part"] else part["text"],
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest() if part["part"] else part["loss_text"],
        "formatted_chars": formatted_chars,
    }
