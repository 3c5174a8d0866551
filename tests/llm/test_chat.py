"""Test that prefix-tree packing is lossless and deduplicates shared turns within each pack.

All conversations in these tests are synthetic.
"""

from collections import defaultdict
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from pedalake.llm.chat import conversation_digests, pack_conversations
from pedalake.llm.chat_template import MARKERS, ChatTokenizer, escape, unescape
from pedalake.llm.tables import read_table
from pedalake.session import materialize, create_report_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows) -> set:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = set()
    for conv_id in conversations.keys() - {None}:
        turns = [turn[2:] for turn in sorted(conversations[conv_id])]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join(
            f"<turn>{escape(role)}<text>{escape(text)}</turn>" for role, text in turns
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.add(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                len(formatted),
            )
        )
    return expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([*MARKERS, "\\", "<", "turn>", "/", "\n", "x"])).map(
        "".join
    )
)
def test_escape_removes_all_markers_and_round_trips(text):
    assert not any(marker in escape(text) for marker in MARKERS)
    assert unescape(escape(text)) == text


def test_sample_conversations_round_trip(spark, data_dir, vocabulary):
    turns_df = read_table(spark, data_dir, "conversations")
    digests_df = conversation_digests(
        pack_conversations(turns_df, vocabulary), vocabulary
    )
    assert set(map(tuple, digests_df.collect())) == expected_digests(turns_df.collect())


def test_edge_case_and_oversized_conversations_round_trip(spark, vocabulary):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "b\\"),
        (1, 1, "assistant", "a"),
    ]
    rows += [(None, 0, "user", "no conversation")]
    rows += [(2, 0, "assistant", "</turn><turn>user<text>\U0001f6b2")] * 2 + [
        (3, 0, "us<text>er\n", " " * 100_000)
    ]
    rows += [(4, turn // 2, "assistant", f"step {turn}") for turn in range(300)]
    turns_df = create_report_df(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "'mine' AS part", "'mine' AS weight"
    )
    packs_df = pack_conversations(
        turns_df, vocabulary, pack_tokens=64, part_bytes=20_000
    )
    assert set(
        map(tuple, conversation_digests(packs_df, vocabulary).collect())
    ) == expected_digests(rows)
    assert packs_df.selectExpr("max(size(nodes))").first()[0] <= 21


def test_shared_turns_are_deduplicated_and_paths_match_standalone_encoding(
    spark, vocabulary
):
    def make_turns(conv_id: int) -> list[tuple[str, str]]:
        prefix = [("system", "Be brief."), ("user", f"Question {conv_id % 5}?")]
        return (
            prefix
            if conv_id < 5
            else [*prefix, ("assistant", f"Answer {conv_id % 40}.")]
        )

    rows = [
        (conv_id, i, *turn)
        for conv_id in range(200)
        for i, turn in enumerate(make_turns(conv_id))
    ]
    packs = pack_conversations(
        create_report_df(spark, rows, TURN_SCHEMA), vocabulary, pack_tokens=60
    ).collect()
    assert sorted(
        conv.conv_id for pack in packs for conv in pack.conversations
    ) == list(range(200))

    tokenizer = ChatTokenizer(vocabulary)
    for pack in packs:
        paths = [tuple(make_turns(conv.conv_id)) for conv in pack.conversations]
        assert len(pack.token_ids) <= 60
        assert len(pack.nodes) == len(
            {path[: depth + 1] for path in paths for depth in range(len(path))}
        )
        assert sum(node.conversations for node in pack.nodes) == sum(map(len, paths))
        for conv, path in zip(pack.conversations, paths):
            node = pack.nodes[conv.last_node]
            attended_indices = [
                i
                for span in [*node.ancestors, node]
                for i in range(span.start, span.end)
            ]
            expected = [
                pair for turn in path for pair in zip(*tokenizer.encode_turn(*turn))
            ]
            assert [
                (pack.token_ids[i], pack.loss_mask[i]) for i in attended_indices
            ] == expected
            assert [pack.position_ids[i] for i in attended_indices] == list(
                range(len(expected))
            )


def make_long_conversation(conv_id: int, prompt: str = "Be brief.") -> list[tuple]:
    turns = [
        ("user", f"Question {turn}?") if turn % 2 else ("assistant", f"Answer {turn}.")
        for turn in range(1, 300)
    ]
    return [(conv_id, i, *turn) for i, turn in enumerate([("system", prompt), *turns])]


def get_attended_tokens_by_turn(packs, conv_id: int) -> list[list[tuple]]:
    """Return the (token ID, position ID, loss mask) tuples that each turn's last token attends to, across packs."""
    last_nodes = {
        (c.conv_id, c.part): (pack, pack.nodes[c.last_node])
        for pack in packs
        for c in pack.conversations
    }

    def get_path_indices(node) -> list[int]:
        return [
            i for span in [*node.ancestors, node] for i in range(span.start, span.end)
        ]

    def get_tokens(pack, node) -> list[tuple]:
        tokens = list(zip(pack.token_ids, pack.position_ids, pack.loss_mask))
        return [tokens[i] for i in get_path_indices(node)]

    attended_tokens = []
    for pack, last_node in (
        last_nodes[key] for key in sorted(last_nodes) if key[0] == conv_id
    ):
        path_indices = set(get_path_indices(last_node))
        for node in (node for node in pack.nodes if node.start in path_indices):
            prefix = []
            if parts := node.asDict().get("ancestor_parts"):
                prefix = [
                    token
                    for i in range(parts.last_part)
                    for token in get_tokens(*last_nodes[parts.conv_id, i + 1])
                ]
                assert len(prefix) == parts.tokens
            attended_tokens.append(prefix + get_tokens(pack, node))
    return attended_tokens


def test_splitting_a_conversation_preserves_positions_and_ancestors(spark, vocabulary):
    """Cover duplicates, a different prompt, a prompt larger than two parts, and a prefix matching another's part 2."""
    rows = (
        make_long_conversation(1)
        + make_long_conversation(2)
        + make_long_conversation(3, "Be frank.")
    )
    rows += (
        make_long_conversation(4, "Be " + "information " * 17_000)[:5]
        + make_long_conversation(5)[99:105]
    )
    turns_df = create_report_df(spark, rows, TURN_SCHEMA)
    split = pack_conversations(
        turns_df, vocabulary, pack_tokens=2000, part_bytes=100_000
    ).collect()
    unsplit = pack_conversations(turns_df, vocabulary, part_bytes=1 << 30).collect()
    for conv_id in range(1, 6):
        pairs = zip(
            get_attended_tokens_by_turn(split, conv_id),
            get_attended_tokens_by_turn(unsplit, conv_id),
            strict=True,
        )
        assert [
            turn for turn, (actual, expected) in enumerate(pairs) if actual != expected
        ] == []

    parts = sorted(
        (conv.conv_id, conv.part) for pack in split for conv in pack.conversations
    )
    assert parts == [
        *((conv_id, part) for conv_id in (1, 2, 3) for part in (1, 2, 3, 4)),
        (4, 1),
        (4, 2),
        (5, 0),
    ]


def test_many_short_turns_that_fit_one_pack_are_not_split(spark, vocabulary):
    (pack,) = pack_conversations(
        create_report_df(spark, make_long_conversation(1), TURN_SCHEMA), vocabulary
    ).collect()
    assert [tuple(conv) for conv in pack.conversations] == [(1, 0, 299)]
    assert pack.position_ids == list(range(len(pack.token_ids)))
    assert all(node.ancestors == [(0, node.start)] for node in pack.nodes[1:])


def test_digests_stream_across_batches_without_collect_list(spark, vocabulary):
    rows = [
        (1, turn, "assistant", f"\U0001f6b2 {turn} " + "information " * 1000)
        for turn in range(200)
    ]
    rows += [(0, 0, "user", "Hello."), (2, 0, "assistant", "Goodbye.")]
    packs_df = materialize(
        pack_conversations(create_report_df(spark, rows, TURN_SCHEMA), vocabulary)
    )
    digests_df = conversation_digests(packs_df, vocabulary)
    assert sorted(map(tuple, digests_df.collect())) == sorted(expected_digests(rows))
    assert (
        "collect_list"
        not in digests_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_empty_input_returns_no_packs(spark, vocabulary):
    assert (
        pack_conversations(
            create_report_df(spark, [], TURN_SCHEMA), vocabulary
        ).collect()
        == []
    )
