"""Test chat event folding against a reference replay, and rendering by round trip. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit, spark_partition_id

from panelcast.llm import jobs
from panelcast.llm.chat_events import (
    KINDS,
    turns_to_events,
    drop_abandoned,
    fold_events,
)
from panelcast.llm.chat_format import ChatTemplate, format_chats, render_chats
from tests.builders import create_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    sort_rows,
    get_physical_plan,
    uses_python_udf,
    with_clashing_columns,
)
from tests.work import measured

EVENTS_SCHEMA = "conv_id bigint, seq bigint, turn bigint, message_id bigint, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
INST_TEMPLATE = ChatTemplate("[INST]", "[/INST]", "</s>")


def reference_replay(events):
    messages = defaultdict(lambda: {"role": "", "text": "", "is_deleted": False})
    for conv_id, _, turn, message_id, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        if kind in KINDS:
            message = messages[conv_id, turn, message_id]
            message["role"] = message["role"] if role is None else role
            if kind == "delta":
                message["text"] += text or ""
            else:
                message.update(text=text or "", is_deleted=kind == "delete")
    return sort_rows(
        (*key[:2], msg["role"], msg["text"])
        for key, msg in messages.items()
        if not msg["is_deleted"]
    )


def parse_rendered_chats(rendered, template=ChatTemplate()):
    """Return the parsed turns and the text of the loss spans, both keyed by conversation ID."""
    parsed = rendered.select(
        "conv_id",
        "part",
        template.read_turns("text"),
        template.read_spans("text", "loss_spans"),
    )
    turns = defaultdict(list)
    loss_texts = defaultdict(list)
    for conv_id, _, part_turns, spans in parsed.orderBy(
        asc_nulls_last("part")
    ).collect():
        turns[conv_id] += map(tuple, part_turns)
        loss_texts[conv_id] += spans
    return turns, loss_texts


def test_folding_and_rendering_match_hand_computed_example(spark):
    events = [
        (1, 1, 0, 10, "message", "user", "Whats 2+2"),
        (1, 2, 1, 11, "message", "assistant", None),
        (1, 3, 1, 11, "delta", None, "Fi"),
        (1, 4, 2, 12, "message", "user", "No!"),
        (1, 5, 2, 12, "delete", None, None),
        (1, 6, 0, 10, "edit", None, "2+2? </s>"),
        (1, 7, 1, 11, "regenerate", None, None),
        (1, 8, 1, 11, "delta", None, "Fo"),
        (1, 8, 1, 11, "delta", None, "Fo"),
        (1, 9, 1, 11, "delta", None, "ur 🙂"),
        (1, 10, 1, 11, "thumbs_up", None, "thanks"),
    ]
    messages = fold_events(create_df(spark, EVENTS_SCHEMA, events[::-1]))
    assert to_sorted_tuples(messages) == [
        (1, 0, 0, 1, "user", "2+2? </s>", 1),
        (1, 0, 1, 2, "assistant", "Four 🙂", 1),
    ]
    text = r"<|im_start|>user<|im_sep|>2+2? <\/s><|im_end|><|im_start|>assistant<|im_sep|>Four 🙂<|im_end|>"
    assert to_sorted_tuples(render_chats(messages)) == [
        (1, 0, 2, text, [(text.index("Four"), 6)])
    ]
    spans = (
        render_chats(messages, trained_roles=["user", "assistant"], train_turn_end=True)
        .first()
        .loss_spans
    )
    assert [text[start : start + length] for start, length in spans] == [
        r"2+2? <\/s><|im_end|>",
        "Four 🙂<|im_end|>",
    ]


def test_fold_events_matches_reference_on_random_logs(spark):
    rng = random.Random(4)
    choices = [
        [None, *range(-3, 9)],
        [None, 1],
        [*KINDS, *["delta"] * 6, "typing", None],
        [None, None, "", "user", "assistant"],
        [None, "", *"abcdé🙂"],
    ]
    events = [
        (rng.choice([None, *range(20)]), seq, *map(rng.choice, choices))
        for seq in range(5000)
    ]
    delivered = rng.sample(events * 2, 9000)
    folded = fold_events(
        with_clashing_columns(create_df(spark, EVENTS_SCHEMA, delivered)),
        turns_per_part=4,
    )
    assert to_sorted_tuples(
        folded, "conv_id", "turn", "role", "text"
    ) == reference_replay(delivered)


def test_tied_or_null_sequence_numbers_are_ordered_deterministically(spark):
    events = [
        (5, "delta", "c"),
        (5, "delta", "b"),
        (5, "edit", "a"),
        (None, "delta", "lost"),
        (5, "message", "z"),
    ]
    events_df = create_df(
        spark,
        EVENTS_SCHEMA,
        [(1, seq, 0, 0, kind, None, text) for seq, kind, text in events],
    )
    assert to_sorted_tuples(fold_events(events_df), "text") == [("abc",)]


def test_edit_drops_later_turns_when_rewind_is_enabled(spark):
    events = [
        (1, 1, 0, 10, "message", "user", "Name a colour."),
        (1, 2, 1, 11, "message", "assistant", "Red."),
        (1, 3, 2, 12, "message", "user", "Another?"),
        (1, 4, 0, 10, "edit", None, "Name a tree."),
        (1, 5, 1, 13, "message", "assistant", "Oak."),
    ]
    events_df = create_df(spark, EVENTS_SCHEMA, events)
    last_branch = [("user", "Name a tree."), ("assistant", "Oak.")]
    assert parse_rendered_chats(
        format_chats(events_df, turns_per_part=2, rewind=True)
    ) == ({1: last_branch}, {1: ["Oak."]})
    assert format_chats(events_df).first().n_turns == 4
    assert format_chats(events_df.limit(0), rewind=True).isEmpty()


@pytest.mark.parametrize("turns_per_part", [1, 3, 512])
def test_drop_abandoned_matches_brute_force(spark, turns_per_part):
    rng = random.Random(8)
    choices = [
        [None, *range(40)],
        [None, *range(12)],
        [None, -(2**63), 2**63 - 1, *range(-4, 8)],
        [None, 1],
        [*KINDS, *["delta"] * 8, None],
        [None, "user"],
        [None, "", "a"],
    ]
    events = [tuple(map(rng.choice, choices)) for _ in range(600)]
    events += [*events[:50], (99, 0, 0, 0, "message", "user", "long " * 200_000)]

    def is_abandoned(conv_id, seq, turn):
        rewrites = [
            event
            for event in events
            if event[0] == conv_id and event[4] in ("edit", "regenerate")
        ]
        positions = [event[1:3] for event in rewrites if None not in event[1:3]]
        return any(
            (seq is None or seq < rewrite_seq) and (turn is None or turn > rewrite_turn)
            for rewrite_seq, rewrite_turn in positions
        )

    events_df = create_df(spark, EVENTS_SCHEMA, events)
    wide_df = with_clashing_columns(events_df).withColumns(
        {"part": lit("x"), "rewrite": lit(99), "row": lit(None)}
    )
    active_df = drop_abandoned(wide_df, turns_per_part)
    expected = [event for event in events if not is_abandoned(*event[:3])]
    assert active_df.columns == wide_df.columns and 100 < len(expected) < 550
    assert to_sorted_tuples(active_df, *events_df.columns) == sort_rows(expected)


def test_drop_abandoned_distributes_large_conversation_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    events_df = spark.range(60_001).selectExpr(
        "0 AS conv_id",
        "id AS seq",
        "if(id < 60000, id, 700) AS turn",
        "if(id < 60000, 'message', 'edit') AS kind",
    )
    active_df = drop_abandoned(events_df)
    with measured(spark) as metrics:
        assert sorted(row.seq for row in active_df.collect()) == [*range(701), 60_000]
    assert (
        max(map(max, metrics.by_task("Shuffle Read Metrics", "Total Records Read")))
        < 15_000
    )
    assert not uses_python_udf(active_df)


@pytest.mark.parametrize("template", [ChatTemplate(), INST_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip_without_marker_injection(
    spark, template
):
    rng = random.Random(6)
    controls = template.control_strings
    fragments = [
        *controls,
        *(control[1:] for control in controls),
        *(control[:-1] for control in controls),
    ]
    fragments += [*"<[\\\\\\>]$\n🙂", "$1", "<\\", "[\\\\"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = [
        "assistant",
        "assistant",
        "user",
        "system",
        *(generate_adversarial_text() for _ in range(4)),
    ]
    chats = {
        conv_id: [
            (rng.choice(roles), generate_adversarial_text())
            for _ in range(conv_id % 9 + 1)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    rendered = format_chats(
        turns_to_events(create_df(spark, TURNS_SCHEMA, rows)),
        template,
        turns_per_part=4,
    )
    turns, loss_texts = parse_rendered_chats(rendered, template)
    assert turns == chats
    assert loss_texts == {
        conv_id: [text for role, text in chat if role == "assistant"]
        for conv_id, chat in chats.items()
    }
    for row in rendered.collect():
        assert [row.text.count(control) for control in controls] == [
            row.n_turns
        ] * 3 + [0] * (len(controls) - 3)


def test_escapes_marker_split_across_deltas_and_preserves_other_text(spark):
    deltas = [
        (1, seq, 0, 0, "delta", "a", text)
        for seq, text in enumerate([r"x\<y [1] <", "/", "s>"])
    ]
    assert (
        format_chats(create_df(spark, EVENTS_SCHEMA, deltas), INST_TEMPLATE)
        .first()
        .text
        == r"[INST]a[/INST]x\<y [1] <\/s></s>"
    )


@pytest.mark.parametrize(
    "markers",
    [("<", "<b>", "<c>"), ("<a>", "<a>", "<c>"), ("<<a", "<b>", "<c>"), ("<a", "<ab")],
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*markers)


def test_edge_case_rows_become_turns_in_deterministic_order(spark):
    long_text = "é<s>" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 2**63 - 1, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -(2**63), None, None),
        (None, 0, "assistant", ""),
    ]
    turns_df = with_clashing_columns(create_df(spark, TURNS_SCHEMA, rows)).withColumns(
        {"part": lit(9), "seq": lit("x")}
    )
    turns, loss_texts = parse_rendered_chats(format_chats(turns_to_events(turns_df)))
    assert turns[1] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert turns[None] == [("assistant", "")] and loss_texts == {
        1: [long_text],
        None: [""],
    }
    assert format_chats(create_df(spark, EVENTS_SCHEMA, [])).isEmpty()


def test_skewed_conversation_is_split_into_bounded_parts_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    turns_df = spark.range(60_000).selectExpr(
        "if(id < 20000, 0, id div 8) AS conv_id",
        "if(id < 20000, id, id % 8) AS turn",
        "'user' AS role",
        "'hi' AS text",
    )
    rendered = format_chats(turns_to_events(turns_df))
    assert get_physical_plan(rendered).count("Exchange") == 1 and not uses_python_udf(
        rendered
    )
    partition_stats = to_sorted_tuples(
        rendered.groupBy(spark_partition_id()).agg(F.sum("n_turns"), F.max("n_turns"))
    )
    _, turn_counts, max_part_sizes = zip(*partition_stats)
    assert (
        sum(turn_counts) == 60_000
        and max(turn_counts) < 12_000
        and max(max_part_sizes) == 512
    )


def test_sample_conversations_round_trip(spark, medium_tables):
    chats = defaultdict(list)
    for conv_id, _, role, text in to_sorted_tuples(
        jobs.read_table(spark, medium_tables, "conversations")
    ):
        chats[conv_id].append((role, text))
    assert parse_rendered_chats(jobs.formatted_chats(spark, medium_tables))[0] == chats
