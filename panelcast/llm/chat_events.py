"""Rebuild conversations from a chat service's event log, using Spark expressions only.

An event has ``conv_id``, ``seq`` (its order in the conversation), ``turn`` and ``message_id`` (which
identify the message), ``kind``, ``role`` and ``text``. The log is partitioned by conversation, and each
message's events are sorted by ``seq`` and reduced to the message's final state.

To limit data skew, very long conversations are split into *parts* of consecutive turn numbers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    dense_rank,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from panelcast.llm.frames import row_struct
from panelcast.llm.words import text_or_empty

# Event types: new message, streamed delta, edit, regeneration and deletion.
MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURNS_PER_PART = 512
PART_KEY = ["conv_id", "part"]

# Tie-breaker for events with the same ``seq``: replacements sort before appends.
_TIE_ORDER = (MESSAGE, EDIT, REGENERATE, DELTA, DELETE)


def part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the part number for a row's ``turn``. Part numbers increase with turns; a null turn has a null part."""
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn.")
    return call_function("div", col("turn").cast("bigint"), lit(turns_per_part))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to a log with one message event per row.

    Every row gets a unique ``message_id``, including duplicates and rows that share a turn.
    """
    event_cols = lit(0).cast("bigint").alias(
        "seq"
    ), monotonically_increasing_id().alias("message_id")
    return turns.select(
        "conv_id", "turn", *event_cols, lit(MESSAGE).alias("kind"), "role", "text"
    )


def drop_abandoned(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Keep only events on the latest branch, for services where an edit or regeneration discards all later turns.

    An event is abandoned if an earlier turn was rewritten after it. Each part receives only the ``seq`` of the
    latest rewrite in the preceding parts, so a long conversation is never shuffled into a single task.

    A null turn sorts last and a null ``seq`` first. An event with the same ``seq`` as a rewrite is kept. Rows with
    a null ``conv_id`` form one conversation. Retained events, including duplicates, keep all columns and their
    full text. Empty input produces empty output.
    """
    rewrite_seq = when(col("kind").isin(EDIT, REGENERATE), col("seq")).alias("rewrite")
    keyed_events = events.select(
        row_struct(), "conv_id", part_number(turns_per_part).alias("part"), rewrite_seq
    )

    part_rewrites = keyed_events.groupBy(PART_KEY).agg(
        F.max("rewrite").alias("rewrite")
    )
    conv_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("part"))
    prior_rewrites = part_rewrites.withColumn(
        "rewrite",
        F.max("rewrite").over(conv_window.rowsBetween(Window.unboundedPreceding, -1)),
    )

    # Carry in the latest rewrite from earlier parts as a sentinel row (no event), sorted before the part's first turn.
    is_event = col("row").isNotNull()
    part_window = Window.partitionBy(PART_KEY)
    combined = keyed_events.unionByName(
        prior_rewrites.dropna(subset=["rewrite"]), allowMissingColumns=True
    )
    ranked = combined.withColumn(
        "place",
        dense_rank().over(part_window.orderBy(is_event, asc_nulls_last("row.turn"))),
    )
    prior_turns_window = part_window.orderBy("place").rangeBetween(
        Window.unboundedPreceding, -1
    )
    with_cutoff = ranked.withColumn(
        "rewound_at", F.max("rewrite").over(prior_turns_window)
    )
    is_active = col("rewound_at").isNull() | (col("row.seq") >= col("rewound_at"))
    return with_cutoff.where(is_event & is_active).select("row.*")


def fold_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final messages: ``conv_id``, ``part``, ``turn``, the first event's ``seq``, ``role`` and ``text``.

    A delta appends text. A message, edit or regeneration replaces the text and restores a deleted message;
    deltas alone do not restore it. ``rewrites`` counts edits and regenerations. The role is the latest
    non-null one. Other turns are never affected; see ``drop_abandoned`` for services that discard later turns.

    Events may arrive out of order. Exact duplicates are removed, and events with a null or unknown ``kind``
    are dropped. A null ``seq`` sorts first; ties are broken by kind, role and text. Null text or role defaults to
    empty, and a null ``conv_id``, ``turn`` or ``message_id`` is a valid grouping key. Text is never truncated,
    extra columns are ignored, and empty input produces empty output. The result is pre-partitioned for rendering.
    """
    kind_rank = array_position(lit(list(_TIE_ORDER)), col("kind"))
    event = struct(
        "seq", kind_rank.alias("rank"), "kind", "role", text_or_empty().alias("text")
    )
    message_logs = (
        events.where(col("kind").isin(*KINDS))
        .select(
            "conv_id",
            part_number(turns_per_part).alias("part"),
            "turn",
            "message_id",
            event.alias("event"),
        )
        .repartition(*PART_KEY)
        .groupBy(*PART_KEY, "turn", "message_id")
        .agg(sort_array(collect_set("event")).alias("log"))
    )
    initial_state = _state(
        role=lit(""), pieces=lit(0), rewrites=lit(0), is_deleted=lit(False)
    )
    final_states = message_logs.select(
        "*", inline(array(aggregate("log", initial_state, _apply_event)))
    )
    text_chunks = F.slice("log.text", size("log") - col("pieces") + 1, col("pieces"))
    seq = col("log")[0]["seq"].alias("seq")
    text = concat_ws("", text_chunks).alias("text")
    return final_states.where(~col("is_deleted")).select(
        *PART_KEY, "turn", seq, "role", text, "rewrites"
    )


def _state(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _apply_event(message: Column, event: Column) -> Column:
    """Update the message state. The last ``pieces`` event texts are concatenated later to keep the cost linear."""
    is_delta = event["kind"] == DELTA
    return _state(
        role=coalesce(event["role"], message["role"]),
        pieces=when(is_delta, message["pieces"] + 1).otherwise(1),
        rewrites=message["rewrites"] + event["kind"].isin(EDIT, REGENERATE).cast("int"),
        is_deleted=when(is_delta, message["is_deleted"]).otherwise(
            event["kind"] == DELETE
        ),
    )
