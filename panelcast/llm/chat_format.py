"""Render conversations as training texts with a loss mask, and parse them back, using Spark expressions only."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from panelcast.llm.chat_events import (
    PART_KEY,
    TURNS_PER_PART,
    drop_abandoned,
    fold_events,
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Message content must never inject these markers, or the ``reserved`` strings that a tokenizer also treats
    as control tokens. They are escaped by inserting a backslash after the first character, in addition to any
    already there. All other text, including backslashes, is unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )

    def __post_init__(self):
        tokens = self.control_strings
        suffix_chars = "".join(token[1:] for token in tokens)
        if any(
            len(token) < 2 or "\\" in token or token[0] in suffix_chars
            for token in tokens
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and a first one found inside none."
            )
        if any(
            longer.startswith(shorter) for shorter, longer in permutations(tokens, 2)
        ):
            raise ValueError("No control string may equal or begin another.")

    @property
    def control_strings(self) -> list[str]:
        markers = [self.turn_start, self.role_end, self.turn_end]
        return markers + sorted(set(self.reserved) - set(markers))

    def escape(self, text: Column | str) -> Column:
        return regexp_replace(text, self._openings, r"$1\\")

    def unescape(self, text: Column | str) -> Column:
        return regexp_replace(text, self._openings + r"\\", "$1")

    def read_turns(self, text: Column | str) -> Column:
        """Parse rendered text into the ``role`` and ``text`` of each turn, using only the markers."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, self.role_end, 1)
            body = substring_index(
                substring_index(turn, self.role_end, -1), self.turn_end, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return transform(
            array_remove(split(text, re.escape(self.turn_start)), ""), parse_turn
        )

    def read_spans(self, text: Column | str, spans: Column | str) -> Column:
        """Extract and unescape the text of each loss mask span."""
        return transform(
            spans,
            lambda span: self.unescape(substr(text, span["start"] + 1, span["length"])),
        )

    @property
    def _openings(self) -> str:
        """A pattern for the first character of a control string, be it escaped or not."""
        alternatives = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.control_strings
        )
        first_chars = "".join(
            sorted({re.escape(token[0]) for token in self.control_strings})
        )
        return f"(?=[{first_chars}])({'|'.join(alternatives)})"


def render_chats(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    train_turn_end: bool = False,
) -> DataFrame:
    """Render the output of ``fold_events`` as ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    A conversation's full text is its parts concatenated in ascending order, nulls last; most have one part. Each
    message from ``trained_roles`` gets a span with a zero-based ``start`` and a ``length``, in code points of the
    part's text. With ``train_turn_end``, spans include the end-of-turn marker so the model learns to stop.

    Turns are sorted by number, with ties broken by ``seq``, role and text. Roles may appear in any order. Empty text
    still produces a turn, with a zero-length span. Text is never truncated, and empty input produces empty output.
    """
    header = concat(
        lit(template.turn_start), template.escape("role"), lit(template.role_end)
    )
    sort_key = struct("turn", "seq", "role").alias("order")
    escaped = messages.select(
        *PART_KEY,
        sort_key,
        header.alias("header"),
        template.escape("text").alias("body"),
    )

    turn_end_len = len(template.turn_end)
    body_len = length("body").cast("bigint")
    cumulative_window = (
        Window.partitionBy(PART_KEY)
        .orderBy("order", "body")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = escaped.withColumn(
        "end", F.sum(length("header") + body_len + turn_end_len).over(cumulative_window)
    )

    turn = struct("end", concat("header", "body", lit(template.turn_end)).alias("text"))
    span = struct(
        (col("end") - turn_end_len - body_len).alias("start"),
        (body_len + turn_end_len * train_turn_end).alias("length"),
    )
    return with_offsets.groupBy(PART_KEY).agg(
        count("*").alias("n_turns"),
        concat_ws("", sort_array(collect_list(turn))["text"]).alias("text"),
        sort_array(
            collect_list(when(col("order.role").isin(*trained_roles), span))
        ).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    rewind: bool = False,
) -> DataFrame:
    """Convert an event log to training texts with loss spans on the assistant's turns, using one shuffle.

    With ``rewind``, an edit or regeneration also discards all later turns, at the cost of one more shuffle of the log.
    See ``drop_abandoned``, ``fold_events`` and ``render_chats`` for handling of nulls, ties, duplicates and long texts.
    """
    active_events = drop_abandoned(events, turns_per_part) if rewind else events
    return render_chats(fold_events(active_events, turns_per_part), template)
