"""Format conversations for fine-tuning, using only built-in Spark functions.

A template defines the turn delimiters, the roles included in the loss, and a finite-state machine
that validates the order of roles. The output is a sequence of text segments, each with a loss flag.

Each conversation is split into parts that cover a bounded range of turn numbers. The state machine is
evaluated on each part from every possible starting state, and only these small summaries are combined
per conversation, so even a very long conversation is distributed across many tasks.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import valid_utf8_text

START, BROKEN = "start", "broken"

# Transition table: current state -> allowed role -> next state.
ALTERNATING_TURNS = {
    START: {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}

_NULL_TURN_PART = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    Attributes:
        begin, end: markers emitted once at the start and end of the conversation.
        reserved: additional control strings that must be escaped in input text.
        escape: the first character of the escape sequence, such as `␛2;`, that replaces a control string.
        loss_roles: the roles whose text is included in the loss.
        loss_on_turn_end: whether their `turn_end` is also included, which teaches the model to stop.
        transitions: the transition table. Any unlisted transition leads to the absorbing `BROKEN` state.
        final_states: the accepting states, in which a conversation is complete.
    """

    begin: str = "<s>"
    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "␛"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ALTERNATING_TURNS
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or self.escape in "0123456789;":
            raise ValueError(
                "the escape must be one character, and neither a digit nor a semicolon"
            )
        if any(
            self.escape in control or control[:1] in "0123456789;"
            for control in self.role_controls
        ):
            raise ValueError(
                "a control string must not be empty, hold the escape, or start with a digit or semicolon"
            )
        for marker in (self.turn_start, self.role_end, self.turn_end):
            if not marker or any(
                marker.endswith(marker[:size]) for size in range(1, len(marker))
            ):
                raise ValueError(
                    f"the marker {marker!r} is empty or ends as it begins, so a text could forge it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings to escape in message text."""
        return tuple(
            filter(
                None,
                (self.begin, self.turn_start, self.turn_end, self.end, *self.reserved),
            )
        )

    @property
    def role_controls(self) -> tuple[str, ...]:
        """The control strings to escape in role names."""
        return (*self.controls, self.role_end)


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = 256,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one row per conversation and `part`.

    `segments` is an array of (`text`, `loss`) structs; concatenating them in `part` order gives the formatted
    conversation. `valid` indicates an allowed role order, `first_bad_turn` is the first turn that violates
    it, and `complete` indicates that it ends in a final state. Invalid conversations are still formatted.

    Null roles and texts are treated as empty, and text is never truncated. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are preserved. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(_NULL_TURN_PART))
    by_part = turns.select(
        F.struct("conv_id", part.alias("part")).alias("place"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        valid_utf8_text().alias("text"),
    ).groupBy("place")
    texts = by_part.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    roles = by_part.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role"))).alias("turns")
    )

    segments = F.concat(
        F.array(_segment(F.when(F.col("is_first"), template.begin))),
        F.flatten(F.transform("turns", lambda turn: _turn_segments(turn, template))),
        F.array(_segment(F.when(F.col("is_last"), template.end))),
    )
    return texts.join(
        _validate_turn_order(roles, template).hint("merge"), "place"
    ).select(
        "place.*",
        F.filter(segments, lambda segment: segment["text"] != "").alias("segments"),
        (F.col("outcome.state") != BROKEN).alias("valid"),
        F.col("outcome.bad_turn").alias("first_bad_turn"),
        F.col("outcome.state").isin(*template.final_states).alias("complete"),
    )


def formatted_text(segments: Column) -> Column:
    """Concatenate all segments into the model's input text."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Concatenate and unescape the segments included in the loss."""
    return _unescape_text(
        formatted_text(F.filter(segments, lambda segment: segment["loss"])), template
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text back into an array of (`role`, `text`) structs, using only the template's markers."""
    markers = map(
        re.escape, (template.turn_start, template.role_end, template.turn_end)
    )
    pattern = F.lit("(?s)" + "(.*?)".join(markers))
    return F.zip_with(
        F.regexp_extract_all(formatted, pattern, 1),
        F.regexp_extract_all(formatted, pattern, 2),
        lambda role, text: F.struct(
            _unescape_text(role, template).alias("role"),
            _unescape_text(text, template).alias("text"),
        ),
    )


def _validate_turn_order(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return, for each part, its conversation's state machine `outcome` and whether it is the first or last part."""
    transitions = [
        (state, role, target)
        for state, targets in template.transitions.items()
        for role, target in targets.items()
    ]
    states = F.lit(sorted({START, *(target for _, _, target in transitions)}))

    def make_outcome(state: Column, bad_turn: Column | None = None) -> Column:
        return F.struct(
            state.alias("state"), F.lit(bad_turn).cast("bigint").alias("bad_turn")
        )

    def apply_turn(acc: Column, turn: Column) -> Column:
        next_outcome = F.when(acc["state"] == BROKEN, acc)
        for state, role, target in transitions:
            next_outcome = next_outcome.when(
                (acc["state"] == state) & (turn["role"] == role),
                make_outcome(F.lit(target)),
            )
        return next_outcome.otherwise(make_outcome(F.lit(BROKEN), turn["turn"]))

    def apply_part(acc: Column, part: Column) -> Column:
        state_index = F.array_position(states, acc["state"]).cast("int")
        return F.when(acc["state"] == BROKEN, acc).otherwise(
            F.element_at(part["outcomes"], state_index)
        )

    outcomes = F.transform(
        states, lambda state: F.aggregate("turns", make_outcome(state), apply_turn)
    )
    part_summaries = parts.select("place.*", outcomes.alias("outcomes"))
    conversations = part_summaries.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "outcomes"))).alias("all")
    )
    final_outcome = F.aggregate("all", make_outcome(F.lit(START)), apply_part)
    results = conversations.select(
        "conv_id", F.col("all.part").alias("parts"), final_outcome.alias("outcome")
    )
    return results.select(
        "conv_id", "outcome", F.size("parts").alias("n_parts"), F.posexplode("parts")
    ).select(
        F.struct("conv_id", F.col("col").alias("part")).alias("place"),
        "outcome",
        (F.col("pos") == 0).alias("is_first"),
        (F.col("pos") == F.col("n_parts") - 1).alias("is_last"),
    )


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    role = _escape_text(turn["role"], template.escape, template.role_controls)
    is_loss_role = turn["role"].isin(*template.loss_roles)
    return F.array(
        _segment(F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))),
        _segment(
            _escape_text(turn["text"], template.escape, template.controls), is_loss_role
        ),
        _segment(
            F.lit(template.turn_end), is_loss_role & F.lit(template.loss_on_turn_end)
        ),
    )


def _segment(text: Column, loss: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _escape_codes(escape: str, controls: Sequence[str]) -> list[tuple[str, str]]:
    """Return (control string, escape sequence) pairs. The escape character comes first, so escaping is reversible."""
    return [
        (control, f"{escape}{number};")
        for number, control in enumerate((escape, *controls))
    ]


def _escape_text(text: Column, escape: str, controls: Sequence[str]) -> Column:
    for control, code in _escape_codes(escape, controls):
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def _unescape_text(text: Column, template: ChatTemplate) -> Column:
    for control, code in reversed(
        _escape_codes(template.escape, template.role_controls)
    ):
        text = F.replace(text, F.lit(code), F.lit(control))
    return text
