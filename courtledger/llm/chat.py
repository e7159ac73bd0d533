"""Apply a chat template to training conversations, using only built-in functions.

The template defines a finite-state machine whose states are the roles. A turn is allowed if its
role may follow the current state, and its role then becomes the new state. An invalid transition
is flagged but still applied, so one error does not mask the next and no turn is ever dropped.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.corpus import text_or_empty
from courtledger.operators.skew import split_skewed_groups
from courtledger.operators.timeline import Lag, OrderedWindow

START_STATE = None


@dataclass(frozen=True)
class RoleFormat:
    """A role's markers, allowed previous states (``follows``) and per-segment loss mask."""

    opening: str
    closing: str
    follows: Collection[str | None]
    text_loss: bool = False
    closing_loss: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The start-of-conversation marker and the format of each role.

    An unknown role's name is written between the first two ``stray`` markers, and the third closes
    its text. Markers must not overlap, so that formatted text can be parsed unambiguously.
    """

    begin: str
    roles: Mapping[str, RoleFormat]
    stray: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        openings = [
            self.begin,
            self.stray[0],
            *(fmt.opening for fmt in self.roles.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening marker of its own.")
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError(
                "A marker needs at least two characters, and none may be a backslash."
            )
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        if has_nested_marker or any(
            _markers_overlap(*pair) for pair in product(self.markers, repeat=2)
        ):
            raise ValueError(
                "No marker may hold another, or end with the start of one."
            )

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        pairs = [(fmt.opening, fmt.closing) for fmt in self.roles.values()]
        return sorted({self.begin, *self.stray}.union(*pairs))

    def escape(self, text: Column) -> Column:
        """Double each backslash, and insert one after the first character of each marker."""
        patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def _markers_overlap(left: str, right: str) -> bool:
    return any(right.startswith(left[offset:]) for offset in range(1, len(left)))


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]", follows=[START_STATE]),
        "user": RoleFormat(
            "[INST]", "[/INST]", follows=[START_STATE, "system", "assistant"]
        ),
        "assistant": RoleFormat(
            "[ANS]", "</s>", ["user", "tool"], text_loss=True, may_end=True
        ),
        "tool": RoleFormat("[TOOL]", "[/TOOL]", follows=["assistant", "tool"]),
    },
)


def unescape(text: Column) -> Column:
    """Undo ``ChatTemplate.escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format each row of ``conv_id``, ``turn``, ``role`` and ``text`` into ``segments``.

    The segments are the opening marker, the escaped text and the closing marker, each a ``text``
    with a ``loss`` flag. ``position`` is the turn's 1-based index in its conversation, ``allowed``
    marks a valid role transition, and ``may_end`` marks an accepting state. Long conversations are
    distributed across tasks, so any length is supported.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A
    null role or text becomes an empty string, rows with a null id form one conversation, and other
    columns are ignored.
    """

    def add_previous_role(df: DataFrame, is_skewed: bool) -> DataFrame:
        window = OrderedWindow(
            ["conv_id"], [F.asc_nulls_last("turn"), "role", "text"], is_skewed
        )
        return window.look_back(df, state=Lag("role"))

    def format_turn(fmt: RoleFormat, opening: Column | None = None) -> Column:
        opening = F.lit(fmt.opening) if opening is None else opening
        begin = F.when(F.col("state").isNull(), template.begin).otherwise("")
        segments = F.array(
            _build_segment(F.concat(begin, opening), False),
            _build_segment(F.col("text"), fmt.text_loss),
            _build_segment(F.lit(fmt.closing), fmt.closing_loss),
        )
        can_follow = F.col("state").isin(
            [state for state in fmt.follows if state is not START_STATE]
        )
        is_allowed = F.when(
            F.col("state").isNull(), START_STATE in fmt.follows
        ).otherwise(can_follow)
        may_end = F.lit(fmt.may_end).alias("may_end")
        return F.struct(
            segments.alias("segments"), is_allowed.alias("allowed"), may_end
        )

    role = F.coalesce("role", F.lit("")).alias("role")
    normalized_df = turns_df.select(
        "conv_id", "turn", role, text_or_empty().alias("text")
    )
    sequenced_df = split_skewed_groups(normalized_df, ["conv_id"]).apply(
        add_previous_role
    )

    role_prefix, role_suffix, closing = template.stray
    fallback_opening = F.concat(
        F.lit(role_prefix), template.escape(F.col("role")), F.lit(role_suffix)
    )
    role_cases = [
        F.when(F.col("role") == name, format_turn(fmt))
        for name, fmt in template.roles.items()
    ]
    formatted_turn = F.coalesce(
        *role_cases,
        format_turn(RoleFormat(role_prefix, closing, follows=[]), fallback_opening),
    )
    escaped_df = sequenced_df.withColumn("text", template.escape(F.col("text")))
    return escaped_df.withColumn("step", formatted_turn).select(
        "conv_id", "position", "role", "step.*"
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Aggregate ``format_turns`` into one example (``text`` and ``segments``) per conversation.

    ``first_fault`` is the position of the first invalid transition, ``valid`` is true if there is
    none, and ``complete`` is true if the last state is accepting. Each training example must fit in
    a single row; use ``format_turns`` for longer conversations.
    """
    conversations_df = (
        format_turns(turns_df, template)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "segments"))).alias(
                "turns"
            ),
            F.min(F.when(~F.col("allowed"), F.col("position"))).alias("first_fault"),
            F.max_by("may_end", "position").alias("complete"),
        )
    )
    return conversations_df.selectExpr(
        "conv_id",
        "array_join(flatten(turns.segments).text, '') AS text",
        "flatten(turns.segments) AS segments",
        "first_fault",
        "first_fault IS NULL AS valid",
        "complete",
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse formatted ``text`` back into each turn's ``role`` and original ``text``."""
    role_prefix, role_suffix, fallback_closing = template.stray
    opening_pattern = _build_marker_pattern(
        fmt.opening for fmt in template.roles.values()
    )
    closing_pattern = _build_marker_pattern(
        [fallback_closing, *(fmt.closing for fmt in template.roles.values())]
    )
    unknown_role_pattern = f"{re.escape(role_prefix)}(.*?){re.escape(role_suffix)}"
    pattern = F.lit(
        f"(?s)(?:({opening_pattern})|{unknown_role_pattern})(.*?)(?:{closing_pattern})"
    )
    matches = F.arrays_zip(
        *(F.regexp_extract_all(text, pattern, group) for group in (1, 2, 3))
    )

    def parse_turn(match: Column) -> Column:
        opening = match["0"]
        unknown_role = match["1"]
        content = match["2"]
        role_cases = [
            F.when(opening == fmt.opening, name) for name, fmt in template.roles.items()
        ]
        role = F.coalesce(*role_cases, unescape(unknown_role))
        return F.struct(role.alias("role"), unescape(content).alias("text"))

    return F.transform(matches, parse_turn)


def audit_conversations(
    examples_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute checksums of ``format_conversations`` output for comparison with its input.

    ``turns_sha256`` hashes every parsed role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the segments included in the loss, concatenated and unescaped.
    """
    loss_text = F.expr("array_join(filter(segments, segment -> segment.loss).text, '')")
    parsed_df = examples_df.withColumns(
        {"turns": parse_turns(F.col("text"), template), "learned": unescape(loss_text)}
    )
    lines_sql = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines_sql}, ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "valid",
        "complete",
    )


def _build_segment(text: Column, include_in_loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(include_in_loss).alias("loss"))


def _build_marker_pattern(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, markers))
