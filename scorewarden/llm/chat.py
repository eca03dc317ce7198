"""Format conversations as training windows within a token budget, using built-in Spark functions.

The chat template is ``<s>[SYS]...[/SYS][INST]...[/INST][RESP]...</s>``; a turn with any other role is rendered as
``[ROLE]name[TEXT]...[/TEXT]``. Control strings inside a text are escaped by replacing their first character with a
character entity, which prevents turn injection and lets every text round-trip exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from scorewarden.functions.expressions import aliased_columns, text
from scorewarden.operators.ordering import with_rank

WINDOW_START = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
ROLE_START = "[ROLE]"
TEXT_START = "[TEXT]"
TEXT_END = "[/TEXT]"
CONTROL_STRINGS = (
    WINDOW_START,
    ROLE_START,
    TEXT_START,
    TEXT_END,
    *chain.from_iterable(MARKERS.values()),
)
ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}

# Approximates a tokenizer: one token per run of up to eight letters or digits, and one per other non-space character.
TOKEN_PATTERN = r"[\p{L}\p{N}]{1,8}|\S"
ESTIMATED_TOKENS = f"regexp_count(string(text), {text(TOKEN_PATTERN)})"
MARKER_TOKENS = 2


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits. A window repeats at most ``history_turns`` earlier turns, up to ``history_tokens`` in total.

    A new window always starts every ``segment_turns`` turns, so a long conversation can be split across tasks.
    """

    max_tokens: int = 2048
    history_turns: int = 4
    history_tokens: int = 512
    segment_turns: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than segment_turns"
            )


def format_windows(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count_expr: str = ESTIMATED_TOKENS,
) -> DataFrame:
    """Split conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``, into formatted windows.

    Whole turns are packed greedily. Each later window starts with the conversation's opening system turn, if any, and
    as much history as the budget allows. Every turn is new in exactly one window, and assistant text counts toward
    the loss only in that window. ``token_count_expr`` is the SQL expression for a text's token count.

    The result has ``conv_id``, ``first_turn`` (0-based position of the first new turn), ``n_repeated`` (context turns
    before it), ``n_tokens``, ``over_budget``, ``text``, and ``loss_spans`` (``start`` and ``length`` in code points).

    An oversized turn is never truncated: its window is flagged ``over_budget``. A null text or role is treated as
    empty, rows with a null ``conv_id`` form one conversation, and rows with a null ``turn`` sort last. Ties on
    ``turn`` are broken by role and text, and duplicate rows are kept as separate turns. Other columns are ignored.
    """
    segments_df = _build_segments(_render_turns(turns_df, token_count_expr), budget)
    spans_df = segments_df.select("*", *aliased_columns(spans=_window_spans(budget)))
    end_idx = "coalesce(get(spans, i + 1).first, size(turns))"
    window_expr = f"""named_struct(
        'first_turn', turns[span.first].place,
        'n_repeated', span.first - span.since + least(n_system, span.since),
        'n_tokens', {_window_tokens("span.since", f"{end_idx} - 1")},
        'members', slice(turns, 1, least(n_system, span.since)) || slice(turns, span.since + 1, {end_idx} - span.since)
    )"""
    windows_df = spans_df.selectExpr(
        "conversation.conv_id", f"inline(transform(spans, (span, i) -> {window_expr}))"
    )
    formatted_cols = aliased_columns(
        over_budget=f"n_tokens > {budget.max_tokens}",
        text=f"concat({text(WINDOW_START)}, array_join(members.rendered, ''))",
        loss_spans=_loss_spans(),
    )
    return windows_df.select(
        "conv_id", "first_turn", "n_repeated", "n_tokens", *formatted_cols
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse formatted windows, adding ``new_turns`` (``role`` and ``text``) and ``loss_text`` from the loss spans."""
    start_pattern = "|".join(re.escape(start) for start, _ in MARKERS.values())
    end_pattern = "|".join(
        map(re.escape, [TEXT_END, *(end for _, end in MARKERS.values())])
    )
    turn_pattern = text(
        f"(?s)({start_pattern}|{re.escape(ROLE_START)}.*?{re.escape(TEXT_START)})(.*?)(?:{end_pattern})"
    )
    role_cases = " ".join(
        f"WHEN {text(start)} THEN {text(role)}" for role, (start, _) in MARKERS.items()
    )
    custom_role_expr = f"substring(head, {len(ROLE_START) + 1}, length(head) - {len(ROLE_START + TEXT_START)})"
    turns_expr = f"""zip_with(regexp_extract_all(text, {turn_pattern}, 1), regexp_extract_all(text, {turn_pattern}, 2), (head, body) ->
        named_struct('role', CASE head {role_cases} ELSE {unescape_control_strings(custom_role_expr)} END, 'text', {unescape_control_strings("body")}))"""
    span_text_expr = unescape_control_strings(
        "substring(text, span.start + 1, span.length)"
    )
    parsed_cols = aliased_columns(
        new_turns=f"filter({turns_expr}, (parsed, i) -> i >= n_repeated)",
        loss_text=f"array_join(transform(loss_spans, span -> {span_text_expr}), '')",
    )
    return windows_df.drop("new_turns", "loss_text").select("*", *parsed_cols)


def escape_control_strings(expr: str) -> str:
    """Build SQL that escapes control strings in ``expr``. An ampersand is escaped only where it starts an entity."""
    for character, entity in ENTITIES.items():
        suffixes = [
            re.escape(reserved[1:])
            for reserved in (*ENTITIES.values(), *CONTROL_STRINGS)
            if reserved[0] == character
        ]
        expr = f"regexp_replace({expr}, {text(f'{re.escape(character)}(?={"|".join(suffixes)})')}, {text(entity)})"
    return expr


def unescape_control_strings(expr: str) -> str:
    """Build SQL that reverses ``escape_control_strings``."""
    for character, entity in reversed(ENTITIES.items()):
        expr = f"replace({expr}, {text(entity)}, {text(character)})"
    return expr


def _render_turns(turns_df: DataFrame, token_count_expr: str) -> DataFrame:
    """Apply the chat template to each turn, adding its position (``place``) and conversation length (``n_turns``)."""
    normalized_cols = aliased_columns(
        conversation="struct(conv_id)",
        turn="turn",
        role="coalesce(string(role), '')",
        text="coalesce(string(text), '')",
        tokens=f"greatest(bigint({token_count_expr}), 0) + {MARKER_TOKENS}",
    )
    sort_keys = ["turn IS NULL", "turn", "role"]
    range_keys = ["conversation.conv_id", *sort_keys, "left(text, 32)"]
    ranked_df = with_rank(
        turns_df.select(*normalized_cols),
        ["conversation"],
        [*sort_keys, "text"],
        cut_by=range_keys,
    )
    escaped_df = ranked_df.select(
        "*", *aliased_columns(body=escape_control_strings("text"))
    )
    role_cases = (
        f"WHEN {text(role)} THEN {text(start)} || body || {text(end)}"
        for role, (start, end) in MARKERS.items()
    )
    custom_role_expr = f"concat({text(ROLE_START)}, {escape_control_strings('role')}, {text(TEXT_START)}, body, {text(TEXT_END)})"
    rendered_cols = aliased_columns(
        place="rank - 1",
        n_turns="group_size",
        rendered=f"CASE role {' '.join(role_cases)} ELSE {custom_role_expr} END",
    )
    return escaped_df.select("conversation", "role", "tokens", *rendered_cols)


def _build_segments(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per segment, with its candidate context turns and own turns in ``turns``, plus token prefix sums."""
    segment_size = budget.segment_turns
    is_system = "(place = 0 AND role = 'system')"
    last_use_position = f"IF({is_system}, n_turns - 1, least(place + {budget.history_turns}, n_turns - 1))"
    exploded_df = turns_df.select(
        "*",
        *aliased_columns(
            segment=f"explode(sequence(place div {segment_size}, {last_use_position} div {segment_size}))"
        ),
    )
    cumulative_df = exploded_df.select(
        "*",
        *aliased_columns(
            through="sum(tokens) OVER (PARTITION BY conversation, segment ORDER BY place)"
        ),
    )
    agg_cols = aliased_columns(
        turns="sort_array(collect_list(struct(place, through - tokens AS before, through, role, rendered)))",
        n_earlier=f"int(count_if(place < segment * {segment_size}))",
        n_system=f"int(count_if({is_system}))",
    )
    return cumulative_df.groupBy("conversation", "segment").agg(*agg_cols)


def _window_tokens(start_idx: str, last_idx: str) -> str:
    """Build SQL for a window's token count over a range of turns, including the start marker and retained system turn."""
    return f"(1 + least(n_system, {start_idx}) * turns[0].through + turns[{last_idx}].through - turns[{start_idx}].before)"


def _window_spans(budget: WindowBudget) -> str:
    """Build SQL for each window's segment indices: its first new turn (``first``) and start of history (``since``)."""

    def fits_budget(start_idx: str) -> str:
        return f"{_window_tokens(start_idx, 'i')} <= {budget.max_tokens}"

    candidate_starts = (
        f"sequence(least(i, greatest(n_system, i - {budget.history_turns})), i)"
    )
    is_valid_start = f"j = i OR turns[i].before - turns[j].before <= {budget.history_tokens} AND {fits_budget('j')}"
    append_window_expr = f"array_append(so_far, named_struct('since', filter({candidate_starts}, j -> {is_valid_start})[0], 'first', i))"
    return f"""aggregate(
        sequence(n_earlier, size(turns) - 1), CAST(array() AS array<struct<since: int, first: int>>), (so_far, i) ->
        IF(i > n_earlier AND (i = n_system OR {fits_budget("try_element_at(so_far, -1).since")}), so_far, {append_window_expr}))"""


def _loss_spans() -> str:
    """Build SQL for the character spans of a window's new assistant turns, excluding their markers."""
    start_marker, end_marker = MARKERS["assistant"]
    is_target = "member.role = 'assistant' AND member.place >= first_turn"
    span_expr = f"named_struct('start', at.chars + {len(start_marker)}, 'length', length(member.rendered) - {len(start_marker + end_marker)})"
    return f"""aggregate(
        members,
        named_struct('chars', {len(WINDOW_START)}, 'spans', CAST(array() AS array<struct<start: int, length: int>>)),
        (at, member) -> named_struct(
            'chars', at.chars + length(member.rendered),
            'spans', IF({is_target}, array_append(at.spans, {span_expr}), at.spans)
        ),
        at -> at.spans)"""
