"""Format conversations with an arbitrary chat template, treated as a black box.

The template is rendered for each successive prefix of the conversation. The text appended at each
step is that turn's span, and two probe strings locate the turn's content within it. If an output
does not start with the previous output, the template rewrites history.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import dropwhile, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.chat_template import (
    Template,
    Turn,
    instruct_template,
    parse_turns,
    unescape,
)
from isotherm.llm.documents import coalesce_id, coalesce_text
from isotherm.llm.runtime import Batches, join_lookup, map_batches

_SPAN_SCHEMA = (
    "role string, start int, end int, text_start int, text_end int, loss boolean"
)
_PART_SCHEMA = (
    "conv_id long, block long, part int, text string, "
    f"turns array<struct<{_SPAN_SCHEMA}>>, rewrites_history boolean, whole boolean"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)
_ROWS_PER_BATCH = 256


def _common_prefix_length(a: str, b: str) -> int:
    return bisect_left(
        range(min(len(a), len(b))), True, key=lambda i: a[: i + 1] != b[: i + 1]
    )


def _find_text_span(
    template: Template, turns: list[Turn], index: int, rendered: str, earliest: int
) -> tuple[int, int]:
    """Locate a turn's text in ``rendered`` by substituting two probes and comparing the outputs."""
    a, b = (
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])[
            earliest:
        ]
        for probe in "ab"
    )
    start = min(earliest + _common_prefix_length(a, b), len(rendered))
    return start, max(start, len(rendered) - _common_prefix_length(a[::-1], b[::-1]))


def locate_turns(
    template: Template, context: list[Turn], new_turns: list[Turn]
) -> tuple[str, list[tuple[int, ...]], bool]:
    """Return the text ``new_turns`` append to ``context``, their spans and a history-rewrite flag.

    Each span is ``start, end, text_start, text_end``, relative to the returned text. If the
    template rewrites history, prefixes cannot be used to find turn boundaries. In that case the
    full output is returned, including the context, and each turn's span is just its text span,
    found by probing that output.
    """
    turns = context + new_turns
    indexes = range(len(context), len(context) + len(new_turns))
    context_text = rendered = template(context) if context else ""
    spans, rewrites_history = [], False
    for index in indexes:
        previous, rendered = rendered, template(turns[: index + 1])
        rewrites_history |= not rendered.startswith(previous)
        text_span = _find_text_span(
            template, turns[: index + 1], index, rendered, len(previous)
        )
        spans.append((len(previous), len(rendered), *text_span))
    if rewrites_history:
        spans = [
            _find_text_span(template, turns, index, rendered, 0) * 2
            for index in indexes
        ]
    offset = 0 if rewrites_history else len(context_text)
    return (
        rendered[offset:],
        [tuple(pos - offset for pos in span) for span in spans],
        rewrites_history,
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    return iter(lambda: list(islice(items, size)), [])


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[list]:
    return (list(zip(*batch)) for batch in _batched(rows, _ROWS_PER_BATCH))


def _build_turn_blocks(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return sorted ``conv_id, block, is_context, goes_on, role, text``, context turns first."""
    turns_df = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        coalesce_id("conv_id").alias("conv"),
        coalesce_id("turn").alias("turn"),
        F.floor(coalesce_id("turn") / part_turns).alias("home"),
        coalesce_text("role").alias("role"),
        coalesce_text().alias("text"),
    )
    next_block = F.lead("home").over(Window.partitionBy("conv").orderBy("home"))
    next_blocks_df = (
        turns_df.select("conv", "home")
        .distinct()
        .withColumn("next", next_block)
        .dropna()
    )
    return (
        join_lookup(turns_df, next_blocks_df, ["conv", "home"], "left")
        .withColumn("block", F.explode(F.array_compact(F.array("home", "next"))))
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
        .withColumns(
            {"is_context": F.expr("home != block"), "goes_on": F.isnotnull("next")}
        )
        .select("conv_id", "block", "is_context", "goes_on", "role", "text")
    )


def format_conversations(
    turns: DataFrame,
    template: Template = instruct_template,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 128,
    context_turns: int = 8,
) -> DataFrame:
    """Render conversations with a chat template and compute their loss masks.

    The input has one row per turn: ``conv_id, turn, role, text``. The output has
    ``conv_id, block, part, text, turns, rewrites_history, whole``, where ``turns`` holds each
    turn's span in code points. The loss mask covers ``[text_start, text_end)`` of the turns
    flagged ``loss``.

    A conversation numbered from 0 with fewer than ``part_turns`` turns produces one row, flagged
    ``whole``. Longer conversations are rendered across tasks, in parts that concatenate in
    ``block, part`` order. Each part is rendered with the preceding ``context_turns`` turns as
    context. A part flagged ``rewrites_history`` cannot be appended to the previous one, so it is
    self-contained: it starts with its context, which is excluded from the loss mask.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are all rendered. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """

    def iter_parts(batches: Batches) -> Iterator[tuple]:
        for key, block in groupby(_iter_rows(batches), itemgetter(0, 1)):
            history = deque(maxlen=max(context_turns, 1))
            for (is_context, has_next_block), rows in groupby(block, itemgetter(2, 3)):
                for part, new_turns in enumerate(
                    _batched((Turn(*row[4:]) for row in rows), part_turns)
                ):
                    if not is_context:
                        is_whole = (
                            not (history or has_next_block)
                            and len(new_turns) < part_turns
                        )
                        yield (
                            *key,
                            part,
                            *render_part(list(history), new_turns),
                            is_whole,
                        )
                    history.extend(new_turns)

    def render_part(history: list[Turn], new_turns: list[Turn]) -> tuple:
        # Many templates require the conversation to start with a user turn.
        context = list(dropwhile(lambda turn: turn.role != "user", history)) or history
        text, spans, rewrites_history = locate_turns(template, context, new_turns)
        turn_spans = [
            (role, *span, role in loss_roles)
            for (role, _), span in zip(new_turns, spans)
        ]
        return text, turn_spans, rewrites_history

    return map_batches(
        _build_turn_blocks(turns, part_turns),
        lambda batches: _to_column_batches(iter_parts(batches)),
        _PART_SCHEMA,
    )


def _compute_digests(batches: Batches) -> Iterator[tuple]:
    for conv_id, parts in groupby(_iter_rows(batches), itemgetter(0)):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = 0
        loss_chars = 0
        n_chars = 0
        rewrites_history = False
        for _, text, spans, part_rewrites_history in parts:
            turns = parse_turns(text)
            loss_segments = (
                text[span["text_start"] : span["text_end"]]
                for span in spans
                if span["loss"]
            )
            loss_text = "".join(map(unescape, loss_segments))
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            n_chars += len(text)
            rewrites_history |= part_rewrites_history
        loss_summary = (loss_chars, loss_hash.hexdigest())
        yield conv_id, n_turns, turns_hash.hexdigest(), *loss_summary, n_chars, rewrites_history


def audit_formatted(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests by parsing the default template's output.

    Turns are parsed from the text alone, and the loss text is extracted using the loss mask.
    Digests are order-dependent, so all parts of a long conversation stream through a single task.
    """

    def audit_parts(parts_df: DataFrame) -> DataFrame:
        input_df = parts_df.select("conv_id", "text", "turns", "rewrites_history")
        return map_batches(
            input_df,
            lambda batches: _to_column_batches(_compute_digests(batches)),
            _DIGEST_SCHEMA,
        )

    multipart_df = formatted_df.filter(~F.col("whole")).repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions("conv_id", "block", "part")
    return audit_parts(formatted_df.filter("whole")).union(audit_parts(sorted_df))
