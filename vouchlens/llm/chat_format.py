"""Conversations as training text with a loss mask. No Python runs in tasks.

A template's state machine (:mod:`vouchlens.llm.chat_templates`) reads each conversation's roles,
and every step emits that turn's segments. A state is the role that spoke last, so the machine can
start anywhere: a conversation too large for one task is cut into slices that run side by side.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.chat_templates import INSTRUCT, ChatTemplate, RoleFormat
from vouchlens.llm.corpus import valid_utf8_text
from vouchlens.llm.expressions import let
from vouchlens.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    with_running_measures,
)

PART_CHARS = 1 << 22


def format_turns(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Check the order of a table of ``conv_id``, ``turn``, ``role`` and ``text``, and mark it up.

    Every row gives one row: ``conv_id``, ``position`` from 1, ``role``, ``fault``, and the turn's
    ``segments``. A segment has a ``text``, a ``loss`` flag, and its ``start`` in the formatted
    conversation, in code points. ``fault`` is null, ``unknown_role``, ``out_of_order``, or
    ``unfinished`` for a last turn after which the template expects more. Turns with a fault are
    formatted like any others, so that the caller decides what becomes of them.

    Rows go by ``turn``, nulls first, and ties by role and text; a repeated row is a turn again.
    A null role or text is empty, a text of any length is kept whole, and bytes that are not UTF-8
    become U+FFFD. Rows without an id are one conversation. Other columns are ignored, and an empty
    table gives an empty result.
    """
    given = turns.select(
        "conv_id",
        "turn",
        F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
            "role"
        ),
        valid_utf8_text().alias("text"),
    )
    marks = _turn_delimiters(template)
    length = (
        F.length(marks["opening"]) + F.length(marks["closing"]) + F.col("escaped_chars")
    )
    stepped = with_running_measures(
        given.withColumn("escaped_chars", F.length(template.escape(F.col("text")))),
        ["conv_id"],
        ["turn", "role", "text"],
        {
            "position": RunningSum(F.lit(1)),
            "state": PreviousValue("role"),
            "next_role": NextValue("role"),
        },
        {"end": RunningSum(length)},
    )
    # Most texts hold nothing to escape, and are not searched a second time.
    is_plain = F.col("escaped_chars") == F.length("text")
    escaped = F.when(is_plain, F.col("text")).otherwise(template.escape(F.col("text")))
    return stepped.withColumns({**marks, "escaped": escaped}).select(
        "conv_id",
        "position",
        "role",
        _validation_error(template).alias("fault"),
        _segments(template).alias("segments"),
    )


def join_turns(formatted: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Put formatted turns together: a row for each ``conv_id`` and ``part``, which counts from 0.

    A part has the turns that start within one stretch of ``part_chars`` code points, so an ordinary
    conversation is a single row and an endless one never gathers in one task. A row has its
    ``text``, its ``segments`` and ``loss_spans`` (placed within that text, with exclusive ends),
    ``n_turns``, and the ``faults`` of its turns by position.
    """
    if part_chars < 1:
        raise ValueError("A part has at least one code point.")
    part = F.expr(f"segments[0].start DIV {part_chars}").alias("part")
    turns = F.sort_array(
        F.collect_list(F.struct("position", "fault", "segments"))
    ).alias("turns")
    origin = F.col("turns")[0]["segments"][0]["start"]

    def within_part(segment: Column) -> Column:
        return segment.withField("start", segment.start - origin)

    def span(segment: Column) -> Column:
        end = segment.start + F.length(segment.text)
        return F.struct(segment.start.alias("start"), end.alias("end"))

    verdicts = F.transform("turns", lambda turn: turn.dropFields("segments"))
    return (
        formatted.groupBy("conv_id", part)
        .agg(turns)
        .withColumn("segments", F.transform(F.flatten("turns.segments"), within_part))
        .select(
            "conv_id",
            "part",
            F.concat_ws("", "segments.text").alias("text"),
            "segments",
            F.transform(F.filter("segments", lambda one: one.loss), span).alias(
                "loss_spans"
            ),
            F.size("turns").cast("long").alias("n_turns"),
            F.filter(verdicts, lambda turn: turn.fault.isNotNull()).alias("faults"),
        )
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The ``role`` and unescaped ``text`` of each turn, from nothing but a formatted text."""
    other = template.other_role

    def turn_of(role: Column, escaped: Column) -> Column:
        return F.struct(role.alias("role"), template.unescape(escaped).alias("text"))

    def of_other_role(inner: Column) -> Column:
        halves = F.split(inner, re.escape(other.separator), 2)
        return let(
            halves, lambda both: turn_of(template.unescape(both[0]), F.get(both, 1))
        )

    def parsed(marked: Column) -> Column:
        frames = [(None, other), *template.roles.items()]
        readings = []
        for name, role in sorted(frames, key=lambda frame: -len(frame[1].opening)):
            length = F.length(marked) - len(role.opening) - len(role.closing)
            inner = F.substr(marked, F.lit(len(role.opening) + 1), length)
            turn = of_other_role(inner) if name is None else turn_of(F.lit(name), inner)
            fits = marked.startswith(role.opening) & marked.endswith(role.closing)
            readings.append(F.when(fits, turn))
        return F.coalesce(*readings)

    closings = "|".join(map(re.escape, template.closings))
    pattern = rf"(?s)(?:\A{re.escape(template.beginning)})?(.*?(?:{closings}))"
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), parsed)


def extract_loss_text(segments: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """All that lies under the loss mask, unescaped and with nothing between."""
    return template.unescape(
        F.concat_ws("", F.filter(segments, lambda one: one.loss)["text"])
    )


def _lookup_by_role(
    template: ChatTemplate, value: Callable[[RoleFormat], object], otherwise: Column
) -> Column:
    known = (
        F.when(F.col("role") == name, F.lit(value(role)))
        for name, role in template.roles.items()
    )
    return F.coalesce(*known, otherwise)


def _turn_delimiters(template: ChatTemplate) -> dict[str, Column]:
    """What the step from ``state`` to ``role`` writes before and after the turn's text."""
    other = template.other_role
    named = F.concat(
        F.lit(other.opening), template.escape(F.col("role")), F.lit(other.separator)
    )
    beginning = F.when(F.isnull("state"), template.beginning).otherwise("")
    return {
        "opening": F.concat(
            beginning, _lookup_by_role(template, lambda role: role.opening, named)
        ),
        "closing": _lookup_by_role(
            template, lambda role: role.closing, F.lit(other.closing)
        ),
    }


def _validation_error(template: ChatTemplate) -> Column:
    role, is_listed = F.col("role"), F.lit(False)
    for state, following in template.transitions.items():
        is_listed |= F.col("state").eqNullSafe(state) & role.isin(*following)
    return (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(~is_listed, "out_of_order")
        .when(F.isnull("next_role") & ~role.isin(*template.final_states), "unfinished")
    )


def _segments(template: ChatTemplate) -> Column:
    """A turn's opening, text and closing, placed backwards from the turn's ``end``."""

    def segment(
        name: str, learned: Callable[[RoleFormat], bool], start: Column
    ) -> Column:
        loss = _lookup_by_role(template, learned, F.lit(False))
        return F.struct(
            F.col(name).alias("text"), loss.alias("loss"), start.alias("start")
        )

    closing_start = F.col("end") - F.length("closing")
    text_start = closing_start - F.col("escaped_chars")
    return F.array(
        segment("opening", lambda role: False, text_start - F.length("opening")),
        segment("escaped", lambda role: role.learn_text, text_start),
        segment("closing", lambda role: role.learn_closing, closing_start),
    )
