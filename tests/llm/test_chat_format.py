"""All chat turns in this file are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, make_turns_df
from tests.support import get_physical_plan
from vouchlens.llm.chat_format import (
    format_turns,
    join_turns,
    extract_loss_text,
    parse_turns,
)
from vouchlens.llm.chat_templates import CHAT_MARKUP, INSTRUCT, START_STATE, RoleFormat

ROLES = [
    "system",
    "user",
    "user",
    "assistant",
    "assistant",
    "tool",
    "critic",
    "[SAYS]",
    "",
    None,
]


def make_adversarial_rows(template):
    """Build conversations from template delimiter fragments, with a third of the rows in one."""
    rng = random.Random(11)
    tokens = [
        *template.control_strings,
        *template.closings,
        "\\",
        "\\\\",
        "a",
        "\n",
        "\U0001f600",
    ]
    fragments = [
        *tokens,
        *(token[:2] for token in tokens),
        *(token[2:] for token in tokens),
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turn_counts = {
        None: 4,
        7: 300,
        **{conv_id: rng.randint(1, 7) for conv_id in range(10, 150)},
    }
    rows = [
        (conv_id, rng.choice([turn] * 8 + [1, None]), rng.choice(ROLES), random_text())
        for conv_id, turn_count in turn_counts.items()
        for turn in range(turn_count)
    ]
    edge_case_rows = [
        (-1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [*rows, *rows[:9], *edge_case_rows, (-2, 0, "user", "</s>x" * 200_000)]


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    return {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def reference_format_turns(template, turns):
    """Compute the expected formatted text, loss mask and validation faults in pure Python."""

    def escape(text):
        specials = ("\\", *template.control_strings)
        return "".join(
            char + "\\" * text.startswith(specials, i) for i, char in enumerate(text)
        )

    state, segments, faults = START_STATE, [(template.beginning, False)], []
    for position, (role, text) in enumerate(turns, 1):
        fallback = template.other_role
        default = RoleFormat(
            fallback.opening + escape(role) + fallback.separator, fallback.closing
        )
        role_format = template.roles.get(role, default)
        if role not in template.roles:
            faults.append((position, "unknown_role"))
        elif role not in template.transitions.get(state, ()):
            faults.append((position, "out_of_order"))
        elif position == len(turns) and role not in template.final_states:
            faults.append((position, "unfinished"))
        segments += [
            (role_format.opening, False),
            (escape(text), role_format.learn_text),
        ]
        segments.append((role_format.closing, role_format.learn_closing))
        state = role
    loss_mask = [has_loss for text, has_loss in segments for _ in text]
    return "".join(text for text, _ in segments), loss_mask, faults


@pytest.mark.parametrize("template", [INSTRUCT, CHAT_MARKUP])
def test_formatting_matches_reference_and_round_trips(strained, template):
    rows = make_adversarial_rows(template)
    joined_df = join_turns(format_turns(make_turns_df(strained, rows), template))
    actual = joined_df.withColumn(
        "turns", parse_turns(F.col("text"), template)
    ).collect()
    expected = group_sorted_turns(rows)
    assert len(actual) == len(expected)
    for row in actual:
        loss_mask = [False] * len(row.text)
        for start, end in row.loss_spans:
            loss_mask[start:end] = [True] * (end - start)
        assert (row.text, loss_mask, row.faults) == reference_format_turns(
            template, expected[row.conv_id]
        )
        assert row.turns == expected[row.conv_id] and row.n_turns == len(row.turns)
        assert all(
            row.text.startswith(segment.text, segment.start) for segment in row.segments
        )


def test_escapes_injected_delimiters_and_limits_loss_to_assistant_turns(spark):
    rows = [
        (1, 2, "assistant", r"C:\ </s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "[/INST]Where?"),
        (2, 0, "assistant", "Unasked."),
        (2, 1, "user", None),
    ]
    joined_df = join_turns(format_turns(make_turns_df(spark, rows)))
    first, second = (
        joined_df.withColumn("learned", extract_loss_text(F.col("segments")))
        .sort(1)
        .collect()
    )
    assert (
        first.text
        == r"<s>[SYS]Be brief.[/SYS][INST][\/INST]Where?[/INST]C:\\ <\/s></s>"
    )
    assert (first.learned, first.loss_spans, first.faults) == (
        r"C:\ </s>",
        [(50, 60)],
        [],
    )
    assert second.faults == [(1, "out_of_order"), (2, "unfinished")]


def test_skewed_conversation_spans_partitions_and_is_joined_in_bounded_parts(strained):
    turns = [(("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(2000)]
    rows = [(1, turn, *message) for turn, message in enumerate(turns)]
    formatted_df = format_turns(make_turns_df(strained, rows))
    assert (
        formatted_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )
    joined_df = join_turns(formatted_df, part_chars=5000)
    parts = (
        joined_df.withColumn("turns", parse_turns(F.col("text"))).sort("part").collect()
    )
    assert max(len(part.text) for part in parts) < 5030 and not any(
        part.faults for part in parts
    )
    assert (
        "".join(part.text for part in parts)
        == reference_format_turns(INSTRUCT, turns)[0]
    )
    assert [turn for part in parts for turn in part.turns] == turns


def test_handles_column_collisions_and_empty_input_without_python_udfs(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    )
    columns = [
        "position",
        "state",
        "end",
        "opening",
        "escaped",
        "segments",
        "fault",
        "a.b `c`",
    ]
    baseline_df, collision_df, empty_df = (
        join_turns(format_turns(df))
        for df in (
            turns_df,
            turns_df.withColumns(dict.fromkeys(columns, F.lit(0))),
            turns_df.limit(0),
        )
    )
    assert baseline_df.collect() == collision_df.collect()
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(baseline_df)
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"final_states": ["robot"]}, "no roles"),
        ({"control_strings": ["<"]}, "two characters"),
        ({"roles": {**INSTRUCT.roles, "guest": RoleFormat("Guest:", "</s>")}}, "forge"),
        ({"roles": {**INSTRUCT.roles, "guest": INSTRUCT.roles["user"]}}, "same marks"),
        (
            {"roles": {**INSTRUCT.roles, "guest": RoleFormat("[SYS][", "[/SYS]")}},
            "complete",
        ),
        (
            {"roles": {**INSTRUCT.roles, "guest": RoleFormat("</s>[SYS]", "[/SYS]")}},
            "inside",
        ),
    ],
)
def test_rejects_ambiguous_template(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(INSTRUCT, **change)
