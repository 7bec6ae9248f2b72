"""Chat templates: allowed role transitions, turn delimiters and loss masking.

A template defines a finite-state machine whose states are :data:`START_STATE` and the roles. Each
turn moves it to that turn's role. An undeclared transition is flagged as out of order but still
applied, so that one invalid turn does not invalidate all subsequent turns.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

START_STATE = None
"""The state before a conversation's first turn."""

ESCAPE = "\\"


@dataclass(frozen=True)
class RoleFormat:
    """A role's turn delimiters, and whether its text and closing delimiter count toward the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class FallbackRoleFormat:
    """Delimiters for unknown roles, rendered as: opening, role name, separator, text, closing."""

    opening: str
    separator: str
    closing: str


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. Raises ``ValueError`` if its output cannot be parsed unambiguously."""

    roles: Mapping[str, RoleFormat]
    other_role: FallbackRoleFormat
    transitions: Mapping[str | None, Collection[str]]
    """The allowed next roles for each state."""
    final_states: Collection[str]
    """The states in which a conversation may end."""
    control_strings: Sequence[str]
    """Strings reserved for the template. They are escaped when they appear in message text."""
    beginning: str = ""

    def __post_init__(self) -> None:
        states = {*self.transitions, *self.final_states}.union(
            *self.transitions.values()
        )
        if unknown := states - {START_STATE, *self.roles}:
            raise ValueError(
                f"These states are no roles of the template: {sorted(unknown)}"
            )
        if any(
            len(control) < 2 or ESCAPE in control for control in self.control_strings
        ):
            raise ValueError(
                "A control string has two characters or more, and no backslash."
            )
        self._check_marks()

    @property
    def closings(self) -> list[str]:
        """The distinct closing delimiters, sorted."""
        return sorted(
            {role.closing for role in (*self.roles.values(), self.other_role)}
        )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each backslash and each control string's first character."""
        starts = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        pattern = "|".join([re.escape(ESCAPE), *starts])
        return F.regexp_replace(text, pattern, f"$0{re.escape(ESCAPE)}")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")

    def _check_marks(self) -> None:
        pairs = [
            (role.opening, role.closing)
            for role in (*self.roles.values(), self.other_role)
        ]
        if len(set(pairs)) < len(pairs):
            raise ValueError("No two roles may have the same marks.")
        prefixes = [
            prefix
            for prefix in (self.beginning, *(opening for opening, _ in pairs))
            if prefix
        ]
        non_closing = [*prefixes, self.other_role.separator]
        for delimiter in (*non_closing, *self.closings):
            if not any(control in delimiter for control in self.control_strings):
                raise ValueError(
                    f"A text could forge {delimiter!r}, which holds no control string."
                )
            if any(
                _has_partial_overlap(delimiter, control)
                or _has_partial_overlap(control, delimiter)
                for control in self.control_strings
            ):
                raise ValueError(
                    f"A text beside {delimiter!r} could complete a control string."
                )
        for closing in self.closings:
            if (
                sum(
                    closing in delimiter for delimiter in (*non_closing, *self.closings)
                )
                > 1
            ):
                raise ValueError(
                    f"The closing mark {closing!r} occurs inside another mark."
                )


def _has_partial_overlap(left: str, right: str) -> bool:
    """Check whether a proper suffix of ``left`` is also a proper prefix of ``right``."""
    return any(
        left.endswith(right[:size]) for size in range(1, min(len(left), len(right)))
    )


# An optional system prompt, then alternating user and assistant turns. The assistant may call tools.
_DIALOGUE_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("tool", "assistant"),
}

INSTRUCT = ChatTemplate(
    beginning="<s>",
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("", "</s>", learn_text=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    other_role=FallbackRoleFormat("[ROLE]", "[SAYS]", "[/ROLE]"),
    transitions=_DIALOGUE_TRANSITIONS,
    final_states=("assistant",),
    control_strings=(
        "<s> </s> [SYS] [/SYS] [INST] [/INST] [TOOL] [/TOOL] [ROLE] [SAYS] [/ROLE]".split()
    ),
)
"""``[INST]``-style template. Only the assistant's text contributes to the loss."""

CHAT_MARKUP = ChatTemplate(
    roles={
        "system": RoleFormat("<|im_start|>system\n", "<|im_end|>\n"),
        "user": RoleFormat("<|im_start|>user\n", "<|im_end|>\n"),
        "assistant": RoleFormat(
            "<|im_start|>assistant\n",
            "<|im_end|>\n",
            learn_text=True,
            learn_closing=True,
        ),
        "tool": RoleFormat("<|im_start|>tool\n", "<|im_end|>\n"),
    },
    other_role=FallbackRoleFormat(
        "<|im_start|><|im_sep|>", "<|im_sep|>", "<|im_end|>\n"
    ),
    transitions=_DIALOGUE_TRANSITIONS,
    final_states=("assistant",),
    control_strings=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
)
"""ChatML-style template. The assistant's closing delimiter also contributes to the loss."""
