"""Ordered rule lists with first-match semantics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true


@dataclass(frozen=True)
class Rule:
    """A named condition and the reason reported on a match. A null condition does not match."""

    name: str
    reason: str
    condition: Column


def first_match(rules: Sequence[Rule], otherwise: str) -> Column:
    """Return the first matching rule's reason, or ``otherwise``. The result is never null."""
    first_rule, *remaining_rules = rules
    reason = F.when(first_rule.condition, first_rule.reason)
    for rule in remaining_rules:
        reason = reason.when(rule.condition, rule.reason)
    return reason.otherwise(otherwise)


def match_flags(rules: Sequence[Rule]) -> list[Column]:
    """Return a non-null boolean column named after each rule, independent of rule order."""
    return [is_true(rule.condition).alias(rule.name) for rule in rules]
