"""Decision lists: ordered rules of threshold conditions, learned by sequential covering.

One rule at a time is grown on two thirds of the examples, pruned on the other third, and the examples that it covers
are set aside, as in Fürnkranz and Widmer's incremental reduced error pruning.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattpanel.functions.columns import all_of

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """That a measure lies above a threshold, or that it does not."""

    measure: str
    is_above: bool
    threshold: float

    def holds(self, measures: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """The condition applied to arrays of examples, or to columns."""
        values = measures[self.measure]
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.is_above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules that reject a row if all their conditions hold. The first that applies decides; other rows are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, measures: Mapping[str, Column]) -> Column:
        """A ``CASE`` expression that gives the text of the first rule that applies, or null."""
        case = None
        for rule in self.rules:
            branch = all_of(
                condition.holds(measures) for condition in rule
            ), " AND ".join(map(str, rule))
            case = F.when(*branch) if case is None else case.when(*branch)
        return F.lit(None).cast("string") if case is None else case

    def to_json(self) -> str:
        """The rules as text to review, edit and keep."""
        return json.dumps(
            [[condition._asdict() for condition in rule] for rule in self.rules],
            indent=2,
        )

    @classmethod
    def from_json(cls, text: str) -> DecisionList:
        """The inverse of ``to_json``."""
        return cls(
            tuple(
                tuple(Condition(**condition) for condition in rule)
                for rule in json.loads(text)
            )
        )


@dataclass(frozen=True)
class SequentialCovering:
    """How rules are learned. A rule must reject ``min_support`` bad examples, and be right in ``min_precision``."""

    max_rules: int = 12
    max_conditions: int = 4
    min_support: int = 2
    min_precision: float = 0.8

    def learn(self, examples: Examples, is_bad: np.ndarray) -> DecisionList:
        """Rules from examples in random order. Without examples of both kinds there are none."""
        is_left = np.ones(len(is_bad), dtype=bool)
        prunes = np.arange(len(is_bad)) % 3 == 2
        rules: list[Rule] = []
        while len(rules) < self.max_rules and (
            grown := self._grow(examples, is_bad, is_left & ~prunes)
        ):
            rule = _prune(grown, examples, is_bad, is_left & prunes)
            covered = is_left & _covers(rule, examples)
            checked = (is_bad[covered], is_bad[covered & prunes])
            is_precise = all(
                hits.sum() >= self.min_precision * len(hits) for hits in checked
            )
            if not is_precise or is_bad[covered].sum() < self.min_support:
                break
            rules.append(rule)
            is_left &= ~covered
        return DecisionList(tuple(rules))

    def _grow(self, examples: Examples, is_bad: np.ndarray, rows: np.ndarray) -> Rule:
        """Add the condition with the greatest gain, the first of equals, until no good example is covered."""
        rule: Rule = ()
        while len(rule) < self.max_conditions and 0 < is_bad[rows].sum() < rows.sum():
            options = (
                _find_best_split(name, is_above, values[rows], is_bad[rows])
                for name, values in examples.items()
                for is_above in (True, False)
            )
            gain, condition = max(options, key=lambda option: option[0])
            if gain <= 0:
                break
            rule, rows = (*rule, condition), rows & condition.holds(examples)
        return rule


def _find_best_split(
    name: str, is_above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    """The threshold with the greatest FOIL gain: the bad examples kept times the rise in their log share."""
    order = np.argsort(-values if is_above else values, kind="stable")
    values = values[order]
    n_bad = np.cumsum(is_bad[order])
    cuts = np.flatnonzero((values[1:] != values[:-1]) & (n_bad[:-1] > 0))
    if not len(cuts):
        return 0.0, None
    gains = n_bad[cuts] * np.log2(n_bad[cuts] / (cuts + 1) / is_bad.mean())
    cut = cuts[gains.argmax()]
    return gains.max(), Condition(
        name, is_above, _round_between(*sorted(values[cut : cut + 2].tolist()))
    )


def _round_between(low: float, high: float) -> float:
    """A number near the middle of two that has few digits, so that rules are easy to read."""
    middle = (low + high) / 2
    roundings = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in roundings
            if abs(value - middle) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune(
    rule: Rule, examples: Examples, is_bad: np.ndarray, rows: np.ndarray
) -> Rule:
    """The shortest beginning of the rule that makes the fewest errors on ``rows``; all of it if they cannot tell."""
    beginnings = [rule[:size] for size in range(1, len(rule) + 1)]
    covered = [rows & _covers(beginning, examples) for beginning in beginnings]
    margins = [2 * is_bad[each].sum() - each.sum() for each in covered]
    return beginnings[int(np.argmax(margins))] if covered[0].any() else rule


def _covers(rule: Sequence[Condition], examples: Examples) -> np.ndarray:
    return np.all([condition.holds(examples) for condition in rule], axis=0)
