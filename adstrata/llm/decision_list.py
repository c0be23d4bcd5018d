"""Decision lists over numeric columns, learned by sequential covering (Fürnkranz and Widmer, 1994)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from adstrata.llm.frames import proportional_sample

TRAINING_ROWS = 100_000

_PRUNING_SHARE = 1 / 3
_ATTEMPTS_PER_RULE = 3
_CONFIDENCE_Z_SCORE = 1.64


class Condition(NamedTuple):
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, each a conjunction of conditions, with a default for rows that match none.

    A null value never satisfies a condition.
    """

    rules: tuple[tuple[Condition, ...], ...]
    default: bool = True

    def verdict(self) -> Column:
        """Return a single ``CASE WHEN`` expression that is true for accepted rows."""
        return self._first_match([False] * len(self.rules), lit(self.default))

    def reason(self) -> Column:
        """Return the text of the first rule that rejects a row, or null if none matches."""
        return self._first_match(
            [" AND ".join(map(str, rule)) for rule in self.rules],
            lit(None).cast("string"),
        )

    def _first_match(self, outcomes: Sequence, otherwise: Column) -> Column:
        case_expr = when(lit(False), otherwise)
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = case_expr.when(
                reduce(
                    and_,
                    (condition.holds(col(condition.feature)) for condition in rule),
                ),
                outcome,
            )
        return case_expr.otherwise(otherwise)


def learn_decision_list(
    labelled_df: DataFrame,
    features: Sequence[str],
    accepted: Column,
    max_rules: int = 24,
    max_conditions: int = 4,
    training_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> DecisionList:
    """Learn rules for the rows where ``accepted`` is false, from a sample of at most ``training_rows``.

    Each rule is grown on two thirds of the rows that no earlier rule covers and pruned on the other third. It is
    kept if its true positives significantly outnumber its false positives. Rows with a null label or feature are
    dropped; if no rows remain, the list accepts everything. Duplicate rows count individually and are sampled in
    proportion to their frequency.
    """
    aliases = {name: f"feature_{i}" for i, name in enumerate(features)}
    feature_columns = (
        col(name).cast("double").alias(alias) for name, alias in aliases.items()
    )
    examples = labelled_df.select(
        *feature_columns, (~accepted).alias("rejected")
    ).dropna()
    sample = proportional_sample(examples, training_rows, seed)
    remaining = _Examples(
        {name: sample[aliases[name]].to_numpy() for name in aliases},
        sample["rejected"].to_numpy(),
    )

    rng = np.random.default_rng(seed)
    rules = []
    failed_attempts = 0
    while (
        remaining.rejected.any()
        and len(rules) < max_rules
        and failed_attempts < _ATTEMPTS_PER_RULE
    ):
        pruning_mask = rng.random(len(remaining.rejected)) < _PRUNING_SHARE
        pruning_set = remaining.where(pruning_mask)
        rule = _prune_rule(
            _grow_rule(remaining.where(~pruning_mask), max_conditions), pruning_set
        )
        if rule and _is_reliable(rule, remaining, pruning_set):
            rules.append(rule)
            remaining = remaining.where(~remaining.covered(rule))
            failed_attempts = 0
        else:
            failed_attempts += 1
    return DecisionList(
        tuple(rules),
        default=bool(2 * remaining.rejected.sum() <= len(remaining.rejected)),
    )


class _Examples(NamedTuple):
    features: dict[str, np.ndarray]
    rejected: np.ndarray

    def where(self, mask: np.ndarray) -> _Examples:
        return _Examples(
            {name: values[mask] for name, values in self.features.items()},
            self.rejected[mask],
        )

    def covered(self, rule: Sequence[Condition]) -> np.ndarray:
        return reduce(
            and_,
            (condition.holds(self.features[condition.feature]) for condition in rule),
        )

    def right_and_wrong(self, rule: Sequence[Condition]) -> tuple[int, int]:
        labels = self.rejected[self.covered(rule)]
        return int(labels.sum()), int((~labels).sum())


def _grow_rule(examples: _Examples, max_conditions: int) -> tuple[Condition, ...]:
    """Greedily add up to ``max_conditions`` conditions by information gain, until no false positives remain."""
    rule = ()
    while (
        len(rule) < max_conditions
        and examples.rejected.any()
        and not examples.rejected.all()
    ):
        splits = [
            split
            for name in examples.features
            for split in _find_best_splits(name, examples)
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        rule, examples = (*rule, condition), examples.where(
            examples.covered([condition])
        )
    return rule


def _find_best_splits(
    feature: str, examples: _Examples
) -> list[tuple[float, Condition]]:
    """Find a feature's best upper and lower bounds by FOIL gain, splitting midway between adjacent values."""
    values, value_indices = np.unique(examples.features[feature], return_inverse=True)
    cum_rows = np.cumsum(np.bincount(value_indices))
    cum_rejected = np.cumsum(np.bincount(value_indices, examples.rejected))
    counts_by_side = {
        False: (cum_rows[:-1], cum_rejected[:-1]),
        True: (cum_rows[-1] - cum_rows[:-1], cum_rejected[-1] - cum_rejected[:-1]),
    }
    splits = []
    for above, (covered, true_positives) in (
        counts_by_side.items() if len(values) > 1 else ()
    ):
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / covered * cum_rows[-1] / cum_rejected[-1]
        )
        best = gains.argmax()
        splits.append(
            (
                gains[best],
                Condition(feature, above, float(values[best : best + 2].mean())),
            )
        )
    return splits


def _prune_rule(
    rule: tuple[Condition, ...], examples: _Examples
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix that maximises true positives minus false positives on the pruning set."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: np.subtract(*examples.right_and_wrong(prefix)),
        default=(),
    )


def _is_reliable(
    rule: tuple[Condition, ...], examples: _Examples, holdout: _Examples
) -> bool:
    """Check that a rule passes a sign test on all examples and has no more false than true positives on ``holdout``."""
    tp, fp = examples.right_and_wrong(rule)
    holdout_tp, holdout_fp = holdout.right_and_wrong(rule)
    return holdout_tp >= holdout_fp and tp - fp > _CONFIDENCE_Z_SCORE * math.sqrt(
        len(rule) * (tp + fp)
    )
