"""Weak supervision: learn from unlabelled rows how far each quality rule can be trusted.

A rule votes 1 (good), -1 (bad) or 0 (abstains).  Expectation-maximisation
estimates how often each rule is right on good and on bad rows, taking the
rules as independent given the true quality.  Rows are bad in different ways, so
most rules pass a bad row; a pass therefore weighs little and a fault much.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.common import staged

# Where the estimate starts, and what it falls back to without rows: bad rows are
# the fewer, and a rule seldom turns against a good row.
BAD_SHARE, GOOD_RIGHT, BAD_RIGHT = 0.2, 0.998, 0.4
LEAST_GOOD_RIGHT = 0.995  # else a frequent fault would be learned as normal
PRIOR_VOTES = 2.0  # imaginary votes that keep every estimate off 0 and 1


@dataclass(frozen=True)
class LabelModel:
    """``good_right[rule]``: share of 1 among its votes on good rows; ``bad_right``: of -1 on bad rows."""

    bad_share: float
    good_right: dict[str, float]
    bad_right: dict[str, float]

    def quality(self) -> Column:
        """Probability that a row with these votes is good."""
        odds = F.lit(math.log((1 - self.bad_share) / self.bad_share))
        for rule, right in self.good_right.items():
            for_good, for_bad = math.log(right / (1 - self.bad_right[rule])), math.log((1 - right) / self.bad_right[rule])
            odds += F.when(F.col(rule) > 0, for_good).when(F.col(rule) < 0, for_bad).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit(votes: DataFrame, rules: list[str], rounds: int = 20, tolerance: float = 2e-3) -> LabelModel:
    """Estimate the trust in each rule from all rows of ``votes``.

    Rows are first counted by their votes, so every round reads at most
    ``3 ** len(rules)`` rows however many there are.  Null votes abstain; an
    empty table gives the starting values.
    """
    counted = votes.select(*(F.coalesce(F.col(r), F.lit(0)).cast("int").alias(r) for r in rules)).groupBy(*rules).agg(F.count("*").alias("n"))
    patterns = staged(counted.repartition(1), "vote-patterns")
    model = LabelModel(BAD_SHARE, dict.fromkeys(rules, GOOD_RIGHT), dict.fromkeys(rules, BAD_RIGHT))
    for _ in range(rounds):
        good = F.col("n") * model.quality()
        bad = F.col("n") - good
        sums = patterns.agg(
            F.sum(good).alias("good"), F.sum(bad).alias("bad"),
            *(F.sum(F.when(F.col(r) == vote, mass)).alias(f"{r}:{kind}{vote}") for r in rules for kind, mass in (("good", good), ("bad", bad)) for vote in (1, -1)),
        ).first().asDict()
        if not sums["good"]:
            return model
        model, last = LabelModel(
            (sums["bad"] + PRIOR_VOTES * BAD_SHARE) / (sums["good"] + sums["bad"] + PRIOR_VOTES),
            {r: max(LEAST_GOOD_RIGHT, _share(sums, f"{r}:good", 1, GOOD_RIGHT)) for r in rules},
            {r: _share(sums, f"{r}:bad", -1, BAD_RIGHT) for r in rules},
        ), model
        moved = [abs(model.bad_share - last.bad_share)] + [abs(a[r] - b[r]) for a, b in ((model.good_right, last.good_right), (model.bad_right, last.bad_right)) for r in rules]
        if max(moved) < tolerance:
            break
    return model


def _share(sums: dict, name: str, right: int, start: float) -> float:
    hits, misses = sums[f"{name}{right}"] or 0.0, sums[f"{name}{-right}"] or 0.0
    return (hits + PRIOR_VOTES * start) / (hits + misses + PRIOR_VOTES)
