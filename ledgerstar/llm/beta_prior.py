"""Rates of small groups, shrunk towards a beta prior that is fitted to all groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fitted_prior(groups: DataFrame, trials: str, hits: str) -> tuple[float, float]:
    """Mean and strength (as a number of trials) of the beta distribution behind the groups' rates, by moments.

    The variance of the rates, weighted by trials, is reduced by what chance alone adds. Groups that differ no more
    than by chance get a strong prior. An empty table gives a weak one around a half.
    """
    rate = F.col(hits) / F.col(trials)
    row = groups.where(F.col(trials) > 0).agg(
        F.sum(trials).alias("trials"), F.sum(hits).alias("hits"), F.count("*").alias("groups"),
        F.sum(F.col(trials) * rate * rate).alias("squares")).first()
    if not row.trials:
        return 0.5, 1.0
    mean = row.hits / row.trials
    chance = mean * (1 - mean)
    spread = row.squares / row.trials - mean * mean - chance * row.groups / row.trials
    return mean, min(max(chance / spread - 1, 1.0), 1000.0) if spread > 0 else 1000.0


def shrunk(trials: Column, hits: Column, mean: Column, strength: float) -> Column:
    """Posterior mean of a group's rate."""
    return (hits + mean * strength) / (trials + strength)


def lowest_credible(rate: Column, weight: Column, deviations: float) -> Column:
    """Posterior mean less ``deviations`` posterior standard deviations; ``weight`` counts trials and prior."""
    return F.greatest(rate - deviations * F.sqrt(rate * (1 - rate) / (weight + 1)), F.lit(0.0))
