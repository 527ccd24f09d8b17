"""Rates shrunk towards a prior: the beta-binomial model with a fitted prior weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prior_weight(rates: DataFrame, bad: str, n: str, mean: str, least: float = 2.0, most: float = 1000.0) -> DataFrame:
    """One row with ``prior_weight``: how many observations the prior mean counts for.

    Fitted by moments over groups of ``n`` outcomes, ``bad`` of them bad, each
    with its prior ``mean``: the less the groups differ beyond chance, the more
    the prior weighs. Without spread, or with no group, it is ``most``.
    """
    p, size = F.col(mean), F.col(n)
    chance = p * (1 - p)
    seen = (F.col(bad) / size - p) ** 2
    # For a beta-binomial, E[(rate - mean)^2] = mean (1 - mean) (1 + (n - 1) rho) / n, with rho = 1 / (weight + 1).
    rho = (F.sum(seen * size) - F.sum(chance)) / F.nullif(F.sum(chance * (size - 1)), F.lit(0.0))
    fitted = F.when(rho > 0, 1 / rho - 1).otherwise(most)
    return rates.where(size > 0).agg(F.greatest(F.lit(least), F.least(F.lit(most), fitted)).alias("prior_weight"))


def posterior_mean(bad: Column, n: Column, mean: Column, weight: Column) -> Column:
    return (bad + mean * weight) / (n + weight)


def lower_bound(mean: Column, n: Column, weight: Column, deviations: float) -> Column:
    """The posterior mean less some standard deviations of the posterior beta distribution."""
    return mean - deviations * F.sqrt(mean * (1 - mean) / (n + weight + 1))
