"""Threshold labels: one helper for every "at least X means label Y" rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold_label(value: Column, steps: Sequence[tuple[float, str]], below: str,
                    null_label: str | None = None, descending: bool = True) -> Column:
    """Label ``value`` by ordered thresholds.

    With ``descending`` the first step whose threshold ``value`` reaches
    (``>=``) wins; otherwise the first whose threshold it does not exceed
    (``<=``).  A value past every step gets ``below``; NULL gets
    ``null_label`` (or ``below`` when that is None).
    """
    expr = None
    if null_label is not None:
        expr = F.when(value.isNull(), F.lit(null_label))
    for threshold, label in steps:
        cond = value >= F.lit(threshold) if descending else value <= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(below))


# Review sentiment from a star rating.
SENTIMENT_LABELS = ("Positive", "Neutral", "Negative", "Unrated")


def sentiment_bucket(rating: Column, positive: float = 4.0, neutral: float = 2.5) -> Column:
    """Positive from ``positive`` stars, Neutral from ``neutral``, Negative
    below; a missing rating is Unrated."""
    return threshold_label(rating, [(positive, "Positive"), (neutral, "Neutral")],
                           below="Negative", null_label="Unrated")


# Customer recency status from days since the last purchase.
RECENCY_LABELS = ("Active", "At Risk", "Churned")


def recency_status(days: Column, cuts: tuple[int, int] = (30, 90)) -> Column:
    """Active up to ``cuts[0]`` days (future dates included), At Risk up to
    ``cuts[1]``, Churned beyond or when unknown."""
    return threshold_label(days, [(cuts[0], "Active"), (cuts[1], "At Risk")],
                           below="Churned", descending=False)


# Customer value segment from lifetime value.
VALUE_LABELS = ("High Value", "Medium Value", "Low Value")


def value_segment(value: Column, cuts: tuple[float, float] = (200, 75)) -> Column:
    """High Value from ``cuts[0]``, Medium Value from ``cuts[1]``, else (NULL
    included) Low Value."""
    return threshold_label(value, [(cuts[0], "High Value"), (cuts[1], "Medium Value")],
                           below="Low Value")


# Franchise reputation from the rounded mean star rating.
REPUTATION_LABELS = ("Strong Reputation", "Mixed Reputation", "Poor Reputation", "No Reviews")


def reputation_tier(avg_rating: Column, strong: float = 4.0, mixed: float = 2.5) -> Column:
    """Strong from ``strong``, Mixed from ``mixed``, Poor below, and No Reviews
    without a rated review."""
    return threshold_label(avg_rating, [(strong, "Strong Reputation"), (mixed, "Mixed Reputation")],
                           below="Poor Reputation", null_label="No Reviews")
