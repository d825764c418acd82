"""Column expressions shared by the report operators."""

from shelfscope.functions.metrics import (
    exact_mean,
    normalise_name,
    pct,
    weighted_mean,
    weighted_term,
)

__all__ = ["exact_mean", "normalise_name", "pct", "weighted_mean", "weighted_term"]
