"""Exact report arithmetic as built-in Spark column expressions.

Reports show shares and means rounded half away from zero to a fixed number
of places.  Doing that in doubles goes wrong on exact halves (23 of 160 is
14.375, which a double stores just below the half), and dividing two wide
decimals in Spark keeps only six places, which can round twice.  The helpers
below size the decimal operands so the quotient keeps enough places for one
correct final rounding, and stay small built-in expressions inside
whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARE = "DECIMAL(15,2)"


def _sql(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(n: Column | str, d: Column | str, out_type: str = SHARE, money: bool = False) -> Column:
    """``100 * n / d`` rounded half away from zero to 2 places.

    ``n`` and ``d`` are whole numbers (units, impressions) or, with
    ``money=True``, amounts with at most two places, which are first turned
    into whole cents.  The result is 0 when either is NULL or ``d`` is 0.
    With both as ``decimal(18,0)`` Spark carries the quotient to 16 places
    before the single ``HALF_UP`` rounding, which is exact unless ``d``
    exceeds about 2e13 (the nearest non-tie is then still 5e-15 away).
    The expression stays small, so generated code compiles fast.
    """
    n, d = _sql(n), _sql(d)
    if money:
        big_n = (n.cast("decimal(36,2)") * 100).cast("decimal(18,0)")
        big_d = (d.cast("decimal(36,2)") * 100).cast("decimal(18,0)")
    else:
        big_n, big_d = n.cast("decimal(18,0)"), d.cast("decimal(18,0)")
    value = F.round(big_n * 100 / big_d, 2).cast(out_type)
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(0).cast(out_type)).otherwise(value)


def exact_mean(total: Column | str, count: Column | str, places: int, out_type: str) -> Column:
    """``total / count`` rounded half away from zero to ``places``; NULL when count is 0.

    ``total`` is a sum of decimals with at most two places; the quotient is
    carried to twelve or more places before the single rounding, which is
    exact for any count below a million.
    """
    total, count = _sql(total), _sql(count)
    q = total.cast("decimal(24,2)") / count.cast("decimal(10,0)")
    return F.when(count > 0, F.round(q, places).cast(out_type))


def weighted_term(score_sum: Column | str, score_count: Column | str, weight: Column | str) -> Column:
    """One SKU's term ``mean(score) * weight`` of an impression-weighted mean.

    The mean is the exact ``score_sum / score_count`` and counts as 0 when the
    SKU has no score in the period, so such a SKU still carries full weight.
    The product is formed before the division, keeping thirteen places.
    """
    score_sum, score_count, weight = _sql(score_sum), _sql(score_count), _sql(weight)
    product = (score_sum.cast("decimal(20,2)") * weight.cast("decimal(20,0)")).cast("decimal(24,2)")
    term = product / score_count.cast("decimal(10,0)")
    return F.when(score_count > 0, term).otherwise(F.lit(0).cast("decimal(35,13)"))


def weighted_mean(term_sum: Column | str, weight_sum: Column | str, out_type: str = SHARE) -> Column:
    """``sum(term) / sum(weight)`` rounded half away from zero to 2 places, 0 without weight."""
    term_sum, weight_sum = _sql(term_sum), _sql(weight_sum)
    q = term_sum.cast("decimal(38,13)") / weight_sum.cast("decimal(20,0)")
    zero = F.lit(0).cast(out_type)
    return F.when(weight_sum.isNull() | (weight_sum == 0) | term_sum.isNull(), zero).otherwise(
        F.round(q, 2).cast(out_type)
    )


def normalise_name(c: Column | str) -> Column:
    """Lower-case, then strip leading and trailing blanks (inner blanks stay)."""
    return F.trim(F.lower(_sql(c)))
