"""Price arithmetic: unit price with the zero-quantity rule and the two
two-decimal rounding rules used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxledger.functions.parsing import is_finite


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """price / quantity. A zero quantity gives +inf for a positive price,
    -inf for a negative one and null for a zero price (left out of means)."""
    p, q = _col(price), _col(quantity)
    return (
        F.when(q != 0, p / q)
        .when(p > 0, F.lit(float("inf")))
        .when(p < 0, F.lit(float("-inf")))
    )


def round_cents(c: Column | str) -> Column:
    """Metrics rounding: scale by 100 in double, round half to even, scale
    back. Infinities and NaN pass through."""
    return F.rint(_col(c) * 100) / 100


def round_cents_exact(c: Column | str) -> Column:
    """Ranking-price rounding: the two-decimal value nearest the exact binary
    value (2.675 is stored below 2.675, so it gives 2.67); exact ties go to
    even. Non-finite values pass through unchanged."""
    c = _col(c)
    text = F.call_function("format_number", c, F.lit("0.00"))
    return F.when(is_finite(c), text.cast("double")).otherwise(c)


def mean_or_null(total: Column | str, count: Column | str) -> Column:
    """total / count, null when nothing was counted. Used to finish means that
    were summed in parts (pre-aggregated before a join)."""
    t, n = _col(total), _col(count)
    return F.when(n > 0, t / n.cast("double"))


def non_finite_to_null(c: Column | str) -> Column:
    """Null for NaN and infinities, the value otherwise; for JSON sinks."""
    c = _col(c)
    return F.when(is_finite(c), c)
