"""Column expressions: lenient parsing, unit price and rounding rules."""

from rxledger.functions.parsing import (
    NULL_TOKENS,
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    is_finite,
    is_null_token,
    legacy_identifier,
    null_token_to_null,
    parse_number,
    parse_timestamp,
)
from rxledger.functions.pricing import (
    mean_or_null,
    non_finite_to_null,
    round_cents,
    round_cents_exact,
    unit_price,
)

__all__ = [
    "NULL_TOKENS",
    "NUMBER_PATTERN",
    "TIMESTAMP_PATTERN",
    "is_finite",
    "is_null_token",
    "legacy_identifier",
    "mean_or_null",
    "non_finite_to_null",
    "null_token_to_null",
    "parse_number",
    "parse_timestamp",
    "round_cents",
    "round_cents_exact",
    "unit_price",
]
