"""Column expressions that turn raw text values into typed values.

Every input value arrives as text. A value that breaks its rule becomes null,
so validation is "typed value is not null". All rules are built from Spark SQL
built-ins, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text rule for price and quantity. ``\z`` anchors at the true end of the
# text (``$`` would also accept a trailing line break).
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Whole-text rule for timestamps: date, ``T`` or one space, time, and an
# optional fraction of 1 to 6 digits. Calendar validity is checked by the cast.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"
)

# Text that a CSV roster uses for a missing value; compared exactly, no trimming.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    c = _col(c)
    return ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def parse_number(c: Column | str) -> Column:
    """Finite double for text matching the number rule, else null. (Text
    matching the rule always casts and is never NaN; only an out-of-range
    exponent gives an infinity.)"""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_timestamp(c: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ for text matching the timestamp rule and naming
    a real calendar date-time, else null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def null_token_to_null(c: Column | str) -> Column:
    """The CSV field text, or null when it is one of the null tokens."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_null_token(c: Column | str) -> Column:
    """True when the value is null or a CSV null token."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def legacy_identifier(c: Column | str) -> Column:
    """Legacy identifier form: an all-digit code loses its leading zeros,
    keeping at least one digit; any other value is unchanged."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), F.regexp_replace(c, r"^0+(?=[0-9])", "")).otherwise(c)


def standard_npi(c: Column | str) -> Column:
    """A pharmacy code without spaces at its ends, all-digit ones filled up to 10
    digits with the leading zeros that some senders drop."""
    bare = F.trim(_col(c))
    return F.when(bare.rlike(r"^[0-9]{1,9}\z"), F.lpad(bare, 10, "0")).otherwise(bare)


def standard_ndc(c: Column | str) -> Column:
    """A drug code without hyphens and without spaces at its ends."""
    return F.trim(F.replace(_col(c), F.lit("-")))
