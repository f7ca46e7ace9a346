"""Digit-string predicates and reversals for the semordnilap jobs.

Numbers are handled as digit strings so tokens of any length work; only
:func:`to_long` and :func:`reverse_number` parse to 64-bit integers, and they
return null instead of failing when a value does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ODD_DIGITS = ("1", "3", "5", "7", "9")


def last_digit_odd(token: Column) -> Column:
    """Parity taken from the final character of a digit string."""
    return F.substring(token, -1, 1).isin(*ODD_DIGITS)


def both_ends_odd(token: Column) -> Column:
    """First and last digit both odd."""
    return F.substring(token, 1, 1).isin(*ODD_DIGITS) & last_digit_odd(token)


def reversal_key(token: Column) -> Column:
    """One key shared by a string and its reversal: the smaller of the two."""
    return F.least(token, F.reverse(token))


def strip_leading_zeros(token: Column) -> Column:
    """Digit string without leading zeros; '0' when it is all zeros."""
    return F.regexp_replace(token, "^0+(?=[0-9])", "")


def to_long(token: Column) -> Column:
    """Integer value of a digit string, null above 9223372036854775807."""
    return token.try_cast("long")


def reverse_number(value: Column) -> Column:
    """Numeric digit reversal: 120 gives 21; null if it does not fit a long."""
    return F.reverse(value.cast("string")).try_cast("long")
