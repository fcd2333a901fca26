"""Text cleaning and typing rules for listing fields.

Every rule is a composition of built-in expressions (``regexp_replace``, ``rlike``,
``try_cast`` ...), so Catalyst folds them into one projection and whole-stage codegen
compiles them; there is no Python evaluation per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.schema import NULL_TOKENS

# Money text keeps only ASCII digits and the characters '.', '*', '?' and '+'.
MONEY_KEEP_PATTERN = r"[^0-9.*?+]"
# Percent text keeps only ASCII digits, '.' and '+'.
PERCENT_KEEP_PATTERN = r"[^0-9.+]"
# Patterns end in \z: in the JVM, $ would also match before a final line break.
# Digits with at most one '.', optionally after one leading '+'.
UNSIGNED_DECIMAL = r"^[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# The same with an optional '+' or '-' sign.
SIGNED_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
DIGITS_ONLY = r"^[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the whole value is one of ``tokens`` (case-sensitive), else the value."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(_col(c))


def fill_text(c: Column | str, value: str) -> Column:
    """Replace NULL with the text ``value``; empty strings are left alone."""
    return F.coalesce(_col(c), F.lit(value))


def strip_money(c: Column | str) -> Column:
    """Delete every character except ASCII digits, '.', '*', '?' and '+'."""
    return F.regexp_replace(_col(c), MONEY_KEEP_PATTERN, "")


def strip_percent(c: Column | str) -> Column:
    """Delete every character except ASCII digits, '.' and '+' (the decimal point is kept)."""
    return F.regexp_replace(_col(c), PERCENT_KEEP_PATTERN, "")


def plain_decimal_to_float(c: Column | str, signed: bool = False) -> Column:
    """A 32-bit float when the text is a plain decimal number, else NULL.

    Plain means digits with at most one '.', after an optional '+' (or '-' when
    ``signed``). The cast is guarded by the pattern, so '1e3', '1*2' or '' never reach it.
    """
    c = _col(c)
    pattern = SIGNED_DECIMAL if signed else UNSIGNED_DECIMAL
    return F.when(c.rlike(pattern), c.try_cast("float"))


def decimal_to_double(c: Column | str) -> Column:
    """A double when the space-trimmed text is a signed decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_DECIMAL), t.try_cast("double"))


def whole_number_to_long(c: Column | str, signed: bool = True) -> Column:
    """A bigint when the space-trimmed text is an (optionally signed) integer, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_INTEGER if signed else DIGITS_ONLY), t.try_cast("bigint"))


def iso_date_to_timestamp(c: Column | str) -> Column:
    """Midnight of the day for a valid ``yyyy-MM-dd`` date, else NULL ('2019-02-30' is NULL)."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE),
                  F.try_to_date(c, "yyyy-MM-dd").cast("timestamp_ntz"))
