"""Parsing of landed text into typed values."""

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# White space stripped from both ends of names: ASCII spaces and controls,
# NEL, and every Unicode separator (no-break space, ideographic space, ...).
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove every leading and trailing white-space character, keeping inner spaces and case."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def parse_decimal(c) -> Column:
    """Text with surrounding spaces removed as a double when it is a plain decimal number, else NULL.

    ``try_cast`` alone would accept ``'NaN'``, ``'1d'`` or ``'Infinity'``; the
    pattern guard rejects them so that missing values are always NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_digits(c) -> Column:
    """Decimal digits as a long (NULL for anything else or an overflow)."""
    v = _col(c)
    return F.when(v.rlike(r"^[0-9]+$"), v.try_cast("long"))


def parse_ts(c, fmt: str = TS_FORMAT) -> Column:
    """Second-precision text read as a UTC instant, NULL when it does not parse.

    The pattern is interpreted in the session time zone, so sessions are
    expected to run with ``spark.sql.session.timeZone=UTC``.
    """
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_grouped(c, dash_is_zero: bool = True) -> Column:
    """Read a count written with thousands separators (``'11,549'``) as a double.

    ``'-'`` is zero; anything unreadable is NULL.
    """
    t = F.trim(F.regexp_replace(_col(c), ",", ""))
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    if dash_is_zero:
        v = F.when(t == "-", F.lit(0.0)).otherwise(v)
    return v


def expand_k(c) -> Column:
    """Read values with a thousands suffix: ``'1.5K'`` -> 1500, ``'2 k'`` -> 2000, ``'7'`` -> 7."""
    t = F.trim(_col(c))
    has_k = t.rlike(r"[Kk]")
    digits = F.trim(F.regexp_replace(t, r"[Kk]", ""))
    num = F.when(digits.rlike(DECIMAL_PATTERN), digits.try_cast("double"))
    return F.when(has_k, num * F.lit(1000.0)).otherwise(parse_decimal(t))
