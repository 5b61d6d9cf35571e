"""Text-to-type parsing, strict and lenient, all as built-in Spark expressions.

Spark's own casts trim white space and accept forms the dump never uses, so each
parser first checks the exact text form with a regular expression and only then
casts with ``try_cast`` (NULL on overflow instead of an error). The forms end in ``\\z``,
since ``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.functions.text import strip_control

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Words a lenient reader accepts for booleans, lower-cased.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: str | Column, allow_plus: bool = False) -> Column:
    """Optional sign and ASCII digits within 64 bits, else NULL. No trimming."""
    pattern = r"^[+-]?[0-9]+\z" if allow_plus else r"^-?[0-9]+\z"
    v = _col(c)
    return F.when(v.rlike(pattern), v.try_cast("bigint"))


def parse_int(c: str | Column, allow_plus: bool = False) -> Column:
    """Like :func:`parse_long` but within 32 bits."""
    pattern = r"^[+-]?[0-9]+\z" if allow_plus else r"^-?[0-9]+\z"
    v = _col(c)
    return F.when(v.rlike(pattern), v.try_cast("int"))


def parse_bool_word(c: str | Column) -> Column:
    """``true`` or ``false`` in any case, else NULL. No trimming."""
    v = F.lower(_col(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def parse_bool_lenient(c: str | Column) -> Column:
    """The common true and false words in any case, else NULL."""
    v = F.lower(_col(c))
    return F.when(v.isin(list(TRUE_WORDS)), F.lit(True)).when(v.isin(list(FALSE_WORDS)), F.lit(False))


# yyyy-MM-dd, then optionally a separator and HH:mm:ss with a fraction.
_DUMP_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)?\z"
_LENIENT_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
# Optional sections cover the date-only and no-fraction forms; the trailing zone
# makes the instant independent of the session time zone.
_UTC_PATTERN = "yyyy-MM-dd['T'HH:mm:ss[.SSSSSS]]X"


def _utc_timestamp(v: Column, form: str) -> Column:
    text = F.concat(F.translate(v, " ", "T"), F.lit("Z"))
    return F.when(v.rlike(form), F.try_to_timestamp(text, F.lit(_UTC_PATTERN)))


def parse_dump_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with optional ``.SSS``, or ``yyyy-MM-dd`` as midnight, UTC."""
    return _utc_timestamp(_col(c), _DUMP_TIMESTAMP)


def parse_lenient_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd`` optionally followed by ``T`` or a space and a time with up to 6
    fraction digits, UTC; anything else (``dd/MM/yyyy``, ``unknown``) is NULL."""
    return _utc_timestamp(_col(c), _LENIENT_TIMESTAMP)


def strict_int(c: str | Column, what: str = "value") -> Column:
    """Narrow a bigint to int, failing the query on a value outside the int range.

    The check does not rely on ANSI mode, so it fails the same way on any session.
    """
    v = _col(c)
    in_range = v.isNull() | v.between(INT_MIN, INT_MAX)
    return F.when(in_range, v.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} outside the int range: "), v.cast("string")))
    ).cast("int")


def lenient_long(c: str | Column) -> Column:
    """Trim U+0000-U+0020, then an optional sign and digits within 64 bits, else NULL."""
    return parse_long(strip_control(c), allow_plus=True)


def lenient_int(c: str | Column) -> Column:
    """Trim U+0000-U+0020, then an optional sign and digits within 32 bits, else NULL."""
    return parse_int(strip_control(c), allow_plus=True)


def lenient_timestamp(c: str | Column) -> Column:
    return parse_lenient_timestamp(strip_control(c))


def lenient_bool(c: str | Column) -> Column:
    return parse_bool_lenient(strip_control(c))
