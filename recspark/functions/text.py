r"""Text expressions for unquoted comma-separated deliveries.

The delivered files are split at every comma with no quoting; trailing empty
fields are dropped, and each field is trimmed of every leading and trailing
character up to U+0020 (spaces, tabs, carriage returns and other control
characters). Spark's own ``trim`` only strips spaces, hence the regex. Patterns anchor with
``\A`` and ``\z``: Java's ``$`` would also match before a final carriage
return, which must stay part of the last field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 at either end of a field.
CONTROL_TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# The same characters as a set, for the character-set trim.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))
# A decimal integer with an optional sign.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def split_fields(line: Column | str) -> Column:
    """Split at every comma, dropping trailing empty fields (untrimmed)."""
    return F.split(F.rtrim(_col(line), F.lit(",")), ",", -1)


def to_bigint(field: Column | str) -> Column:
    """The (trimmed) text as a 64-bit integer, NULL unless it is a decimal integer that fits.

    The cast runs only on text the pattern accepts, so bad text never takes
    the slow failing-cast path.
    """
    c = _col(field)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def to_double(field: Column | str) -> Column:
    """The (trimmed) text as a double, NULL unless it spells a decimal number."""
    c = _col(field)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_blank(line: Column | str) -> Column:
    """True when the line has no character above U+0020."""
    return ~_col(line).rlike(r"[^\x00-\x20]")


def is_integer_text(field: Column | str) -> Column:
    """True when the (trimmed) text is a decimal integer that fits 64 bits."""
    return to_bigint(field).isNotNull()


def is_decimal_text(field: Column | str) -> Column:
    """True when the (trimmed) text spells a decimal number."""
    return to_double(field).isNotNull()
