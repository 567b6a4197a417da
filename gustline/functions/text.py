"""Text cleanup for raw listing and report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw values that a CSV reader with default settings treats as missing.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Every character a Unicode-aware strip removes: ASCII controls \t..\r, the
# information separators, space, NEL, no-break space and the Unicode spaces.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# An optionally signed decimal number: digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def null_tokens(c: Column) -> Column:
    """NULL when the raw value is one of the missing-value tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip(c: Column) -> Column:
    """Remove all leading and trailing whitespace, tabs and Unicode spaces included."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def decimal_or_null(c: Column) -> Column:
    """Parse text shaped like a signed decimal number; anything else (NaN, 1e5, 'bad') is NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_blank(c: Column) -> Column:
    """True when the value is NULL or only whitespace."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))
