"""Text expressions used by the catalog matcher."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# A word is a maximal run of ASCII letters, digits and underscore; every other character,
# accented letters included, separates words.
WORD_PATTERN = "[a-z0-9_]+"


def ascii_lower(col: Column) -> Column:
    """Lower-case only A-Z; other characters are left exactly as they are."""
    return F.translate(col, UPPER_ASCII, LOWER_ASCII)


def word_tokens(col: Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of word tokens of ``col`` in order, repeats kept; NULL text gives []."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(col), F.lit(pattern), 0),
                      F.array().cast("array<string>"))


def strip_ascii_space(col: Column) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(col, r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$", "")
