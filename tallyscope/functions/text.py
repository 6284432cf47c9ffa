"""Text helpers: Unicode-aware trimming and display formats for reviewers.

Numbers are rounded as exact decimals, so that rounding is half up, never
banker's rounding or a binary floating-point artefact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: the Unicode White_Space set plus the
# four ASCII information separators, which Python also treats as space.
_EDGE_SPACE = r"^[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+$"

# The same class for DuckDB (RE2 syntax), used by the SQL cross-checks.
EDGE_SPACE_SQL_PATTERN = r"^[\s\pZ\x{85}\x0b\x1c-\x1f]+|[\s\pZ\x{85}\x0b\x1c-\x1f]+$"


def trim_space(text: Column) -> Column:
    """`text` without leading and trailing white space of any script."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def blank_to_null(text: Column) -> Column:
    """Trimmed text, with empty results turned into null."""
    trimmed = trim_space(text)
    return F.when(trimmed != "", trimmed)


def _rounded(value: Column, places: int) -> Column:
    """|value| rounded half up as an exact decimal; null if it has over 28 whole digits."""
    return F.round(F.abs(value).try_cast("decimal(38,10)"), places)


def grouped_amount(value: Column, places: int = 2) -> Column:
    """|value| rounded half up, written with thousands groups: 1,234.50."""
    return F.coalesce(F.format_number(_rounded(value, places), places), F.format_number(F.abs(value), places))


def _minus(value: Column, places: int) -> Column:
    """A '-' for a number that is still negative once rounded."""
    return F.when((value < 0) & F.coalesce(_rounded(value, places) > 0, F.lit(True)), "-").otherwise("")


def dollars(value: Column) -> Column:
    """Money for display: '$1,234.50', '-$12.00', '$0.00'; null stays null."""
    return F.concat(_minus(value, 2), F.lit("$"), grouped_amount(value, 2))


def signed_fixed(value: Column, places: int) -> Column:
    """A number rounded half up to `places` decimals, written without groups,
    with a '-' for negative results: '-12.5', '3.0'."""
    return F.concat(_minus(value, places), F.replace(grouped_amount(value, places), F.lit(",")))


def percent(ratio: Column, places: int = 2) -> Column:
    """A ratio as a percentage: 100 * ratio rounded half up, then '%'."""
    return F.concat(signed_fixed(ratio * F.lit(100.0), places), F.lit("%"))
