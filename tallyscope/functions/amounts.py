"""Reading amount cells that arrive as text.

Workbook cells are read as text.  Only a plain signed decimal counts as a
number: an optional '-', ASCII digits, optionally '.' and more digits, and
nothing else.  Everything else (blank, 'n/a', '#N/A', '-', 'NaN', grouped or
exponent forms) is missing, never NaN, so that comparisons stay three-valued.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal, anchored at both ends.
PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Exact money type of stored amounts: eighteen digits before the point, two after.
MONEY = "decimal(20,2)"


def is_plain_decimal(text: Column) -> Column:
    """True when `text` is a plain signed decimal, false for other text, null for null."""
    return text.rlike(PLAIN_DECIMAL_PATTERN)


def amount_as_double(text: Column) -> Column:
    """The cell as a double when it is a plain signed decimal, else null."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def amount_as_money(text: Column) -> Column:
    """The cell as exact money (decimal with two places), else null."""
    return F.when(is_plain_decimal(text), text.try_cast(MONEY))
