"""Money text parsing.

Amounts arrive as text such as ``$24.98``, ``$-77.00`` or ``$1,234.50``.
Every ``$`` and ``,`` is removed; what remains must be a plain signed decimal
number, otherwise the value is NULL. A regular-expression guard runs before the
cast because ``try_cast`` alone accepts text such as ``12d`` or ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from money text before it is read as a number.
MONEY_NOISE = "[$,]"
# What must remain: optional sign, digits, optional decimal point with digits. ``$`` would also match before a last line break.
MONEY_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_digits(c: str | Column) -> Column:
    """The money text with currency signs and thousands commas removed."""
    return F.regexp_replace(_col(c), MONEY_NOISE, "")


def is_money(c: str | Column) -> Column:
    """True where the text is valid money text, False where not, NULL for NULL."""
    return money_digits(c).rlike(MONEY_NUMBER)


def parse_money(c: str | Column) -> Column:
    """Money text to a double; invalid or NULL text gives NULL."""
    digits = money_digits(c)
    return F.when(digits.rlike(MONEY_NUMBER), digits.try_cast("double"))


def coerce_numeric(c: str | Column) -> Column:
    """Text to a double, NULL where the text is not a plain decimal number; numbers keep their value."""
    text = F.trim(_col(c).cast("string"))
    is_text = F.typeof(_col(c)) == "string"
    return F.when(~is_text | text.rlike(MONEY_NUMBER), text.try_cast("double"))
