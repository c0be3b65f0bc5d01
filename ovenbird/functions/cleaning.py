"""Text cleaning expressions used by the silver models.

All of them are built-in Catalyst expressions, so they stay inside
whole-stage code generation.  ``F.trim`` strips only U+0020 spaces: tabs and
other whitespace survive, which is the intended cleaning rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Prefix shown in front of the last four characters of a card number.
CARD_MASK_PREFIX = "**** **** **** "


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing spaces (U+0020 only)."""
    return F.trim(_col(c))


def clean_title(c: ColumnOrName) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and
    lower-case the rest: ``o'BRIEN mary-JANE`` becomes ``O'brien Mary-jane``."""
    return F.initcap(F.trim(_col(c)))


def clean_lower(c: ColumnOrName) -> Column:
    """Trim and lower-case (emails, ingredients, payment methods)."""
    return F.lower(F.trim(_col(c)))


def clean_upper(c: ColumnOrName) -> Column:
    """Trim and upper-case (size codes)."""
    return F.upper(F.trim(_col(c)))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def mask_card(number: ColumnOrName) -> Column:
    """Show only the last four characters of a card number.

    The number is written in decimal first; a value shorter than four
    characters shows in full, and NULL stays NULL.
    """
    text = _col(number).cast("string")
    return F.concat(F.lit(CARD_MASK_PREFIX), F.right(text, F.lit(4)))


def price_mismatch(total: ColumnOrName, quantity: ColumnOrName,
                   unit_price: ColumnOrName) -> Column:
    """True when a stated total differs from quantity times unit price.

    A NULL total is not a mismatch, so the flag is never NULL.  Money is
    integral, so the comparison is exact.
    """
    return F.coalesce(_col(total) != _col(quantity) * _col(unit_price), F.lit(False))


def parse_flag(c: ColumnOrName, true_value: str = "Y") -> Column:
    """A strict boolean from a free-text flag: true only for ``true_value``
    after trimming and upper-casing; anything else, NULL included, is false."""
    return F.upper(F.trim(_col(c))).eqNullSafe(F.lit(true_value))


def map_category(c: ColumnOrName, mapping: dict[str, str], default: str) -> Column:
    """Trim and lower-case a free-text value and look it up in ``mapping``;
    unknown values and NULL get ``default``."""
    key = F.lower(F.trim(_col(c)))
    expr = None
    for label in dict.fromkeys(mapping.values()):
        spellings = [k for k, v in mapping.items() if v == label]
        cond = key.isin(spellings)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


# Spellings of gender accepted by the customer feed, after trim and lower-case.
GENDER_SPELLINGS = {"female": "Female", "f": "Female", "male": "Male", "m": "Male"}
GENDER_DEFAULT = "Unknown"


def clean_gender(c: ColumnOrName) -> Column:
    """``Female``, ``Male`` or ``Unknown`` from free-text gender."""
    return map_category(c, GENDER_SPELLINGS, GENDER_DEFAULT)
