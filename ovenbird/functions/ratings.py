"""Star ratings embedded in free-text reviews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating written as "x/5" or "x.y / 5": a digit 0-5, an optional decimal
# point and one digit, any spaces, a slash, any spaces and a 5.  The pattern
# is deliberately unanchored, so "4.25/5" reads as 5 and "12/5/2024" as 2.
RATING_PATTERN = r"([0-5](?:[.][0-9])?) */ *5"


def extract_rating(text: Column, pattern: str = RATING_PATTERN) -> Column:
    """The first rating in ``text`` as a double; NULL when there is none."""
    return F.regexp_extract(text, pattern, 1).try_cast("double")


def rating_tenths(rating: Column) -> Column:
    """A rating as whole tenths of a star.

    Ratings carry at most one decimal, so summing tenths as integers gives an
    exact mean whatever order the partitions are added in.
    """
    return F.round(rating * F.lit(10)).cast("long")
