"""Scalar column expressions: validity rules, bands and numeric parsing.

Everything here builds a ``Column``, so it runs inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Grade bands on a 0-100 score: the lowest score of each grade, highest first.
GRADE_BANDS = [("A", 90), ("B", 80), ("C", 60)]
GRADE_OTHERWISE = "D"


def valid_star_rating(rating: Column) -> Column:
    """True for 0.5, 1.0, ..., 5.0: a non-null rating in half-star steps."""
    doubled = rating * 2
    return (
        rating.isNotNull()
        & (rating >= 0.5)
        & (rating <= 5.0)
        & (doubled == F.floor(doubled))
    )


def grade(score: Column, bands: Sequence[tuple[str, float]] = GRADE_BANDS,
          otherwise: str = GRADE_OTHERWISE) -> Column:
    """Band a score by thresholds, highest first; a null score stays null."""
    expr = None
    for name, low in bands:
        expr = F.when(score >= low, name) if expr is None else expr.when(score >= low, name)
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(otherwise))


def whole_number(text: Column, type_name: str = "int") -> Column:
    """Parse a whole number in range of ``type_name``; anything else gives null.

    ``try_cast`` keeps the job running under ANSI mode; the regular expression
    rejects decimals such as '12.5' that a cast to integer would otherwise
    reject or round differently across engines.
    """
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(type_name))
