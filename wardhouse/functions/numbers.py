"""Column expressions for numeric and monetary values.

A valid number is finite and consists of an optional sign, ASCII digits with an optional decimal
point, and an optional exponent. Leading and trailing spaces are allowed. Spark's cast is more
permissive: it also accepts `1d`, `NaN` and `Infinity`, which are not valid numeric lab results.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, stddev_pop, when

COST_TYPE = "decimal(10,2)"
COST_SUM_TYPE = "decimal(20,2)"

_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
# Fast path: nearly all numbers match this pattern and are safe to cast directly.
_PLAIN_NUMBER_PATTERN = r"^-?\d{1,15}+(?:\.\d++)?\z"


def number(column: Column | str) -> Column:
    """Parse a string as a double, or return null if invalid. Never returns NaN or infinity."""
    text = col(column) if isinstance(column, str) else column
    value = text.try_cast("double")
    is_finite = text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf)
    return when(text.rlike(_PLAIN_NUMBER_PATTERN) | is_finite, value)


def cost(column: str) -> Column:
    """Parse a cost rounded to cents (half away from zero), or return null if invalid or too large.

    The string is cast directly to decimal, since 1.005 as a double falls just below the midpoint.
    The double is only used to guard against extreme exponents, which the decimal parser would try
    to expand in full.
    """
    text = col(column)
    amount = text.try_cast(COST_TYPE)
    magnitude = F.abs(number(text))
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), amount)
        .when(magnitude < 0.001, lit(0).cast(COST_TYPE))
        .when(magnitude < 1e9, amount)
    )


def cost_sum(costs: Column | str) -> Column:
    """Aggregate costs into an exact sum, returning 0 if there are no non-null values."""
    return coalesce(F.sum(costs), lit(0)).cast(COST_SUM_TYPE)


def deviation(column: str) -> Column:
    """Aggregate values into a population standard deviation, exactly 0 if they are all equal.

    Merging partial aggregates can otherwise leave floating-point error that looks like variance.
    """
    return when(F.min(column) == F.max(column), 0.0).otherwise(stddev_pop(column))


def zero_if_negligible(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with 0."""
    return when(F.abs(value) < 1e-9, 0.0).otherwise(value)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
