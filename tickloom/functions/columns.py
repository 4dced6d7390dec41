"""Value predicates and small column expression helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so Spark does not inline it into every downstream filter."""
    return F.explode(F.array(value))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true if the string is neither null nor empty. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Uses plain comparisons to allow Parquet predicate pushdown."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def is_positive(number: ColumnOrName) -> Column:
    """Return true for finite positive numbers. Spark orders NaN above infinity, so NaN is also rejected."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), as_column(number))


def is_outside(number: ColumnOrName, band: tuple[float, float]) -> Column:
    """Return true if ``number`` is outside the inclusive range ``band``."""
    return ~as_column(number).between(*band)


def floor_div(number: ColumnOrName, divisor: int) -> Column:
    """Floor-divide ``number`` by ``divisor``. The result is exact for every bigint."""
    number = as_column(number)
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def array_median(numbers: ColumnOrName) -> Column:
    """Return the median of a small array without nulls, averaging the two middle values if its length is even."""
    sorted_values = F.sort_array(numbers)
    size = F.array_size(numbers)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def clip(number: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``number`` to ``[low, high]``. The input must not be null."""
    return F.greatest(F.lit(low), F.least(F.lit(high), number))
