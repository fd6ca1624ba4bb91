"""Column expressions shared by the queries.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call into Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scale used for exact means and ratios: sums are cast to this before
# dividing, so a mean is exact to 18 places before it is rounded.
EXACT = T.DecimalType(38, 18)

# ASCII white space, the class that Java's \s matches by default.  Written
# out so that the meaning does not depend on regex flags.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Round an exact decimal half away from zero to 2 places, as a double."""
    return F.round(col(c), 2).cast("double")


def round2_double(c: str | Column) -> Column:
    """round2 for a double: snap to 6 places first so that a value such as
    1.005, stored as 1.00499999..., rounds the way its decimal text does."""
    return F.round(col(c).cast(T.DecimalType(28, 6)), 2).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as decimal(38,18); NULL when there are none.

    Spark's avg keeps only four extra decimal places; dividing an exact sum
    by the count keeps the mean exact enough for half-way rounding.
    """
    x = col(c)
    return F.try_divide(F.sum(x).cast(EXACT), F.count(x))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as decimal(38,18); NULL when either side is
    NULL or the denominator is zero."""
    return F.try_divide(numerator.cast(EXACT), denominator)


def month_start(c: str | Column) -> Column:
    """First day of the month of a zone-less timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def month_label(c: str | Column) -> Column:
    """Year and month of a timestamp as the text 'yyyy-MM'."""
    return F.date_format(col(c), "yyyy-MM")


def day_diff(end: str | Column, start: str | Column) -> Column:
    """Whole days between the calendar dates of two timestamps (end - start)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from start to end (negative when end is earlier), exact to the
    microsecond.  Zone-less timestamps are subtracted as they stand, whatever
    the session's time zone."""
    return (col(end) - col(start)).cast("decimal(20,6)")


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (not tabs or no-break
    spaces)."""
    return F.trim(col(c))


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or empty after stripping U+0020 spaces."""
    x = col(c)
    return x.isNull() | (strip_spaces(x) == F.lit(""))


def count_where(cond: Column) -> Column:
    """Number of rows where cond is true, as bigint (0 on empty input)."""
    return F.count_if(cond).cast("bigint")


def nulls_in(c: str | Column) -> Column:
    """Number of NULLs in a column."""
    return (F.count(F.lit(1)) - F.count(col(c))).cast("bigint")


def any_null(cols) -> Column:
    """True when at least one of the columns is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | col(c).isNull()
    return cond


def dec(value) -> Column:
    """An exact decimal literal from a number or its text."""
    return F.lit(Decimal(str(value)))
