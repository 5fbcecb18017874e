"""Rate and percentage expressions. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count,
    count_if,
    try_divide,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return try_divide(_to_column(numerator) * 100.0, denominator)


def pass_percent(flag: str) -> Column:
    """Aggregate a boolean column into the percentage of non-null values that are true."""
    return percent(count_if(flag), count(flag))


def exact_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts as decimals to compare fractions without overflow or rounding."""
    return _to_column(left).cast("decimal(17,0)") * _to_column(right).cast(
        "decimal(17,0)"
    )


def true_count(flags: Column | str) -> Column:
    """Count the true elements of a boolean array; return null for a null array."""
    return array_size(flags) - array_size(array_remove(flags, True))


def false_count(flags: Column | str) -> Column:
    """Count the false elements of a boolean array; return null for a null array."""
    return array_size(flags) - array_size(array_remove(flags, False))


def pooled_pass_percent(flags: Column | str) -> Column:
    """Aggregate boolean arrays into the percentage of all non-null elements that are true."""
    pass_count = F.sum(true_count(flags))
    return percent(pass_count, pass_count + F.sum(false_count(flags)))
