"""Casts and arithmetic that return null for invalid values, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept padding, type suffixes, hexadecimal digits and literals such as "inf".
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Cast an integer string to ``data_type``, returning null if it is malformed or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_integers(texts: Column) -> Column:
    """Cast a string array to ``array<int>``, returning null unless every element is a valid 32-bit integer."""
    return F.when(
        F.forall(texts, lambda text: to_integer(text).isNotNull()),
        texts.try_cast("array<int>"),
    )


def to_finite_double(text: Column) -> Column:
    """Cast a decimal string to a double, returning null if it is malformed or not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through averages."""
    return F.nanvl(value, F.lit(None).cast("double"))


def simple_return(price: Column, previous_price: Column) -> Column:
    """Compute the relative price change; null if either price is null or ``previous_price`` is zero."""
    return F.try_divide(price - previous_price, previous_price)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning zero if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic bucket ID in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")
