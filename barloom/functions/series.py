"""Expressions on a panel column: an array of one symbol's values, with missing values filled with 0."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from barloom.functions.numbers import INFINITY


def horizon_return(price: Column, future_price: Column) -> Column:
    """Compute the forward return: 0 for a null future price or 0/0, otherwise infinite if the base is 0.

    Uses `(future_price - price) / price` rather than `future_price / price - 1`. The two round
    differently: here a move from 100 to 102 is exactly 0.02, so it does not cross a 2% threshold.
    """
    zero_base_return = when(future_price > 0, INFINITY).when(
        future_price < 0, -INFINITY
    )
    return coalesce(try_divide(future_price - price, price), zero_base_return, lit(0.0))


def step_return(previous_price: Column, price: Column) -> Column:
    """Compute the one-step return as a model feature: null for 0/0, and 0 instead of infinity if the base is 0."""
    is_move_from_zero = (previous_price == 0) & (price != 0)
    return when(previous_price != 0, price / previous_price - 1).when(
        is_move_from_zero, 0.0
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays."""
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def standardise_array(values: Column) -> Column:
    """Centre and L2-normalise an array so that `dot` gives Pearson correlations."""

    def normalise(centred: Column) -> Column:
        l2_norm = sqrt(dot(centred, centred))
        return _let(
            l2_norm, lambda norm: transform(centred, lambda v: try_divide(v, norm))
        )

    return _let(
        _let(_array_mean(values), lambda mean: transform(values, lambda v: v - mean)),
        normalise,
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _array_mean(values: Column) -> Column:
    return try_divide(_array_sum(values), size(values))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
