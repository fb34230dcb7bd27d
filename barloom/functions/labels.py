"""Column expressions that derive class labels from returns and predictions from model outputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, lit, when

from barloom.defaults import MOVE_THRESHOLD

# Sorted alphabetically, which is also the tie-breaking order.
TRADE_LABELS = ("buy", "hold", "sell")


def binary_label(future_return: Column, threshold: float = MOVE_THRESHOLD) -> Column:
    """Return 1 if the return is strictly above the threshold, else 0. A null return gives 0."""
    return when(future_return > threshold, 1).otherwise(0)


def trade_label(
    return_columns: Sequence[str], threshold: float = MOVE_THRESHOLD
) -> Column:
    """Return 'buy' or 'sell' by the sign of the first return to cross the threshold, else 'hold'."""
    returns = map(col, return_columns)
    labels = [
        when(ret > threshold, "buy").when(ret < -threshold, "sell") for ret in returns
    ]
    return coalesce(*labels, lit("hold"))


def deciding_horizon(
    return_columns: Sequence[str], threshold: float = MOVE_THRESHOLD
) -> Column:
    """Return the 1-based index of the horizon that determines `trade_label`, or null for 'hold'."""
    crossings = [
        when(F.abs(column) > threshold, horizon)
        for horizon, column in enumerate(return_columns, start=1)
    ]
    return coalesce(*crossings)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the predicted probability of a gain is above 0.5, else 0."""
    return (probability > 0.5).cast("int")


def argmax_label(scores: Mapping[str, Column]) -> Column:
    """Return the label with the highest non-null score, breaking ties alphabetically."""
    max_score = greatest(*scores.values())
    return coalesce(
        *[when(scores[label] == max_score, label) for label in sorted(scores)]
    )


def hard_vote(votes: Sequence[Column]) -> Column:
    """Return the trade label with the most votes, ignoring nulls and breaking ties alphabetically."""
    return argmax_label(
        {
            label: sum(vote.eqNullSafe(label).cast("int") for vote in votes)
            for label in TRADE_LABELS
        }
    )


def accuracy(prediction: Column) -> Column:
    """Return an aggregate for the fraction of 'test' rows whose prediction matches `label`."""
    return avg(when(col("role") == "test", (prediction == col("label")).cast("double")))
