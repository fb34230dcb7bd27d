"""Deterministic shuffled train/test split with exact sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import ceil, col, count_if, lit, row_number, when, xxhash64

from barloom.defaults import SEED

TRAIN, TEST = "train", "test"


def split_train_test(
    df: DataFrame,
    keys: Sequence[str],
    row_key: str,
    one_in: int,
    is_eligible: Column | None = None,
    seed: int = SEED,
    variants: Sequence[str] = (),
) -> DataFrame:
    """Add `n_rows`, `n_test` and `role`, holding out one in every `one_in` rows per key for testing.

    The test size is rounded up. Rows that fail `is_eligible` are kept with a null role. Rows are
    ordered by a hash of their own keys, so the order is independent of the rest of the data. The
    split ignores time, so test accuracy is not a backtest. Each combination of the `variants`
    columns is split separately, using the same hash order.
    """
    is_eligible = lit(True) if is_eligible is None else is_eligible
    group_window = Window.partitionBy(*keys, *variants)
    hash_window = group_window.orderBy(
        ~is_eligible, xxhash64(lit(seed), *keys, row_key), row_key
    )
    role = when(row_number().over(hash_window) <= col("n_test"), TEST).otherwise(TRAIN)
    return (
        df.withColumn("n_rows", count_if(is_eligible).over(group_window))
        .withColumn("n_test", ceil(col("n_rows") / one_in))
        .withColumn("role", when(is_eligible, role))
    )
