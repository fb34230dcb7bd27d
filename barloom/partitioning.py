"""Partitioning and salting helpers for data skewed towards one symbol, list or bar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from barloom.sources.folders import checkpoint_to_shared_folder

# Only this many of the largest keys are treated as hot, which bounds the broadcast size. Any other
# key holds less than 1/10,000 of the rows and skips skew handling, with the same result.
MAX_HOT_KEYS = 10_000
# Cap salts per hot key, as more could never run in parallel. Past the cap, each salt gets more rows.
MAX_SALTS = 100_000

# Target rows per task for a single key: for narrow rows, and for rows that carry a full history.
ROWS_PER_TASK = 1_000_000
HISTORIES_PER_TASK = 2_000
# When a key matches a single row, each salt replicates only that row, so salt buckets can be small.
LOOKUPS_PER_SALT = 64
_FAN_OUT_ROWS_PER_SALT = 16


def get_task_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one task per core."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for compute-heavy work on small data, such as parsing or training.

    An explicit partition count stops adaptive query execution from coalescing the data into one task.
    """
    return df.repartition(get_task_count(df), *keys)


def repartition_round_robin(
    df: DataFrame, keys: Sequence[str], offset_col: str, n_tasks: int
) -> DataFrame:
    """Add a `task` column, assigned round-robin by `offset_col` within each key, and repartition by it.

    Hash partitioning a few equally expensive groups would cause collisions and leave tasks idle.
    """
    task_id = (pmod(xxhash64(*keys), lit(n_tasks)) + col(offset_col)) % n_tasks
    return df.withColumn("task", task_id.cast("int")).repartitionById(n_tasks, "task")


def hash_bucket(col_name: str, n_buckets: Column | int) -> Column:
    """Hash a column to a zero-based bucket ID that is deterministic across task retries."""
    return pmod(xxhash64(col_name), lit(n_buckets)).cast("int")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_task: int = HISTORIES_PER_TASK,
    sized_by: DataFrame | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) join that spreads the hot keys of `skewed_df` across tasks.

    Rows of a hot key are salted by hashing `spread_by`, and the matching rows in `lookup_df` are
    replicated once per salt. If `skewed_df` is expensive to count, pass `sized_by` to count instead.
    `hint` is a join strategy hint applied to `lookup_df`.
    """
    salted, replicated = add_salt(
        skewed_df, lookup_df, list(keys), spread_by, rows_per_task, sized_by
    )
    return salted.join(
        replicated.hint(hint) if hint else replicated, [*keys, "share"], how
    ).drop("share")


def fan_out_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run a salted join with small salt buckets over all tasks, for rows that each expand into thousands."""
    sides = add_salt(
        skewed_df, lookup_df, list(keys), spread_by, _FAN_OUT_ROWS_PER_SALT, sized_by
    )
    # Read the task count once: it varies with cluster size, and both sides must use the same value.
    n_tasks = get_task_count(skewed_df)
    salted, replicated = (
        repartition_round_robin(side, keys, "share", n_tasks) for side in sides
    )
    return salted.join(replicated.hint("merge"), ["task", *keys, "share"]).drop(
        "task", "share"
    )


def add_salt(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    rows_per_salt: int,
    sized_by: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column `share` to both sides of a join, replicating `lookup_df` rows once per salt."""
    hot_keys = broadcast(_find_hot_keys(sized_by or skewed_df, keys, rows_per_salt))
    n_salts = coalesce("n_shares", lit(1))
    salted = skewed_df.join(hot_keys, keys, "left").withColumn(
        "share", hash_bucket(spread_by, n_salts)
    )
    replicated = lookup_df.join(hot_keys, keys, "left").withColumn(
        "share", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.drop("n_shares"), replicated.drop("n_shares")


def assign_blocks(
    df: DataFrame, group_col: str, member_col: str, block_size: int
) -> DataFrame:
    """Hash each group's members into blocks of about `block_size`, adding `block` and `n_blocks` columns."""
    n_blocks = ceil(count("*") / block_size).cast("int").alias("n_blocks")
    with_counts = salted_join(
        df, df.groupBy(group_col).agg(n_blocks), [group_col], spread_by=member_col
    )
    return with_counts.withColumn("block", hash_bucket(member_col, col("n_blocks")))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    number: str,
    previous: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, handling skew. `order_by` must define a total order.

    The columns listed in `previous` are also lagged by one row into the struct column `previous`.
    Keys too large for one window task are range-partitioned, numbered in parallel and then offset
    by the row counts of earlier ranges. See `salted_join` for `sized_by`.
    """
    keys = list(keys)
    lag_expr = struct(*previous) if previous else lit(None).cast("boolean")
    hot_keys = broadcast(
        checkpoint_to_shared_folder(
            _find_hot_keys(sized_by or df, keys, rows_per_task).select(*keys)
        )
    )
    if hot_keys.isEmpty():
        numbered = _number_with_window(df, keys, order_by, number, lag_expr)
    else:
        regular_df = _number_with_window(
            df.join(hot_keys, keys, "left_anti"), keys, order_by, number, lag_expr
        )
        hot_df = _number_with_range_partitions(
            df.join(hot_keys, keys, "left_semi"), keys, order_by, number, lag_expr
        )
        numbered = regular_df.unionByName(hot_df)
    return numbered.select(*df.columns, number, *(["previous"] if previous else []))


def _find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    n_salts = (
        least(ceil(count("*") / rows_per_task), lit(MAX_SALTS))
        .cast("int")
        .alias("n_shares")
    )
    hot_keys = df.groupBy(*keys).agg(n_salts).filter(col("n_shares") > 1)
    return hot_keys.orderBy(desc("n_shares"), *keys).limit(MAX_HOT_KEYS)


def _number_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    number: str,
    lag_expr: Column,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            number: row_number().over(window).cast("bigint"),
            "previous": lag(lag_expr).over(window),
        }
    )


def _number_with_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    number: str,
    lag_expr: Column,
) -> DataFrame:
    range_keys = [*keys, "range"]
    partitioned = df.repartitionByRange(get_task_count(df), *keys, *order_by)
    # Range bounds are resampled on every evaluation; checkpoint so both uses see the same partitions.
    partitioned = checkpoint_to_shared_folder(
        partitioned.withColumn("range", spark_partition_id())
    )
    locally_numbered = _number_with_window(
        partitioned, range_keys, order_by, number, lag_expr
    )

    range_window = Window.partitionBy(*keys).orderBy("range")
    range_offsets = (
        locally_numbered.groupBy(*range_keys)
        .agg(count("*").alias("size"), max_by(lag_expr, number).alias("last"))
        .select(
            *range_keys,
            (F.sum("size").over(range_window) - col("size")).alias("rows_before"),
            lag("last").over(range_window).alias("row_before"),
        )
    )
    is_first_in_range = col(number) == 1
    globally_numbered = locally_numbered.join(range_offsets, range_keys).withColumns(
        {
            "previous": when(is_first_in_range, col("row_before")).otherwise(
                col("previous")
            ),
            number: col(number) + col("rows_before"),
        }
    )
    return globally_numbered.drop("range", "rows_before", "row_before")
