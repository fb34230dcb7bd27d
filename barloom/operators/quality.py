"""Data quality checks on the price store: defects, gaps, revisions and adjustments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    month,
    posexplode,
    sort_array,
    to_date,
    when,
    xxhash64,
    year,
)

from barloom.functions.indicators import bar_window, returns
from barloom.operators.bars import has_bar_key, normalize_bars
from barloom.operators.features import all_not_null
from barloom.partitioning import ROWS_PER_TASK, with_row_number
from barloom.sources.inputs import BAR_KEY, BAR_VALUES, PRICES

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def count_defects(deliveries: DataFrame) -> DataFrame:
    """Count each symbol's raw rows, distinct deliveries, and distinct deliveries with each defect."""
    defect_checks = {
        "n_undated": col("bar_date").isNull(),
        "n_incomplete": ~all_not_null(*BAR_VALUES),
        "n_non_positive": least(*PRICES) <= 0,
        "n_inverted": col("high_price") < col("low_price"),
        "n_negative_volume": col("volume") < 0,
        "n_late": to_date("loaded_at") > col("bar_date"),
    }
    return (
        normalize_bars(deliveries)
        .groupBy(
            "bar_id",
            "symbol",
            *[condition.alias(name) for name, condition in defect_checks.items()],
        )
        .agg(count("*").alias("copies"))
        .groupBy("symbol")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_deliveries"),
            *[count_if(name).alias(name) for name in defect_checks],
        )
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of trading sessions with no close between two of a symbol's non-null closes."""
    sessions = (
        bars.agg(sort_array(collect_set("bar_date")).alias("dates"))
        .select("dates", posexplode("dates").alias("session_no", "bar_date"))
        .select(
            "bar_date",
            "session_no",
            get("dates", col("session_no") - 1).alias("session_before"),
            get("dates", col("session_no") + 1).alias("session_after"),
        )
    )
    # One row per calendar date, so the broadcast does not grow with the number of symbols.
    priced_bars = bars.filter(col("close_price").isNotNull()).join(
        broadcast(sessions), "bar_date"
    )
    gap_length = col("session_no") - lag("session_no").over(bar_window()) - 1
    return priced_bars.select(
        "symbol",
        lag("session_after").over(bar_window()).alias("gap_start"),
        col("session_before").alias("gap_end"),
        gap_length.cast("bigint").alias("n_sessions"),
    ).filter(col("n_sessions") > 0)


def find_revisions(
    deliveries: DataFrame, versions_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Find deliveries that differ from the bar's previous version, and list the changed fields."""
    lag_cols = ["bar_id", *BAR_VALUES]
    normalized = normalize_bars(
        deliveries.filter(has_bar_key()).select(*BAR_KEY, *lag_cols)
    )
    deduplicated = normalized.dropDuplicates([*BAR_KEY, "bar_id"])
    versions = with_row_number(
        deduplicated,
        BAR_KEY,
        ["bar_id"],
        "version_no",
        lag_cols,
        versions_per_task,
        sized_by=normalized,
    )
    changed_fields = [
        when(~col(v).eqNullSafe(col(f"previous.{v}")), v) for v in BAR_VALUES
    ]
    return (
        versions.filter(col("version_no") > 1)
        .select(
            "bar_id",
            *BAR_KEY,
            "version_no",
            col("previous.bar_id").alias("previous_bar_id"),
            concat_ws(",", *changed_fields).alias("changed_fields"),
            col("previous.close_price").alias("old_close"),
            col("close_price").alias("new_close"),
        )
        .filter(col("changed_fields") != "")
    )


def find_adjustments(bars: DataFrame, tolerance: float) -> DataFrame:
    """Find bars where the relative change in the adjustment factor (adjusted / raw close) exceeds `tolerance`."""
    return (
        bars.filter((col("close_price") > 0) & (col("adjclose") > 0))
        .withColumn("factor", col("adjclose") / col("close_price"))
        .select(
            *BAR_KEY,
            lag("bar_date").over(bar_window()).alias("previous_date"),
            "factor",
            returns(col("factor"), bar_window()).alias("factor_change"),
        )
        .filter(F.abs("factor_change") > tolerance)
    )


def estimate_coverage(deliveries: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct symbol and bar counts per month, year and 'all'.

    HyperLogLog sketches are built once per month, then merged to cover the longer periods.
    """
    monthly = (
        deliveries.filter(has_bar_key())
        .groupBy(year("bar_date").alias("year"), month("bar_date").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        )
    )
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(sketch)).alias(f"{sketch}_estimate")
        for sketch in ("symbols", "bars")
    ]
    by_period = monthly.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(F.sum("n_rows").alias("n_rows"), *estimates)
