"""Select the latest successful price downloads and merge or reconcile them with stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from barloom.operators.bars import get_latest_versions, bar_values_equal
from barloom.partitioning import ROWS_PER_TASK, salted_join
from barloom.sources.inputs import BAR_KEY, BAR_VALUES

OK = "ok"


def get_successful_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return the distinct `fetch_id` and `symbol` pairs of successful fetches."""
    return (
        fetch_log.filter(col("outcome") == OK).select("fetch_id", "symbol").distinct()
    )


def failed_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return the distinct failed or unfinished fetches, with their errors."""
    return fetch_log.filter(~col("outcome").eqNullSafe(OK)).distinct()


def get_latest_fetch(fetches: DataFrame) -> DataFrame:
    """Return the maximum `fetch_id` for each symbol."""
    return fetches.groupBy("symbol").agg(F.max("fetch_id").alias("fetch_id"))


def get_latest_delivered_fetch(fetches: DataFrame, landed: DataFrame) -> DataFrame:
    """Return each symbol's maximum `fetch_id` among fetches with at least one row in `landed`."""
    return get_latest_fetch(
        fetches.join(landed.select("fetch_id").distinct(), "fetch_id", "left_semi")
    )


def get_fetched_bars(landed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the landed bars for `fetches`, deduplicated by fetch and date.

    Bars use the requested symbol, since the vendor's `ticker` only repeats it and may be missing.
    """
    dated = landed.filter(col("bar_date").isNotNull())
    deduplicated = get_latest_versions(dated, ["fetch_id", "bar_date"], "row_id")
    return deduplicated.join(fetches, "fetch_id").select(
        *BAR_KEY, *BAR_VALUES, "fetch_id"
    )


def get_incoming_bars(fetch_log: DataFrame, landed: DataFrame) -> DataFrame:
    """Return one bar per symbol and date, from the latest successful fetch containing that date."""
    bars = get_fetched_bars(landed, get_successful_fetches(fetch_log))
    return get_latest_versions(bars, BAR_KEY, "fetch_id").drop("fetch_id")


def stray_rows(fetch_log: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the distinct landed rows rejected by `get_incoming_bars`, each with a `reason`."""
    has_date = col("bar_date").isNotNull()
    rows = landed.distinct()
    successful = get_successful_fetches(fetch_log)
    unmatched = salted_join(
        rows.filter(has_date),
        successful,
        ["fetch_id"],
        "row_id",
        "left_anti",
        ROWS_PER_TASK,
        landed,
    )
    rejected = rows.filter(~has_date).unionByName(unmatched)
    return rejected.withColumn(
        "reason", when(has_date, "no_ok_fetch").otherwise("no_date")
    )


def find_overdue_downloads(
    symbols: DataFrame, fetch_log: DataFrame, landed: DataFrame
) -> DataFrame:
    """Find symbols that were never fetched, or whose latest fetch was unsuccessful or empty.

    `n_attempts` counts the attempts since the last successful fetch that returned rows.
    """
    last_delivered = get_latest_delivered_fetch(
        get_successful_fetches(fetch_log), landed
    ).toDF("symbol", "last_good_fetch_id")
    attempts = fetch_log.select(
        "symbol", "fetch_id", "outcome", "error_text"
    ).distinct()
    last_good_id = col("last_good_fetch_id")
    outcome = col("outcome")
    reason = (
        when(outcome.isNull(), "unfinished")
        .when(outcome == OK, "no_rows")
        .otherwise("failed")
    )
    failure_summary = (
        salted_join(
            attempts,
            last_delivered,
            ["symbol"],
            "fetch_id",
            "left",
            ROWS_PER_TASK,
            sized_by=fetch_log,
        )
        .filter(last_good_id.isNull() | (col("fetch_id") > last_good_id))
        .groupBy("symbol")
        .agg(
            max_by(reason, "fetch_id").alias("reason"),
            count("*").alias("n_attempts"),
            max_by("error_text", "fetch_id").alias("last_error"),
        )
    )
    return (
        symbols.join(failure_summary, "symbol", "left")
        .join(last_delivered, "symbol", "left")
        .filter(last_good_id.isNull() | col("reason").isNotNull())
        .fillna({"reason": "never_tried", "n_attempts": 0})
    )


def replace_histories(stored: DataFrame, downloads: DataFrame) -> DataFrame:
    """Replace the entire stored history of each downloaded symbol with its downloaded bars."""
    unchanged = stored.join(
        downloads.select("symbol").distinct(), "symbol", "left_anti"
    )
    return unchanged.unionByName(downloads)


def add_delivered(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered bars, keeping the highest `bar_id` per key.

    Downloaded bars have a null `bar_id` and are never overwritten.
    """
    priority = coalesce("bar_id", lit(2**63 - 1))
    latest_values = [
        max_by(name, priority).alias(name)
        for name in stored.columns
        if name not in BAR_KEY
    ]
    return stored.unionByName(delivered).groupBy(*BAR_KEY).agg(*latest_values)


def upsert_bars(stored: DataFrame, incoming: DataFrame, merge_no: int) -> DataFrame:
    """Upsert incoming bars, recording `merge_no` in `inserted_in` if new or `updated_in` if changed."""
    old = stored.withColumn("present", lit(True)).alias("old")
    new = incoming.withColumn("present", lit(True)).alias("new")
    is_stored = col("old.present").isNotNull()
    is_incoming = col("new.present").isNotNull()
    is_update = is_stored & is_incoming & ~bar_values_equal("old", "new")
    return old.join(new, list(BAR_KEY), "full").select(
        *BAR_KEY,
        *[
            when(is_incoming, col(f"new.{v}")).otherwise(col(f"old.{v}")).alias(v)
            for v in BAR_VALUES
        ],
        when(~is_incoming, col("bar_id")).alias("bar_id"),
        when(is_stored, col("inserted_in")).otherwise(merge_no).alias("inserted_in"),
        when(is_update, merge_no).otherwise(col("updated_in")).alias("updated_in"),
    )


def reconcile(fetches: DataFrame, landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare fetched and stored bars by date and summarize per symbol. Expects one fetch per symbol."""
    old = stored.withColumn("present", lit(True)).alias("old")
    new = (
        get_fetched_bars(landed, fetches).withColumn("present", lit(True)).alias("new")
    )
    is_stored = col("old.present").isNotNull()
    is_fetched = col("new.present").isNotNull()
    conditions = {
        "n_same": is_stored & is_fetched & bar_values_equal("old", "new"),
        "n_changed": is_stored & is_fetched & ~bar_values_equal("old", "new"),
        "n_only_stored": ~is_fetched,
        "n_only_fetched": ~is_stored,
    }
    summary = (
        old.join(new, list(BAR_KEY), "full")
        .groupBy("symbol")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
            F.max(F.abs(col("old.adjclose") - col("new.adjclose"))).alias(
                "max_adjclose_diff"
            ),
        )
    )
    return fetches.join(summary, "symbol", "left").fillna(0, list(conditions))
