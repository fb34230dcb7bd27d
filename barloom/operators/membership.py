"""Point-in-time index membership, derived from the exchange's historical snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    make_ym_interval,
    sequence,
    struct,
    to_date,
    trunc,
)

from barloom.operators.universe import extract_payload_symbols
from barloom.partitioning import HISTORIES_PER_TASK, with_row_number, salted_join
from barloom.sources.folders import checkpoint_to_shared_folder


def build_member_sets(valid_payloads: DataFrame) -> DataFrame:
    """Build one snapshot per payload, with its distinct `members` and `fetched_on` date."""
    return valid_payloads.select(
        "index_name",
        "payload_id",
        to_date("fetched_at").alias("fetched_on"),
        array_distinct(array_compact(extract_payload_symbols())).alias("members"),
    )


def build_membership_intervals(
    snapshots: DataFrame, answers_per_task: int = HISTORIES_PER_TASK
) -> DataFrame:
    """Return one row per continuous interval in which a symbol belonged to an index.

    Each snapshot from `build_member_sets` is diffed against the previous one, so only additions and
    removals are exploded into rows, not every member of every snapshot.
    """
    snapshots = checkpoint_to_shared_folder(snapshots)
    numbered = with_row_number(
        snapshots,
        ["index_name"],
        ["payload_id"],
        "answer_no",
        ["members"],
        answers_per_task,
    )
    members = col("members")
    prev_members = coalesce("previous.members", array())
    changes = array(
        struct(
            lit(True).alias("joined"),
            array_except(members, prev_members).alias("symbols"),
        ),
        struct(
            lit(False).alias("joined"),
            array_except(prev_members, members).alias("symbols"),
        ),
    )
    events = numbered.select(
        "index_name", "payload_id", "fetched_on", "answer_no", inline(changes)
    ).withColumn("symbol", explode("symbols"))

    window = Window.partitionBy("index_name", "symbol").orderBy("answer_no")
    intervals = events.withColumn(
        "exit", lead(struct("answer_no", "fetched_on")).over(window)
    )
    snapshot_counts = snapshots.groupBy("index_name").agg(count("*").alias("n_answers"))
    end_snapshot_no = coalesce("exit.answer_no", col("n_answers") + 1)
    return salted_join(
        intervals.filter("joined"), snapshot_counts, ["index_name"], spread_by="symbol"
    ).select(
        "index_name",
        "symbol",
        col("payload_id").alias("from_payload_id"),
        col("fetched_on").alias("valid_from"),
        col("exit.fetched_on").alias("valid_to"),
        (end_snapshot_no - col("answer_no")).alias("n_payloads"),
    )


def get_effective_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshots that took effect, valid from `fetched_on` (exclusive) to `replaced_on` (inclusive).

    The effective snapshot on a date is the latest one fetched before that date. The window functions
    process one row per index and day, and the members are joined back afterwards.
    """
    window = Window.partitionBy("index_name").orderBy("fetched_on")
    validity_periods = (
        snapshots.groupBy("index_name", "fetched_on")
        .agg(F.max("payload_id").alias("payload_id"))
        .withColumn("newest_so_far", F.max("payload_id").over(window))
        .filter(col("payload_id") == col("newest_so_far"))
        .select("payload_id", lead("fetched_on").over(window).alias("replaced_on"))
    )
    return snapshots.join(validity_periods, "payload_id")


def join_index_membership(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each event to the indexes that contained its symbol as of its `bar_date`.

    The join key is symbol and month, so each event matches only the few snapshots near its date.
    Current snapshots have no end month, so they share a sentinel key that every event also joins on.
    """
    bar_date = col("bar_date")
    replaced_on = col("replaced_on")
    sentinel_month = lit(date.max)
    months = sequence(
        trunc("fetched_on", "month"),
        trunc(replaced_on, "month"),
        make_ym_interval(months=lit(1)),
    )
    monthly_members = (
        get_effective_snapshots(checkpoint_to_shared_folder(snapshots))
        .withColumn("month", explode(coalesce(months, array(sentinel_month))))
        .withColumn("symbol", explode("members"))
    )
    keyed_events = events.withColumn(
        "month", explode(array(trunc(bar_date, "month"), sentinel_month))
    )
    return (
        salted_join(
            monthly_members.drop("members"),
            keyed_events,
            ["symbol", "month"],
            spread_by="payload_id",
        )
        .filter(
            (bar_date > col("fetched_on"))
            & (replaced_on.isNull() | (bar_date <= replaced_on))
        )
        .drop("fetched_on", "replaced_on", "month")
    )
