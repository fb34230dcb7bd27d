"""Streaming jobs that ingest the exchange's index payloads and per-symbol price files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit
from pyspark.sql.streaming import DataStreamWriter

from barloom.operators.membership import build_member_sets
from barloom.partitioning import ROWS_PER_TASK, salted_join
from barloom.sources.bar_files import get_file_statuses, read_indexed_bars
from barloom.sources.folders import resolve_output_folder
from barloom.sources.payloads import parse_payloads, get_unusable_payloads, usable
from barloom.sources.tables import Table, bucket_partition, read_table
from barloom.streaming.feed import run_stream
from barloom.streaming.state import first_arrivals, filter_new_rows


def membership_writer(payloads: DataFrame, folder: str) -> DataStreamWriter:
    """Aggregate each new payload's symbols into `members` and append invalid payloads to `unusable`.

    A payload with no members is recorded under a null symbol, since it still ends all memberships
    in its index.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with first_arrivals(
            batch_df, batch_id, Table(spark, f"{folder}/seen"), "payload_id"
        ) as new_payloads:
            parsed_payloads = parse_payloads(new_payloads)
            Table(spark, f"{folder}/unusable").append(
                get_unusable_payloads(parsed_payloads), batch_id
            )
            updates = build_member_sets(usable(parsed_payloads)).select(
                "index_name",
                explode_outer("members").alias("symbol"),
                col("payload_id").alias("first_payload_id"),
                col("payload_id").alias("last_payload_id"),
                lit(1).alias("n_payloads"),
            )
            members = Table(spark, f"{folder}/members", bucket_partition("index_name"))
            existing = members.matching(
                new_payloads.select("index_name"), or_empty=updates.schema
            )
            members.upsert(
                _aggregate_membership(existing.unionByName(updates)),
                ["index_name", "symbol"],
                batch_id,
            )

    return payloads.writeStream.foreachBatch(process_batch)


def bar_files_writer(files: DataFrame, folder: str) -> DataStreamWriter:
    """Append bars from unprocessed files to `bars`, then record those files in `ledger`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = Table(batch_df.sparkSession, f"{folder}/ledger")
        new_files = filter_new_rows(batch_df, ledger, "file_name")
        Table(batch_df.sparkSession, f"{folder}/bars").append(
            read_indexed_bars(new_files), batch_id
        )
        ledger.append(get_file_statuses(new_files, indexed=True), batch_id)

    return files.writeStream.foreachBatch(process_batch)


def stream_membership(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each index's past and current members from the payload stream."""
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_membership"
    run_stream(spark, data_dir, ["index_payloads"], membership_writer, folder, follow)
    members = read_table(spark, f"{folder}/members")
    latest_ids = members.groupBy("index_name").agg(
        F.max("last_payload_id").alias("newest")
    )
    non_null_members = members.dropna(subset="symbol")
    return salted_join(
        non_null_members,
        latest_ids,
        ["index_name"],
        "symbol",
        rows_per_task=ROWS_PER_TASK,
    ).select(
        *members.columns, (col("last_payload_id") == col("newest")).alias("is_current")
    )


def stream_bar_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Ingest each price file exactly once on arrival and return the ledger of per-file load results."""
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_bar_files"
    run_stream(spark, data_dir, ["bar_files"], bar_files_writer, folder, follow)
    return read_table(spark, f"{folder}/ledger").drop("symbol", "reason")


def _aggregate_membership(df: DataFrame) -> DataFrame:
    return df.groupBy("index_name", "symbol").agg(
        F.min("first_payload_id").alias("first_payload_id"),
        F.max("last_payload_id").alias("last_payload_id"),
        F.sum("n_payloads").alias("n_payloads"),
    )
