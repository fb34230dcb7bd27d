from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id

from barloom.operators.alerts import build_alert_context, find_alert_deliveries
from barloom.plans.price_files import indexed_bar_files_load
from barloom.plans.screen import screen_evaluate_symbols
from barloom.plans.universe import payload_validation
from barloom.sources import folders
from barloom.sources.tables import read_table
from barloom.streaming import deliveries, downloads, landings
from barloom.streaming.deliveries_sql import STREAM_CANDLES, STREAM_LOAD_MONITOR
from barloom.streaming.downloads_sql import SCORED_DOWNLOADS, STREAM_FETCH_JOIN
from barloom.streaming.landings_sql import STREAM_BAR_FILES, STREAM_MEMBERSHIP
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_bars_df,
    make_df,
    append_parquet_file,
    rows_of,
    run_sql,
    write_market,
)

# Streams that aggregate, append or keep state in Spark, where a replayed micro-batch could corrupt
# the output. Each case is (job, input table, reference SQL, number of table commits per batch).
STREAM_FAILURE_CASES = [
    pytest.param(
        deliveries.stream_candles, "daily_bars", STREAM_CANDLES, 1, id="candles"
    ),
    pytest.param(
        deliveries.stream_load_monitor, "daily_bars", STREAM_LOAD_MONITOR, 2, id="load"
    ),
    pytest.param(
        landings.stream_membership, "index_payloads", STREAM_MEMBERSHIP, 3, id="members"
    ),
    pytest.param(
        landings.stream_bar_files, "bar_files", STREAM_BAR_FILES, 2, id="files"
    ),
]


@pytest.mark.parametrize(
    ("job", "table", "sql", "commits_per_batch"), STREAM_FAILURE_CASES
)
def test_output_is_exactly_once_when_crashing_after_each_commit(
    spark, market, tmp_path, monkeypatch, job, table, sql, commits_per_batch
):
    rows = run_sql(market, f"FROM {table}").to_pylist()
    data_dir = write_market(tmp_path / "in", **{table: rows[::2]})
    options = {"out_dir": str(tmp_path / "out"), "follow": True}
    job(spark, data_dir, **options)
    append_parquet_file(data_dir, table, rows[1::2] + rows[::6])

    original_publish = folders.publish_text
    crash_counter = count()

    def publish_and_crash(*args):
        original_publish(*args)
        raise RuntimeError(f"made-up crash {next(crash_counter)}")

    monkeypatch.setattr(folders, "publish_text", publish_and_crash)
    for _ in range(commits_per_batch):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job(spark, data_dir, **options)
    monkeypatch.undo()
    assert_matches_sql(job(spark, data_dir, **options).toArrow(), market, sql)


def test_replay_runs_multiple_micro_batches(outcome):
    checkpoint_dir = (
        outcome(deliveries.stream_candles).out_dir / "stream_candles/checkpoint"
    )
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) >= 3


def test_fetch_join_handles_late_arriving_fetch_log(spark, market, tmp_path):
    data_dir = write_market(tmp_path / "in")
    for table in ("fetched_bars", "fetch_log"):
        append_parquet_file(
            data_dir, table, run_sql(market, f"FROM {table}").to_pylist()
        )
        fetches_df = downloads.stream_fetch_join(
            spark, data_dir, out_dir=str(tmp_path / "out"), follow=True
        )
    assert_matches_sql(fetches_df.toArrow(), market, STREAM_FETCH_JOIN)


def test_invalid_rows_are_quarantined_exactly_once(spark, outcome, market):
    upsert_result = outcome(deliveries.stream_bar_upsert)
    rejected_df = read_table(
        spark, f"{upsert_result.out_dir}/stream_bar_upsert/rejected"
    )
    null_key_sql = "SELECT DISTINCT bar_id FROM daily_bars WHERE symbol IS NULL OR bar_date IS NULL"
    assert_matches_sql(rejected_df.toArrow(), market, null_key_sql)

    unusable_df = read_table(
        spark,
        f"{outcome(landings.stream_membership).out_dir}/stream_membership/unusable",
    )
    expected = outcome(payload_validation).rows.query("verdict != 'usable'")
    assert rows_of(unusable_df, "payload_id", "verdict") == sorted(
        zip(expected.payload_id, expected.verdict)
    )


def test_streamed_bar_files_match_batch_load(spark, outcome):
    bars_df = read_table(
        spark, f"{outcome(landings.stream_bar_files).out_dir}/stream_bar_files/bars"
    )
    assert_same_rows(
        bars_df.toArrow(), outcome(indexed_bar_files_load).table, tolerance=0
    )


def test_deliveries_for_dates_missing_from_history_can_trigger_alerts(spark):
    context_df = build_alert_context(make_bars_df(spark, A=[100] * 30))
    sunday = date(2024, 12, 29)
    next_year = date(2025, 6, 2)
    too_early = date(2024, 12, 2)
    prices = [
        ("A", day, close)
        for day in (sunday, next_year, too_early)
        for close in (100.0, 101.0, 102.0)
    ]
    deliveries_df = make_df(
        spark, prices, "symbol string, bar_date date, close_price double"
    )
    alerts_df = find_alert_deliveries(
        deliveries_df.withColumn("bar_id", lit(0)), context_df
    ).drop("bar_id")
    assert rows_of(alerts_df) == [
        ("A", sunday, 101, 100.05),
        ("A", next_year, 101, 100.05),
    ]


def test_skewed_deliveries_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    bar_columns = {
        "symbol": lit("A"),
        "bar_date": lit(date(2024, 12, 31)),
        "close_price": lit(101.0),
    }
    skewed_df = folders.checkpoint_to_shared_folder(
        session.range(8_000).toDF("bar_id").withColumns(bar_columns)
    )
    alerts_df = find_alert_deliveries(
        skewed_df, build_alert_context(make_bars_df(session, A=[100] * 30))
    )
    partition_sizes = [
        n for n, in rows_of(alerts_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 3_000


def test_streaming_scores_from_saved_forests_match_batch_screen(outcome, market):
    scores = outcome(downloads.stream_model_scoring)
    assert_matches_sql(scores.table, market, SCORED_DOWNLOADS)
    assert scores.rows.prediction.eq(scores.rows.confidence > 0.5).all()

    # This download ends on the as-of date and has the same close prices as the stored bars.
    (stream_confidence,) = scores.rows.query("symbol == 'CLONE.NS'").confidence
    (screen_confidence,) = (
        outcome(screen_evaluate_symbols).rows.query("symbol == 'CLONE.NS'").confidence
    )
    assert 0 < stream_confidence == screen_confidence < 1


def test_alert_context_is_shuffled_once_per_batch(spark, stages):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    context_df = folders.checkpoint_to_shared_folder(
        build_alert_context(make_bars_df(session, A=[100] * 1_000))
    )
    rows = [(1, "A", date(2024, 12, 31), 101.0)]
    deliveries_df = make_df(
        session, rows, "bar_id bigint, symbol string, bar_date date, close_price double"
    )
    shuffled_before = sum(stage.shuffleWriteRecords() for stage in stages())
    assert rows_of(
        find_alert_deliveries(deliveries_df, context_df), "bar_id", "sma20"
    ) == [(1, 100.05)]
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages()) - shuffled_before
        < 1.1 * context_df.count()
    )
