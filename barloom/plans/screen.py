"""Jobs for the buy screen, from training data preparation to the daily pipeline."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from barloom.defaults import (
    AS_OF,
    FAST_SMA_BARS,
    JOURNAL_DAYS,
    SCREEN_LOOKBACK_DAYS,
    TOUCH_PROXIMITY,
)
from barloom.models import screen, tuning
from barloom.models.symbol_forests import fit_and_score
from barloom.operators.bars import filter_date_range, add_recency_rank
from barloom.operators.features import (
    MODEL_INPUTS,
    STANDARD_SPANS,
    WindowLengths,
    is_sma20_touch,
    build_training_rows,
    with_indicators,
)
from barloom.operators.universe import get_listed_symbols, restrict_to_universe
from barloom.plans.history import PRICE_FEEDS, refresh_store
from barloom.plans.market import MarketData
from barloom.plans.price_store import PriceStore
from barloom.plans.universe import refresh_lists
from barloom.sources.bar_files import get_file_statuses, read_bars
from barloom.sources.folders import checkpoint_to_shared_folder, resolve_output_folder
from barloom.sources.inputs import BAR_KEY
from barloom.sources.progress import Progress
from barloom.sources.reports import write_report
from barloom.sources.symbol_files import read_symbols
from barloom.sources.tables import Table, get_lookback_quarters, save_table


def screen_training_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    spans: WindowLengths = STANDARD_SPANS,
) -> DataFrame:
    """Build labelled training rows with no missing values from each listed symbol's last 180 days."""
    bars = MarketData(spark, data_dir).listed_bars(as_of, SCREEN_LOOKBACK_DAYS)
    return build_training_rows(bars, spans=spans).select(
        *BAR_KEY, *MODEL_INPUTS, "label"
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    spans: WindowLengths = STANDARD_SPANS,
) -> DataFrame:
    """Return the 80/20 train/test split of each symbol's labelled rows."""
    return _split_training_rows(spark, data_dir, as_of, spans).select(
        *BAR_KEY, "n_rows", "n_test", "role"
    )


def symbol_forest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    spans: WindowLengths = STANDARD_SPANS,
    tests_only: bool = False,
) -> DataFrame:
    """Fit a random forest per listed symbol and return predictions for its training and test rows.

    With `tests_only`, the training rows are not scored.
    """
    split_rows = _split_training_rows(spark, data_dir, as_of, spans)
    dataset = split_rows.select(*BAR_KEY, "label", "role", *MODEL_INPUTS)
    return fit_and_score(dataset, tests_only=tests_only).drop(*MODEL_INPUTS)


def sma_touch_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    proximity: float = TOUCH_PROXIMITY,
) -> DataFrame:
    """Apply the SMA touch rule to each listed symbol's latest bar, without model scoring."""
    bars = add_recency_rank(
        MarketData(spark, data_dir).listed_bars(as_of, SCREEN_LOOKBACK_DAYS)
    )
    recent_bars = with_indicators(bars.filter(col("recency") <= FAST_SMA_BARS + 1))
    return recent_bars.filter(col("recency") == 1).select(
        *BAR_KEY,
        "close_price",
        "sma20",
        F.abs(col("close_price") - col("sma20")).alias("distance_to_sma20"),
        is_sma20_touch(proximity).alias("is_touch"),
    )


def screen_evaluate_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    per_list: int | None = None,
    proximity: float = TOUCH_PROXIMITY,
    spans: WindowLengths = STANDARD_SPANS,
) -> DataFrame:
    """Train, test and apply a random forest per listed symbol. Return all results, including non-buys."""
    bars = MarketData(spark, data_dir).listed_bars(
        as_of, SCREEN_LOOKBACK_DAYS, per_list
    )
    return screen.evaluate_symbols(bars, screen.ScreenRules(proximity, spans=spans))


def screen_buy_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    per_list: int | None = None,
    proximity: float = TOUCH_PROXIMITY,
    spans: WindowLengths = STANDARD_SPANS,
) -> DataFrame:
    """Report the listed symbols that are just above a rising 20-day SMA and predicted to gain.

    Returns all symbols that pass the SMA touch rule, regardless of prediction. Only buys are saved
    under `buy_reports/`. The `screened_symbols` table records which symbols were skipped and why.
    """
    market = MarketData(spark, data_dir)
    rules = screen.ScreenRules(proximity, spans=spans)
    bars = checkpoint_to_shared_folder(
        market.listed_bars(as_of, SCREEN_LOOKBACK_DAYS, per_list)
    )
    status = screen.symbol_status(
        get_listed_symbols(market.entries(per_list)), bars, rules=rules
    )
    return _score_and_report(
        bars, status, rules, resolve_output_folder(spark, out_dir), as_of
    )


def screen_buy_report_newest_first(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    per_list: int | None = None,
    proximity: float = TOUCH_PROXIMITY,
    spans: WindowLengths = STANDARD_SPANS,
    files_dir: str | None = None,
) -> DataFrame:
    """Screen the price files in reverse chronological order, for comparison with reports built that way.

    This scores a six-month-old bar using later data (look-ahead bias), so do not trade on its signals.
    """
    rules = screen.ScreenRules(
        proximity, newest_first=True, score_labelled=True, spans=spans
    )
    bars, status = _load_bars_from_files(
        MarketData(spark, data_dir, files_dir=files_dir), as_of, per_list, rules
    )
    return _score_and_report(
        bars,
        status,
        rules,
        f"{resolve_output_folder(spark, out_dir)}/newest_first",
        as_of,
    )


def screen_symbol_status(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    spans: WindowLengths = STANDARD_SPANS,
    files_dir: str | None = None,
) -> DataFrame:
    """Record whether each listed symbol's price file can be screened in the `symbol_status` table."""
    market = MarketData(spark, data_dir, files_dir=files_dir)
    _, status = _load_bars_from_files(
        market, as_of, rules=screen.ScreenRules(spans=spans)
    )
    return save_table(
        status.drop("is_touch"),
        f"{resolve_output_folder(spark, out_dir)}/symbol_status",
    )


def screen_span_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    sma_bars: Sequence[int] = (10, 20, 50),
    rsi_bars: Sequence[int] = (7, 14),
    horizons: Sequence[int] = (5, 10),
) -> DataFrame:
    """Grid search the window lengths for each listed symbol's model and rank the settings per horizon.

    Returns one row per setting and symbol. The ranking is saved to the `span_ranking` table.
    """
    bars = checkpoint_to_shared_folder(
        MarketData(spark, data_dir).listed_bars(as_of, SCREEN_LOOKBACK_DAYS)
    )
    param_grid = sorted(set(product(sma_bars, rsi_bars, horizons)))
    scores = checkpoint_to_shared_folder(
        tuning.accuracy_by_spans(
            bars,
            [
                WindowLengths(**dict(zip(tuning.PARAM_COLUMNS, params)))
                for params in param_grid
            ],
        )
    )
    ranking = save_table(
        tuning.rank_settings(scores),
        f"{resolve_output_folder(spark, out_dir)}/span_ranking",
    )
    return scores.join(
        broadcast(ranking.select(*tuning.PARAM_COLUMNS, "setting_rank")),
        list(tuning.PARAM_COLUMNS),
    )


def daily_screen_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    per_list: int | None = None,
    spans: WindowLengths = STANDARD_SPANS,
) -> DataFrame:
    """Run the daily pipeline: refresh the lists and histories, screen, and save the buy report.

    Returns one result per listed symbol, limited to the first `per_list` of each list if given.
    Reruns skip completed stages unless the inputs or options have changed.
    """
    return _run_daily_screen(
        MarketData(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        as_of,
        per_list,
        spans,
    )


def daily_signal_journal(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    days: Sequence[date] = JOURNAL_DAYS,
    per_list: int | None = None,
    spans: WindowLengths = STANDARD_SPANS,
) -> DataFrame:
    """Run the daily screen for one or more days and record signal changes in the `journal` table.

    Each run uses only the data available as of its day. Its results are compared with the latest
    earlier day in the journal and overwrite that run's date partition. Returns the full journal.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    journal = Table(spark, f"{out_dir}/journal", col("as_of").cast("string"))
    for day in sorted(days):
        results = _run_daily_screen(
            MarketData(spark, data_dir, known_by=day), out_dir, day, per_list, spans
        )
        processed_days = journal.notes.get("days", [])
        previous_day = max((d for d in processed_days if d < str(day)), default="")
        entries = screen.signal_changes(
            results, journal.read([previous_day], or_empty=results.schema)
        )
        metadata = {"days": sorted({*processed_days, str(day)})}
        journal.replace(
            entries.select(lit(day).alias("as_of"), "*"),
            metadata,
            partitions=[str(day)],
        )
    return journal.read()


def _run_daily_screen(
    market: MarketData,
    out_dir: str,
    as_of: date,
    per_list: int | None,
    spans: WindowLengths,
) -> DataFrame:
    input_states = {
        name: market.state(name) for name in ("index_payloads", *PRICE_FEEDS)
    }
    progress = Progress.resume(
        market.spark,
        out_dir,
        as_of=as_of,
        per_list=per_list,
        spans=spans,
        **input_states,
    )
    results_table = Table(market.spark, f"{out_dir}/verdicts/{as_of}")
    rules = screen.ScreenRules(spans=spans)

    progress.once("lists", lambda: refresh_lists(market, out_dir))
    entries = read_symbols(market.spark, f"{out_dir}/lists")
    if per_list is not None:
        entries = entries.filter(col("list_pos") <= per_list)
    store = refresh_store(market, entries, out_dir, as_of, progress)
    progress.once(
        "screen",
        lambda: results_table.replace(
            _compute_daily_results(entries, store, as_of, rules)
        ),
    )
    progress.once(
        "report",
        lambda: _save_buy_report(
            screen.signal_report(results_table.read()), out_dir, as_of
        ),
    )
    return results_table.read()


def _compute_daily_results(
    entries: DataFrame, store: PriceStore, as_of: date, rules: screen.ScreenRules
) -> DataFrame:
    recent_bars = store.read(get_lookback_quarters(as_of, SCREEN_LOOKBACK_DAYS))
    bars = checkpoint_to_shared_folder(
        restrict_to_universe(
            filter_date_range(recent_bars, as_of, SCREEN_LOOKBACK_DAYS), entries
        )
    )
    refreshed = bars.groupBy("symbol").agg((count("fetch_id") > 0).alias("refreshed"))
    evaluated = checkpoint_to_shared_folder(screen.evaluate_symbols(bars, rules))
    # Symbols with a fitted model are always 'ok'. Skip their status check to avoid recomputing indicators.
    skipped = (
        df.join(evaluated, "symbol", "left_anti")
        for df in (get_listed_symbols(entries), bars)
    )
    return (
        screen.symbol_status(*skipped, rules=rules)
        .select("symbol", "status")
        .unionByName(
            evaluated.withColumn("status", lit("ok")), allowMissingColumns=True
        )
        .join(refreshed, "symbol", "left")
        .fillna(False, ["refreshed", "is_touch", "is_buy"])
        .select(
            "symbol",
            "refreshed",
            "status",
            "closing_date",
            "close_price",
            "sma20",
            "is_touch",
            "accuracy",
            "confidence",
            "is_buy",
        )
    )


def _split_training_rows(
    spark: SparkSession, data_dir: str, as_of: date, spans: WindowLengths
) -> DataFrame:
    bars = MarketData(spark, data_dir).listed_bars(as_of, SCREEN_LOOKBACK_DAYS)
    return screen.prepare_train_test_rows(bars, screen.ScreenRules(spans=spans)).filter(
        col("role").isNotNull()
    )


def _load_bars_from_files(
    market: MarketData,
    as_of: date,
    per_list: int | None = None,
    rules: screen.ScreenRules = screen.DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return the listed symbols' recent bars from their price files, along with each symbol's status."""
    files = market.listed_files(per_list)
    symbols = get_listed_symbols(market.entries(per_list))
    bars = filter_date_range(read_bars(files), as_of, SCREEN_LOOKBACK_DAYS)
    rejected_files = get_file_statuses(files).filter(col("verdict") == "rejected")
    return bars, screen.symbol_status(symbols, bars, rejected_files, rules)


def _score_and_report(
    bars: DataFrame,
    status: DataFrame,
    rules: screen.ScreenRules,
    out_dir: str,
    as_of: date,
) -> DataFrame:
    status = save_table(status, f"{out_dir}/screened_symbols")
    signals = checkpoint_to_shared_folder(screen.screen_universe(bars, status, rules))
    _save_buy_report(signals, out_dir, as_of)
    return signals


def _save_buy_report(signals: DataFrame, out_dir: str, as_of: date) -> None:
    write_report(
        signals.filter(col("prediction") == screen.BUY),
        f"{out_dir}/buy_reports/{as_of}",
    )
