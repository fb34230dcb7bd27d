"""Storage for the current bars, where a download overrides a symbol's full history."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barloom.operators.bars import current_bars
from barloom.operators.downloads import replace_histories
from barloom.plans.market import MarketData
from barloom.sources.folders import checkpoint_to_shared_folder
from barloom.sources.inputs import BAR_KEY, BAR_VALUES_DDL
from barloom.sources.tables import Table, bucket_partition, quarter_partition

_DOWNLOADS_SCHEMA = f"symbol string, bar_date date, {BAR_VALUES_DDL}, fetch_id bigint"


class PriceStore:
    """A unified view over two tables, each partitioned to match its write pattern.

    Deliveries arrive by date for all symbols, so `delivered` is partitioned by quarter and loaded
    incrementally. A download replaces one symbol's full history, so `downloaded` is bucketed by symbol
    and overrides that symbol's delivered bars on read. Writing to one table never rewrites the other.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.delivered = Table(
            spark, f"{path}/delivered", quarter_partition("bar_date")
        )
        self.downloaded = Table(spark, f"{path}/downloaded", bucket_partition("symbol"))

    def read(self, quarters: Collection[str] | None = None) -> DataFrame:
        """Return bars with their source `fetch_id`, if any. Bars outside `quarters` may be pruned."""
        delivered = (
            self.delivered.read(quarters)
            .drop("bar_id")
            .withColumn("fetch_id", lit(None).cast("bigint"))
        )
        return replace_histories(
            delivered, self.downloaded.read(or_empty=_DOWNLOADS_SCHEMA)
        )

    def take_deliveries(self, market: MarketData) -> None:
        """Upsert deliveries received since the last call, or do a full reload if earlier ones changed."""
        previous_state = self.delivered.notes
        current_state = market.state("daily_bars")
        if previous_state == current_state:
            return
        if (new_deliveries := market.deliveries_since(previous_state)) is None:
            self.delivered.replace(market.bars(), current_state)
        else:
            self.delivered.upsert(
                current_bars(new_deliveries),
                BAR_KEY,
                version="bar_id",
                notes=current_state,
            )

    def take_downloads(
        self,
        buckets: Collection[str],
        downloads: DataFrame,
        fetch_log: DataFrame,
        export: Callable[[DataFrame], None],
    ) -> None:
        """Merge `downloads` into the given buckets and call `export` with the changed histories.

        A stored download that is still in `fetch_log` but no longer in `downloads` is deleted, so its
        symbol falls back to the delivered bars. One missing from the log is retained until replaced.
        """
        downloads = downloads.filter(bucket_partition("symbol").isin(*buckets))
        if not self.downloaded.version:
            export(downloads)
            self.downloaded.replace(downloads)
            return
        stored = self.downloaded.read(buckets)
        desired = replace_histories(
            stored.join(fetch_log, "fetch_id", "left_anti").select(stored.columns),
            downloads,
        )
        unmatched = (
            stored.unionByName(desired)
            .groupBy(stored.columns)
            .count()
            .filter(col("count") == 1)
        )
        changed_symbols = checkpoint_to_shared_folder(
            unmatched.select("symbol").distinct()
        )
        if not changed_symbols.isEmpty():
            updates = downloads.join(changed_symbols, "symbol", "left_semi")
            export(updates)
            self.downloaded.merge(
                changed_symbols,
                lambda target, _: target.join(
                    changed_symbols, "symbol", "left_anti"
                ).unionByName(updates),
            )
