"""Shared views over the input tables, used by most jobs."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, timestamp_micros

from barloom.operators.bars import current_bars, filter_date_range
from barloom.operators.panel import build_price_panel
from barloom.operators.universe import (
    limit_list_entries,
    get_list_members,
    get_listed_symbols,
    restrict_to_universe,
)
from barloom.sources.bar_files import parse_lines
from barloom.sources.folders import exists
from barloom.sources.inputs import SCHEMAS, find_input, no_rows, read_input
from barloom.sources.payloads import parse_payloads
from barloom.sources.tables import Table, get_lookback_quarters
from barloom.sources.text_files import csv_name, list_files, read_text_files

CURRENT_BARS = "current_bars"

# Ingestion timestamp column for each feed.
_ARRIVAL_COLUMNS = {
    "daily_bars": "loaded_at",
    "index_payloads": "fetched_at",
    "fetch_log": "fetched_at",
    "fetched_bars": "landed_at",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarketData:
    """Reader for a folder of input tables.

    Current bars are read from the `bar_store_build` table if this folder has an up-to-date one,
    which saves every job a shuffle. Otherwise they are computed from the deliveries.
    `known_by` gives a point-in-time view of the feeds: only rows ingested by the end of that day.
    If `files_dir` is set, price files are read from that folder instead of the `bar_files` table.
    """

    spark: SparkSession
    data_dir: str
    known_by: date | None = None
    files_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read a raw input table, applying the `known_by` cutoff to feeds."""
        if name == "bar_files" and self.files_dir:
            return read_text_files(self.spark, self.files_dir, "csv_text")
        df = read_input(self.spark, self.data_dir, name)
        return (
            df.filter(_arrived_by(name, self.known_by))
            if self.known_by and name in _ARRIVAL_COLUMNS
            else df
        )

    def state(self, name: str, modified_through: int | None = None) -> dict:
        """Return a raw table's file fingerprint, latest modification time and `known_by` cutoff."""
        files = list_files(self.spark, find_input(self.spark, self.data_dir, name))
        if modified_through is not None:
            files = files.filter(col("modified") <= modified_through)
        fingerprint, last_modified = files.agg(
            bit_xor("stamp"), F.max("modified")
        ).first()
        return {
            "stamp": fingerprint,
            "modified": last_modified or 0,
            "known_by": str(self.known_by or date.max),
        }

    def deliveries(self) -> DataFrame:
        """Return all bar deliveries, including duplicates and restatements."""
        return self.table("daily_bars")

    def deliveries_since(self, prior_state: dict) -> DataFrame | None:
        """Return the deliveries added since an earlier `state`.

        Returns None if there is no prior state or the changes since then were not append-only.
        """
        if not prior_state:
            return None
        recomputed_state = self.state("daily_bars", prior_state["modified"])
        if (
            recomputed_state["stamp"] != prior_state["stamp"]
            or recomputed_state["known_by"] < prior_state["known_by"]
        ):
            return None
        is_new = col("_metadata.file_modification_time") > timestamp_micros(
            lit(prior_state["modified"])
        )
        if recomputed_state["known_by"] > prior_state["known_by"]:
            is_new |= ~_arrived_by(
                "daily_bars", date.fromisoformat(prior_state["known_by"])
            )
        return self.deliveries().filter(is_new)

    def bars(self, quarters: Collection[str] | None = None) -> DataFrame:
        """Return the current bars. `quarters` prunes partitions only if the materialized table is used."""
        bars_table = Table(self.spark, f"{self.data_dir}/{CURRENT_BARS}")
        if bars_table.version:
            if bars_table.notes == self.state("daily_bars"):
                return bars_table.read(quarters).drop("deliveries")
            _log.warning(
                "%s was built from other deliveries, and is not used.", bars_table.path
            )
        return current_bars(self.deliveries())

    def recent_bars(self, as_of: date, lookback_days: int) -> DataFrame:
        """Return the current bars within the lookback window."""
        return filter_date_range(
            self.bars(get_lookback_quarters(as_of, lookback_days)), as_of, lookback_days
        )

    def entries(self, max_per_list: int | None = None) -> DataFrame:
        """Return any manually maintained list entries, optionally only each list's first `max_per_list`."""
        if not exists(
            self.spark, find_input(self.spark, self.data_dir, "symbol_lists")
        ):
            _log.warning(
                "There are no symbol lists in %s, so no symbol is listed.",
                self.data_dir,
            )
            return no_rows(self.spark, SCHEMAS["symbol_lists"])
        return limit_list_entries(self.table("symbol_lists"), max_per_list)

    def members(self) -> DataFrame:
        """Return each list's distinct symbols."""
        return get_list_members(self.entries())

    def listed_bars(
        self, as_of: date, lookback_days: int, max_per_list: int | None = None
    ) -> DataFrame:
        """Return the current bars of listed symbols within the lookback window."""
        return restrict_to_universe(
            self.recent_bars(as_of, lookback_days), self.entries(max_per_list)
        )

    def listed_files(self, max_per_list: int | None = None) -> DataFrame:
        """Return the price files of listed symbols."""
        file_names = get_listed_symbols(self.entries(max_per_list)).select(
            csv_name(col("symbol")).alias("file_name")
        )
        return self.table("bar_files").join(file_names, "file_name", "left_semi")

    def answers(self) -> DataFrame:
        """Return the exchange's response payloads, deduplicated and parsed."""
        return parse_payloads(self.table("index_payloads"))

    def panel(self, as_of: date, lookback_days: int) -> DataFrame:
        """Return each list's adjusted closes, aligned by date."""
        return build_price_panel(self.members(), self.recent_bars(as_of, lookback_days))

    def panel_by_line(self) -> DataFrame:
        """Return each list's adjusted closes, aligned by price file line number."""
        lines = parse_lines(self.listed_files())
        price_lines = lines.filter(col("has_adjclose") & col("line_no").isNotNull())
        return build_price_panel(self.members(), price_lines, key="line_no")


def _arrived_by(table: str, cutoff: date) -> Column:
    return col(_ARRIVAL_COLUMNS[table]) < lit(cutoff + timedelta(1)).cast(
        "timestamp_ntz"
    )
