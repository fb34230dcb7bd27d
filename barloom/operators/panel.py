"""Price panels: each list's adjusted closes aligned to that list's calendar.

A panel has one row per member, holding the list's `keys` (dates or line numbers) and the member's
`prices` as parallel arrays. Row size is bounded by the lookback, lists of any size are distributed
across tasks, and future prices are read by array index, so the fully exploded panel is never
shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    posexplode,
    sort_array,
    struct,
    transform,
)

from barloom.defaults import PANEL_HORIZONS
from barloom.functions.labels import trade_label
from barloom.functions.series import horizon_return
from barloom.operators.universe import join_to_members
from barloom.partitioning import fan_out_join

HORIZON_RETURNS = tuple(f"return_{horizon}" for horizon in range(1, PANEL_HORIZONS + 1))


def build_price_panel(
    members: DataFrame, bars: DataFrame, key: str = "bar_date", price: str = "adjclose"
) -> DataFrame:
    """Align members' prices on `key`, using null for missing prices. Members without bars are dropped."""
    histories = join_to_members(members, _collect_histories(bars, key, price))
    calendars = _build_calendars(histories, "list_name")
    with_calendar = fan_out_join(
        histories, calendars, ["list_name"], spread_by="symbol", sized_by=members
    )
    return with_calendar.select(*members.columns, "keys", _aligned_prices())


def build_market_panel(
    bars: DataFrame, key: str = "bar_date", price: str = "adjclose"
) -> DataFrame:
    """Build a single panel of all symbols that have bars, regardless of list membership."""
    histories = _collect_histories(bars, key, price)
    with_calendar = histories.withColumn("keys", _build_calendars(histories).scalar())
    return with_calendar.select("symbol", "keys", _aligned_prices())


def zero_fill(panel: DataFrame) -> DataFrame:
    """Replace null prices with 0, as the cross-asset labels and features expect."""
    return panel.withColumn(
        "prices", transform("prices", lambda p: coalesce(p, lit(0.0)))
    )


def explode_panel(panel: DataFrame) -> DataFrame:
    """Explode the panel into one row per cell, with its zero-based index `row`, `key` and `price`."""
    cells = panel.select("*", posexplode("keys").alias("row", "key"))
    return cells.withColumn("price", get("prices", "row"))


def label_panel_cells(
    zero_filled_panel: DataFrame, label_horizons: int = 1
) -> DataFrame:
    """Return cells with `HORIZON_RETURNS` and a `label` based on the first move within `label_horizons`."""
    future_prices = {
        name: get("prices", col("row") + n)
        for n, name in enumerate(HORIZON_RETURNS, start=1)
    }
    forward_returns = {
        name: horizon_return(col("price"), col(name)) for name in HORIZON_RETURNS
    }
    cells = (
        explode_panel(zero_filled_panel)
        .withColumns(future_prices)
        .withColumns(forward_returns)
    )
    return cells.withColumn("label", trade_label(HORIZON_RETURNS[:label_horizons]))


def has_infinite_return() -> Column:
    """Return whether a cell's zero-filled price is 0 and a nonzero price follows within the horizons."""
    future_nonzero = [
        get("prices", col("row") + n) != 0 for n in range(1, PANEL_HORIZONS + 1)
    ]
    return (col("price") == 0) & greatest(lit(False), *future_nonzero)


def label_count_aggs(label: Column, prefix: str) -> list[Column]:
    """Return aggregate expressions that count the 'buy', 'sell' and 'hold' labels."""
    return [
        count_if(label == name).alias(f"{prefix}_{name}")
        for name in ("buy", "sell", "hold")
    ]


def _collect_histories(bars: DataFrame, key: str, price: str) -> DataFrame:
    price_map = map_from_entries(collect_list(struct(key, price)))
    return bars.groupBy("symbol").agg(price_map.alias("history"))


def _build_calendars(histories: DataFrame, *group_cols: str) -> DataFrame:
    keys = histories.select(*group_cols, explode(map_keys("history")).alias("key"))
    return keys.groupBy(*group_cols).agg(sort_array(collect_set("key")).alias("keys"))


def _aligned_prices() -> Column:
    # map_zip_with hashes the keys, whereas individual map lookups would each scan the history.
    aligned = map_zip_with(
        map_from_arrays("keys", "keys"), "history", lambda key, _, price: price
    )
    return map_values(aligned).alias("prices")
