import csv

import pytest

from barloom.defaults import AS_OF, PANEL_LOOKBACK_DAYS
from barloom.operators.panel import label_panel_cells, build_price_panel, zero_fill
from barloom.plans.market import MarketData
from barloom.plans.panel import price_panel_by_line, price_panel_export
from barloom.plans.panel_sql import PRICE_PANEL_EXPORT
from barloom.sources.panel_files import read_panels, write_panels
from tests.odd_market import LISTS
from tests.support import assert_matches_sql, make_bars_df, make_df, rows_of


def members(spark, *symbols):
    rows = [("L", symbol, n) for n, symbol in enumerate(symbols)]
    return make_df(spark, rows, "list_name string, symbol string, entry_id bigint")


@pytest.mark.parametrize(("horizons", "label"), [(1, "hold"), (7, "buy")])
def test_label_is_hold_at_exactly_two_percent_and_set_by_first_larger_move(
    spark, horizons, label
):
    panel = zero_fill(
        build_price_panel(
            members(spark, "T"), make_bars_df(spark, T=[100, 102, 105, 95])
        )
    )
    assert rows_of(label_panel_cells(panel, horizons).filter("row = 0"), "label") == [
        (label,)
    ]


def test_panel_exports_as_single_csv_with_columns_in_list_order(spark, outcome):
    (export_dir,) = (outcome(price_panel_export).out_dir / "panels").iterdir()
    (csv_path,) = export_dir.glob("sheets/file_name=007.csv/part-*")
    header, *lines = csv.reader(csv_path.read_text().splitlines())
    assert header == ["date", *LISTS["007"]]
    assert lines == sorted(lines) and {len(line) for line in lines} == {len(header)}

    manifest_df = spark.read.parquet(f"{export_dir}/contents").filter(
        "list_name = '007'"
    )
    assert rows_of(manifest_df, "n_symbols", "n_lines") == [
        (len(LISTS["007"]), len(lines))
    ]


def test_panel_by_line_starts_with_unnamed_index_column(outcome):
    (csv_path,) = outcome(price_panel_by_line).out_dir.glob(
        "panels_by_line/*/sheets/file_name=007.csv/part-*"
    )
    assert [line.split(",")[0] for line in csv_path.read_text().splitlines()[:3]] == [
        "",
        "0",
        "1",
    ]


def test_large_panel_is_split_by_rows_into_parts_with_full_header(
    spark, market, tmp_path
):
    write_panels(
        MarketData(spark, market).panel(AS_OF, PANEL_LOOKBACK_DAYS),
        str(tmp_path),
        "date",
        cells_per_part=500,
    )
    headers = [
        next(csv.reader(part.read_text().splitlines()))
        for part in tmp_path.glob("sheets/file_name=007.csv/part-*")
    ]
    assert len(headers) > 1 and all(
        header == ["date", *LISTS["007"]] for header in headers
    )
    cells_df = read_panels(spark, f"{tmp_path}/sheets", "date").withColumnRenamed(
        "key", "bar_date"
    )
    assert_matches_sql(cells_df.toArrow(), market, PRICE_PANEL_EXPORT)


def test_wide_panel_is_not_split_by_columns(spark, tmp_path):
    prices = {f"S{n}": [n, None] for n in range(2_001)}
    write_panels(
        build_price_panel(members(spark, *prices), make_bars_df(spark, **prices)),
        str(tmp_path),
        "date",
    )
    (csv_path,) = tmp_path.glob("sheets/*/part-*")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["date", *prices],
        ["2024-12-30", *(f"{n}.0" for n in range(2_001))],
        ["2024-12-31", *[""] * 2_001],
    ]
