from datetime import date
from pathlib import Path

import pytest

from barloom import cli
from tests.support import write_market


def test_options_are_derived_from_job_signature():
    command_line = "ensemble_accuracy tables --as-of 2024-06-28 --targets A.NS B.NS --label-horizons 7"
    args = cli.parse_arguments(command_line.split())
    assert (args.as_of, args.targets, args.label_horizons) == (
        date(2024, 6, 28),
        ["A.NS", "B.NS"],
        7,
    )
    assert (args.per_list, args.out_dir) == (4, None)


def test_save_option_writes_result_to_parquet(spark, market, tmp_path):
    out_path = str(tmp_path / "result")
    cli.run(
        spark,
        cli.parse_arguments(
            ["latest_bars", market, "--as-of", "2024-06-30", "--save", out_path]
        ),
    )
    assert spark.read.parquet(out_path).agg({"bar_date": "max"}).first()[0] == date(
        2024, 6, 28
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    "name",
    [
        "daily_screen_run",
        "screen_buy_report",
        "indexed_bar_files_load",
        "correlation_matrix_by_line",
        "correlation_clusters",
        "correlated_pairs_approx",
        "symbol_segments",
        "stream_bar_upsert",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert cli.discover_jobs()[name](spark, write_market(tmp_path)).collect() == []
