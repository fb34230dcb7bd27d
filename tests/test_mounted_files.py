from pathlib import Path

import pytest

from barloom.sources import mounted_files
from barloom.sources.bar_files import read_histories, write_histories
from tests.support import make_bars_df, rows_of

# Synthetic symbols that cannot be used verbatim in a file path or CSV field.
EDGE_CASE_SYMBOLS = [
    "M&M.NS",
    "A+B 5%.NS",
    "../up",
    'Q"uote,',
    " pad\n",
    "^É:[*]{?}#=\\'",
    "",
    "L" * 90,
]


def read_partition_files(folder: Path) -> dict[str, bytes]:
    return {
        path.parent.name: path.read_bytes()
        for path in folder.glob("file_name=*/part-*")
    }


@pytest.mark.parametrize("indexed", [False, True])
def test_direct_write_matches_spark_writer_output(
    spark, tmp_path, monkeypatch, indexed
):
    bars_df = make_bars_df(
        spark, **dict.fromkeys(EDGE_CASE_SYMBOLS, [1.5, None, 1e-9, 3e12])
    )
    direct_dir = tmp_path / "100% direct"
    spark_writer_dir = tmp_path / "usual"
    write_histories(bars_df, str(direct_dir), indexed)
    assert len(list(direct_dir.glob("file_name=*/*"))) == len(EDGE_CASE_SYMBOLS)
    monkeypatch.setattr(mounted_files, "_MOUNTED", "elsewhere:")
    write_histories(bars_df, str(spark_writer_dir), indexed)
    assert read_partition_files(direct_dir) == read_partition_files(spark_writer_dir)


def test_write_histories_replaces_all_files_in_written_partitions(spark, tmp_path):
    write_histories(make_bars_df(spark, A=[1, 1], B=[2, 2], C=[3]), str(tmp_path))
    (tmp_path / "file_name=B.csv/part-7.csv").write_bytes(
        read_partition_files(tmp_path)["file_name=B.csv"]
    )
    write_histories(make_bars_df(spark, A=[4], B=[5]), str(tmp_path))
    stored_df = read_histories(spark, str(tmp_path))
    assert rows_of(stored_df, "symbol", "close_price") == [("A", 4), ("B", 5), ("C", 3)]
