from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from barloom.sources import folders
from barloom.sources.progress import Progress
from barloom.sources.tables import Table, quarter_partition, read_table
from tests.support import get_file_mtimes, make_df, rows_of, count_parquet_rows

WINTER = date(2024, 1, 1)
SUMMER = date(2024, 7, 1)
SCHEMA = "day date, value int"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), quarter_partition("day"))
    table.replace(make_df(spark, [(WINTER, 1), (SUMMER, 2)], SCHEMA))
    return table


def test_merge_rewrites_only_affected_partitions_and_deletes_no_files(spark, table):
    mtimes_before = get_file_mtimes(table.path, "part-*.parquet")
    table.merge(
        make_df(spark, [(SUMMER, 3)], SCHEMA),
        lambda existing_df, updates_df: updates_df,
    )
    mtimes_after = get_file_mtimes(table.path, "part-*.parquet")

    assert rows_of(read_table(spark, table.path)) == [(WINTER, 1), (SUMMER, 3)]
    assert mtimes_before.items() <= mtimes_after.items()
    assert [
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    ] == ["part=2024q3"]


def test_merge_can_empty_a_partition(spark, table):
    table.merge(
        table.read(),
        lambda existing_df, updates_df: make_df(spark, [(SUMMER, 3)], SCHEMA),
    )
    assert rows_of(table.read()) == [(SUMMER, 3)]
    assert len(table.superseded_folders()) == 1


def test_merge_write_failure_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.merge(
            table.read(),
            lambda _, updates_df: updates_df.filter(
                raise_error("made-up crash").isNull()
            ),
        )
    assert rows_of(table.read()) == [(WINTER, 1), (SUMMER, 2)]


def test_replayed_batch_is_skipped(spark, table):
    for batch_id in (0, 0, 1, 1):
        table.append(make_df(spark, [(SUMMER, 10 + batch_id)], SCHEMA), batch_id)
    assert rows_of(table.read(), "value") == [(1,), (2,), (10,), (11,)]


def test_small_upserts_are_compacted_and_keep_latest_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for n in range(66):
        table.upsert(
            make_df(spark, [(n, n), (-1, n)], "key int, value int").coalesce(1), ["key"]
        )
    assert rows_of(table.read()) == [(-1, 65), *((n, n) for n in range(66))]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 3
    assert count_parquet_rows(tmp_path) < 3 * 2 * 66


def test_compaction_preserves_all_appended_rows(spark, table):
    for _ in range(8):
        table.append(make_df(spark, [(SUMMER, 2)], SCHEMA))
    assert rows_of(table.read()) == [(WINTER, 1), *[(SUMMER, 2)] * 9]
    assert len(table.read().inputFiles()) == 3


def test_latest_version_is_found_for_any_commit_count(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    for version in range(20):
        assert Table(spark, str(tmp_path)).version == version
        (tmp_path / "_commits" / f"{version + 1:08d}.json").touch()


def test_replace_with_empty_dataframe_preserves_columns(table):
    table.replace(table.read().limit(0))
    assert (table.read().columns, table.read().count()) == (["day", "value"], 0)


def test_reading_missing_table_raises_without_fallback_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path)).read(or_empty=SCHEMA).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_step_is_marked_complete_only_on_success(spark, tmp_path):
    calls = []
    with pytest.raises(ZeroDivisionError):
        Progress(spark, str(tmp_path)).once("step", lambda: 1 / 0)
    for _ in range(2):
        Progress(spark, str(tmp_path)).once("step", lambda: calls.append("worked"))
    assert calls == ["worked"]


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    folders.checkpoint_to_shared_folder(spark.range(3))
    assert str(shared_dir) in spark.sparkContext.getCheckpointDir()
    assert Path(folders.resolve_output_folder(spark, None)).is_relative_to(shared_dir)


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(3):
        df = folders.checkpoint_and_reset_stats(df.join(df, "id"))
    assert int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 1_000


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=str)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(cluster_session)
