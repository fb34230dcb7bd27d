"""Output locations, checkpointing and Hadoop FileSystem helpers for any cluster storage."""

import tempfile
import uuid
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    If none is configured, only local mode may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_dir().name


def checkpoint_to_shared_folder(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared folder and truncate its lineage."""
    spark = df.sparkSession
    folder = get_shared_folder(df.sparkSession)
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(
        qualify_path(spark, folder)
    ):
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def checkpoint_and_reset_stats(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and reset the optimizer's size estimate, for iterative jobs.

    Every join multiplies the estimates, which reach millions of digits after a dozen iterations.
    Caching first replaces them with the actual size.
    """
    cached_df = df.persist()
    try:
        return checkpoint_to_shared_folder(cached_df.select("*"))
    finally:
        cached_df.unpersist()


def generate_folder_name() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a new path under the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/barloom/{generate_folder_name()}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark would use."""
    return (
        _get_file_system(spark, path)
        .makeQualified(_hadoop_path(spark, path))
        .toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return _get_file_system(spark, path).exists(_hadoop_path(spark, path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
    if not exists(spark, folder):
        return []
    entries = _get_file_system(spark, folder).listStatus(_hadoop_path(spark, folder))
    return sorted(entry.getPath().getName() for entry in entries)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system = _get_file_system(spark, target)
    destination = _hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_hadoop_path(spark, source), destination):
        raise OSError(f"Could not move {source} to {target}.")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{generate_folder_name()}.draft"
    stream = _get_file_system(spark, temp_path).create(
        _hadoop_path(spark, temp_path), False
    )
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    stream = _get_file_system(spark, path).open(_hadoop_path(spark, path))
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="barloom-", ignore_cleanup_errors=True)


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
