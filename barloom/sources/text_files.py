"""Read and write folders of small text files keyed by file name.

Spark chooses its own output file names, so each file is written as the partition
`file_name=<name>/`. The readers accept both this layout and plain files. Names that are empty or
too long for a folder are stored under an alias, which readers resolve using the `_aliases` table.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)

from barloom.partitioning import (
    ROWS_PER_TASK,
    salted_join,
    repartition_by_keys,
    get_task_count,
)
from barloom.sources import folders
from barloom.sources.inputs import no_rows

CSV_SUFFIX = ".csv"

# File systems allow 255 bytes per name, and percent-encoding can triple a name's length.
_MAX_UNALIASED_NAME_LENGTH = 79
_ALIASES_DIR = "_aliases"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


def csv_name(name: Column) -> Column:
    """Append the `.csv` suffix to a name."""
    return concat(name, lit(CSV_SUFFIX))


def strip_suffix(file_name: Column, suffix: str = CSV_SUFFIX) -> Column:
    """Remove the suffix from a file name, if present."""
    stem = left(file_name, length(file_name) - len(suffix))
    return when(file_name.endswith(suffix), stem).otherwise(file_name)


def encode_file_names(df: DataFrame, folder: str) -> DataFrame:
    """Replace empty or overlong `file_name` values with hash aliases, eagerly saving the mapping."""
    name = col("file_name")
    needs_alias = ~octet_length(name).between(1, _MAX_UNALIASED_NAME_LENGTH)
    # An alias is longer than any unaliased name, so the two cannot collide.
    alias = sha2(name, 384)
    aliases = df.filter(needs_alias).select(
        alias.alias("file_name"), name.alias("full_name")
    )
    if not aliases.isEmpty():
        aliases.distinct().write.parquet(
            f"{folder}/{_ALIASES_DIR}/names", mode="append"
        )
    return df.withColumn("file_name", when(needs_alias, alias).otherwise(name))


def decode_file_names(
    df: DataFrame, folder: str, spread_by: str = "file_name"
) -> DataFrame:
    """Restore the file names aliased by `encode_file_names` in rows read from the folder."""
    spark = df.sparkSession
    path = f"{folder}/{_ALIASES_DIR}/names"
    if not folders.exists(spark, path):
        return df
    aliases = (
        spark.read.schema("file_name string, full_name string").parquet(path).distinct()
    )
    joined_df = salted_join(
        df, aliases, ["file_name"], spread_by, "left", ROWS_PER_TASK
    )
    return joined_df.withColumn("file_name", coalesce("full_name", "file_name")).select(
        df.columns
    )


def write_text_files(files: DataFrame, text_column: str, folder: str) -> None:
    """Write `text_column` to a new folder, partitioned by `file_name`. Null text yields a blank file."""
    output_df = encode_file_names(
        files.select("file_name", coalesce(text_column, lit(""))), folder
    )
    repartition_by_keys(output_df, "file_name").write.partitionBy("file_name").mode(
        "append"
    ).text(folder)


def read_text_files(
    spark: SparkSession, folder: str, text_column: str, modified_from: int | None = None
) -> DataFrame:
    """Read each file as a row of `file_name`, `modified_at` and text. A missing folder yields no rows.

    Files last modified before `modified_from` (microseconds since the Unix epoch) are not opened.
    """
    if not folders.exists(spark, folder):
        return no_rows(
            spark, f"file_name string, modified_at timestamp_ntz, {text_column} string"
        )
    with _limit_listing_parallelism(spark):
        reader = spark.read.schema(f"{text_column} string")
        files = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    modified_at = col("_metadata.file_modification_time")
    if modified_from is not None:
        files = files.filter(modified_at >= timestamp_micros(lit(modified_from)))
    file_contents = files.select(
        _stored_file_name(),
        modified_at.cast("timestamp_ntz").alias("modified_at"),
        text_column,
    )
    return decode_file_names(_coalesce_file_scan(file_contents), folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's name, `modified` time and change fingerprint (`stamp`) without opening it."""
    if not folders.exists(spark, folder):
        return no_rows(spark, "file_name string, modified bigint, stamp bigint")
    with _limit_listing_parallelism(spark):
        files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    fingerprint = xxhash64("path", "length", "modificationTime").alias("stamp")
    file_metadata = files.select(
        _stored_file_name(),
        unix_micros("modificationTime").alias("modified"),
        fingerprint,
    )
    return decode_file_names(_coalesce_file_scan(file_metadata), folder)


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap listing tasks, since a task per subfolder costs far more than listing its one file."""
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
    n_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(_LISTING_PARALLELISM_KEY, min(int(original_parallelism), n_tasks))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


def _coalesce_file_scan(files: DataFrame) -> DataFrame:
    """Coalesce a small-file scan, since Spark's per-file open cost would give each task only a few files."""
    return files.coalesce(get_task_count(files))


def _stored_file_name() -> Column:
    """Decode a scanned file's name from its double-encoded partition value, or else its base name."""

    def percent_decode(name: Column) -> Column:
        # In a path, '+' is a literal character and not an encoded space.
        return url_decode(replace(name, lit("+"), lit("%2B")))

    partition = regexp_extract("_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1)
    name = when(partition != "", percent_decode(partition)).otherwise(
        col("_metadata.file_name")
    )
    return percent_decode(name).alias("file_name")
