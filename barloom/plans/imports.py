"""Build the input tables from market data stored as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    split,
)

from barloom.functions.numbers import trimmed
from barloom.sources.bar_files import (
    extract_data_lines,
    get_file_statuses,
    parse_header,
    read_indexed_bars,
)
from barloom.sources.folders import exists, generate_folder_name, move
from barloom.sources.inputs import (
    BAR_KEY,
    BAR_VALUES,
    IMPORTS_DIR,
    input_path,
    read_input,
)
from barloom.sources.text_files import CSV_SUFFIX, read_text_files, strip_suffix


def import_files(
    spark: SparkSession, data_dir: str, *, lists_path: str, files_dir: str
) -> DataFrame:
    """Create `symbol_lists`, `bar_files` and `daily_bars` in `data_dir` from CSV files.

    `lists_path` is a file with a `symbol` column, or a folder of them; each is a list named after
    its file. `files_dir` holds the `<symbol>.csv` price files, in either layout. Returns the status
    of each price file. Each call writes a full snapshot, visible to jobs only once complete.
    Raises `FileExistsError` if any of these tables exists directly in `data_dir`, because it would
    shadow the import.
    """
    for table in ("symbol_lists", "bar_files", "daily_bars"):
        if exists(spark, input_path(data_dir, table)):
            raise FileExistsError(input_path(data_dir, table))
    import_id = generate_folder_name()
    staging_dir = f"{data_dir}/drafts/{import_id}"
    entries = _parse_list_entries(read_text_files(spark, lists_path, "text"))
    entries.write.parquet(input_path(staging_dir, "symbol_lists"))
    read_text_files(spark, files_dir, "csv_text").write.parquet(
        input_path(staging_dir, "bar_files")
    )

    files = read_input(spark, staging_dir, "bar_files")
    bars = read_indexed_bars(files).withColumn(
        "file_name", concat("symbol", lit(CSV_SUFFIX))
    )
    deliveries = bars.join(files, "file_name").select(
        monotonically_increasing_id().alias("bar_id"),
        *BAR_KEY,
        *BAR_VALUES,
        col("modified_at").alias("loaded_at"),
    )
    deliveries.write.parquet(input_path(staging_dir, "daily_bars"))
    move(spark, staging_dir, f"{data_dir}/{IMPORTS_DIR}/{import_id}")
    return get_file_statuses(read_input(spark, data_dir, "bar_files"), indexed=True)


def _parse_list_entries(files: DataFrame) -> DataFrame:
    symbol_index = array_position(parse_header(col("text")), "symbol") - 1
    return (
        files.filter(col("file_name").endswith(CSV_SUFFIX))
        .withColumns(
            {
                "list_name": strip_suffix(col("file_name")),
                "place": symbol_index.cast("int"),
            }
        )
        .select(
            "list_name",
            "place",
            posexplode(extract_data_lines(col("text"))).alias("line_no", "line"),
        )
        .select(
            col("line_no").cast("bigint").alias("entry_id"),
            "list_name",
            nullif(trimmed(get(split("line", ","), "place")), lit("")).alias("symbol"),
        )
    )
