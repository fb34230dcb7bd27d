"""Read and write per-symbol CSV price files (`<symbol>.csv`) in two layouts.

*Dated* files have a `date` column and are sorted newest first. *Indexed* files have the date in an
unnamed first column and are sorted oldest first. Each file has its own header, and columns may be
reordered or missing, so a CSV scan with a single schema for the folder would misread them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    asc,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    get,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    to_csv,
    transform,
    translate,
    when,
)

from barloom.functions.numbers import parse_date, parse_price, parse_volume, trimmed
from barloom.partitioning import repartition_by_keys
from barloom.sources.inputs import BAR_KEY, BAR_VALUES, BAR_VALUES_DDL, PRICES
from barloom.sources.mounted_files import overwrite_files
from barloom.sources.symbol_files import LOSSLESS_CSV_OPTIONS
from barloom.sources.text_files import (
    CSV_SUFFIX,
    csv_name,
    decode_file_names,
    encode_file_names,
    strip_suffix,
)

# Maps column names to CSV headers, in output order.
CSV_HEADERS = {
    "bar_date": "date",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "adjclose": "adjclose",
    "volume": "volume",
    "symbol": "ticker",
}

_NON_BLANK_LINE = r"\S[^\n]*"
_MAX_LINES = 2**31 - 2


def parse_header(text: Column) -> Column:
    """Split a file's first non-blank line into trimmed column names."""
    return transform(split(regexp_extract(text, _NON_BLANK_LINE, 0), ","), trimmed)


def extract_data_lines(text: Column) -> Column:
    """Return the non-blank lines that follow a file's header."""
    return F.slice(regexp_extract_all(text, lit(_NON_BLANK_LINE), 0), 2, _MAX_LINES)


def parse_lines(files: DataFrame, indexed: bool = False) -> DataFrame:
    """Parse each data line into a typed row, numbered by `line_no`.

    A file with no data lines yields one row of null values. `defect` holds the validation error
    for a line that invalidates its file. The files are repartitioned by symbol once, and all
    downstream per-file and per-symbol steps reuse that partitioning.
    """
    text = when(col("file_name").endswith(CSV_SUFFIX), col("csv_text"))
    files_with_symbol = files.select(
        "file_name", strip_suffix(col("file_name")).alias("symbol"), text.alias("text")
    )
    lines = (
        repartition_by_keys(files_with_symbol, "symbol")
        .withColumn("header", parse_header(col("text")))
        .withColumn("places", _column_positions(col("header"), indexed))
        .select(
            "file_name",
            "symbol",
            "places",
            posexplode_outer(extract_data_lines(col("text"))).alias("line_no", "line"),
        )
        .withColumn("cells", split("line", ","))
    )

    def get_cell(column: str) -> Column:
        return trimmed(get("cells", col(f"places.{column}")))

    bar_date = parse_date(get_cell("bar_date"))
    validation_error = when(col("places.bar_date") < 0, "no_date_column").when(
        (get_cell("bar_date") != "") & bar_date.isNull(), "invalid_date"
    )
    return lines.select(
        "file_name",
        "symbol",
        "line_no",
        when(col("line_no").isNotNull(), validation_error).alias("defect"),
        (col("places.adjclose") >= 0).alias("has_adjclose"),
        bar_date.alias("bar_date"),
        *[parse_price(get_cell(column)).alias(column) for column in PRICES],
        parse_volume(get_cell("volume")).alias("volume"),
    )


def read_bars(files: DataFrame, indexed: bool = False) -> DataFrame:
    """Read bars from all valid files, deduplicating dates by keeping the last line.

    A single invalid date rejects the whole file.
    """
    deduplicated_bars = (
        parse_lines(files, indexed)
        .groupBy(*BAR_KEY)
        .agg(
            count("defect").alias("n_defects"),
            *[max_by(column, "line_no").alias(column) for column in BAR_VALUES],
        )
    )
    return (
        deduplicated_bars.withColumn(
            "n_defects", F.sum("n_defects").over(Window.partitionBy("symbol"))
        )
        .filter((col("n_defects") == 0) & col("bar_date").isNotNull())
        .drop("n_defects")
    )


def read_indexed_bars(files: DataFrame) -> DataFrame:
    """Read bars using the first column as the date, regardless of its header. Accepts both layouts."""
    return read_bars(files, indexed=True)


def get_file_statuses(files: DataFrame, indexed: bool = False) -> DataFrame:
    """Return each file's load status: 'ignored', 'rejected' (with a reason), 'empty' or 'loaded'."""
    file_stats = (
        parse_lines(files, indexed)
        .groupBy("symbol", "file_name")
        .agg(
            F.max("defect").alias("reason"),
            count_distinct("bar_date").alias("n_dates"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
        )
    )
    status = (
        when(~col("file_name").endswith(CSV_SUFFIX), "ignored")
        .when(col("reason").isNotNull(), "rejected")
        .when(col("n_dates") == 0, "empty")
        .otherwise("loaded")
    )
    is_loaded = status == "loaded"
    return file_stats.select(
        "file_name",
        "symbol",
        status.alias("verdict"),
        "reason",
        when(is_loaded, col("n_dates")).otherwise(0).alias("n_bars"),
        *[
            when(is_loaded, col(column)).alias(column)
            for column in ("first_date", "last_date")
        ],
    )


def write_histories(bars: DataFrame, folder: str, indexed: bool = False) -> None:
    """Overwrite the price files for the symbols in `bars`, leaving all other files unchanged."""
    headers = {**CSV_HEADERS, "bar_date": ""} if indexed else CSV_HEADERS
    single_line_symbol = translate("symbol", "\r\n", "  ")
    output_df = bars.withColumn("file_name", csv_name(col("symbol"))).withColumn(
        "symbol", single_line_symbol
    )
    output_df = repartition_by_keys(encode_file_names(output_df, folder), "file_name")
    options = {**LOSSLESS_CSV_OPTIONS, "emptyValue": ""}

    def overwrite_partitions(df: DataFrame) -> None:
        (
            repartition_by_keys(df, "file_name")
            .sortWithinPartitions(
                "file_name", asc("bar_date") if indexed else desc("bar_date")
            )
            .select(
                "file_name",
                *[col(column).alias(header) for column, header in headers.items()],
            )
            .write.partitionBy("file_name")
            .option("partitionOverwriteMode", "dynamic")
            .csv(folder, mode="overwrite", **options)
        )

    line = struct("bar_date", to_csv(struct(*headers), options).alias("line"))
    body = array_join(sort_array(collect_list(line), asc=indexed)["line"], "\n")
    text = concat(lit(",".join(headers.values()) + "\n"), body, lit("\n"))
    overwrite_files(
        output_df,
        output_df.groupBy("file_name").agg(text.alias("text")),
        folder,
        overwrite_partitions,
    )


def read_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Read files saved by `write_histories`, relying on their fixed column order."""
    reader = spark.read.schema(
        f"bar_date date, {BAR_VALUES_DDL}, ticker string, file_name string"
    )
    bars = decode_file_names(
        reader.csv(folder, **LOSSLESS_CSV_OPTIONS), folder, spread_by="bar_date"
    )
    return bars.select(
        strip_suffix(col("file_name")).alias("symbol"), "bar_date", *BAR_VALUES
    )


def _column_positions(header: Column, indexed: bool) -> Column:
    """Return a struct with each column's zero-based index in the header, or -1 if it is missing."""
    if indexed:
        header = array_prepend(
            F.slice(header, 2, size(header)), CSV_HEADERS["bar_date"]
        )
    return struct(
        *[
            (array_position(header, CSV_HEADERS[column]) - 1).cast("int").alias(column)
            for column in ("bar_date", *BAR_VALUES)
        ]
    )
