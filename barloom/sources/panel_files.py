"""Read and write wide CSV panels: a key column, then one price column per symbol in list order.

Each list has its own header, so lines are rendered as text and a single job writes all lists.
Every line contains all columns. A large panel is split across tasks by line range and, as with
any CSV that Spark writes, each part file starts with the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    btrim,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    floor,
    get,
    least,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from barloom.functions.numbers import finite_or_null
from barloom.partitioning import (
    HISTORIES_PER_TASK,
    with_row_number,
    salted_join,
    repartition_by_keys,
    repartition_round_robin,
    get_task_count,
)
from barloom.sources.folders import checkpoint_to_shared_folder
from barloom.sources.text_files import (
    CSV_SUFFIX,
    csv_name,
    read_text_files,
    encode_file_names,
    strip_suffix,
)

# Symbols may need quoting, so the header ends at the first line break outside quotes.
_HEADER_PATTERN = r'^(?:"[^"]*+"|[^"\r\n]++)*+'
_SYMBOL_CELL_PATTERN = r',((?:"[^"]*+")++|[^,]*+)'

_COLUMNS_PER_CHUNK = 128
_CELLS_PER_PART = 4_000_000


def write_panels(
    panel: DataFrame,
    folder: str,
    key_header: str,
    cells_per_part: int = _CELLS_PER_PART,
) -> None:
    """Write each list's panel to `folder/sheets` and its dimensions to `folder/contents`."""
    panel = checkpoint_to_shared_folder(panel)
    panel_sizes = panel.groupBy("list_name").agg(
        count("*").alias("n_symbols"), F.max(size("keys")).alias("n_lines")
    )
    panel_sizes.write.parquet(f"{folder}/contents")
    panel_sizes = panel.sparkSession.read.schema(panel_sizes.schema).parquet(
        f"{folder}/contents"
    )
    n_parts = least(ceil(col("n_symbols") * col("n_lines") / cells_per_part), "n_lines")
    # Use at least one task per part so that no two parts of a panel are written to the same file.
    n_tasks = max(
        get_task_count(panel), panel_sizes.agg(F.max(n_parts)).first()[0] or 1
    )

    columns_df = with_row_number(
        panel,
        ["list_name"],
        ["entry_id"],
        "column_pos",
        rows_per_task=HISTORIES_PER_TASK,
    )
    chunks = salted_join(
        _build_column_chunks(columns_df, key_header),
        panel_sizes,
        ["list_name"],
        "strip",
        sized_by=panel,
    )
    line_no = col("line_no")
    line_part = array(floor((line_no - 1) * n_parts / col("n_lines")))
    fragments = chunks.select(
        "*", posexplode("pieces").alias("line_no", "piece")
    ).select(
        csv_name(col("list_name")).alias("file_name"),
        *("line_no", "strip", "piece"),
        explode(
            when(line_no == 0, sequence(lit(0), n_parts - 1)).otherwise(line_part)
        ).alias("part"),
    )
    (
        repartition_round_robin(
            encode_file_names(fragments, f"{folder}/sheets"),
            ["file_name"],
            "part",
            n_tasks,
        )
        .groupBy("task", "file_name", "line_no")
        .agg(
            array_join(
                sort_array(collect_list(struct("strip", "piece")))["piece"], ","
            ).alias("line")
        )
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .mode("append")
        .text(f"{folder}/sheets")
    )


def read_panels(spark: SparkSession, path: str, key_type: str) -> DataFrame:
    """Read a wide CSV file or a folder of them and unpivot to one row per cell, including empty cells.

    The list name comes from the file name, and each cell's symbol from the header.
    """
    files = read_text_files(spark, path, "text").filter(
        col("file_name").endswith(CSV_SUFFIX)
    )
    symbols = transform(
        regexp_extract_all("header", lit(_SYMBOL_CELL_PATTERN), 1), _unquote_csv_cell
    )
    body = btrim(substr("text", length("header") + 1), lit("\r\n"))
    cell = get("cells", col("offset") + 1)
    return (
        files.withColumn("header", regexp_extract("text", _HEADER_PATTERN, 0))
        .withColumns({"list_name": strip_suffix(col("file_name")), "symbols": symbols})
        .select("list_name", "symbols", explode(split(body, "\r?\n")).alias("line"))
        .withColumn("cells", split("line", ","))
        .withColumn("key", col("cells")[0].cast(key_type))
        .select("*", posexplode_outer("symbols").alias("offset", "symbol"))
        .select(
            "list_name",
            "key",
            "symbol",
            (col("offset") + 1).alias("column_pos"),
            finite_or_null(when(cell != "", cell.try_cast("double"))).alias("adjclose"),
        )
    )


def _build_column_chunks(columns_df: DataFrame, key_header: str) -> DataFrame:
    """Render header and line fragments (`pieces`) per list and chunk of adjacent columns (`strip`)."""

    def format_fragment(key: Column, cells: Column) -> Column:
        return concat_ws(",", when(col("strip") == 0, key), array_join(cells, ",", ""))

    def format_row(key: Column, row_index: Column) -> Column:
        return format_fragment(
            key.cast("string"),
            transform(
                "columns", lambda column: column["prices"][row_index].cast("string")
            ),
        )

    header = format_fragment(
        lit(key_header), transform("columns.symbol", _quote_csv_cell)
    )
    sorted_columns = sort_array(collect_list(struct("column_pos", "symbol", "prices")))
    return (
        repartition_by_keys(
            columns_df.withColumn(
                "strip", floor((col("column_pos") - 1) / _COLUMNS_PER_CHUNK)
            ),
            "list_name",
            "strip",
        )
        .groupBy("list_name", "strip")
        .agg(first("keys").alias("keys"), sorted_columns.alias("columns"))
        .select(
            "list_name",
            "strip",
            array_prepend(transform("keys", format_row), header).alias("pieces"),
        )
    )


def _quote_csv_cell(symbol: Column) -> Column:
    quoted = concat(lit('"'), replace(symbol, lit('"'), lit('""')), lit('"'))
    return when(symbol.rlike(r'[",\s]'), quoted).otherwise(symbol)


def _unquote_csv_cell(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
