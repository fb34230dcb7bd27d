"""Read and write symbol lists as CSV, with one partition folder per list.

Lists are ordered, but the files of a large list are written and read in parallel, so each line
stores its position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from barloom.partitioning import ROWS_PER_TASK
from barloom.sources import folders
from barloom.sources.inputs import no_rows
from barloom.sources.text_files import csv_name, encode_file_names

LIST_COLUMNS = ("list_name", "list_pos", "symbol", "payload_id")
LIST_SCHEMA = "list_name string, list_pos int, symbol string, payload_id bigint"

# CSV options that preserve surrounding whitespace, quotes and line breaks on a round trip.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null sentinel that never occurs, an empty cell is still null but "" stays an empty string.
_LOSSLESS_READ_OPTIONS = {**LOSSLESS_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"}


def write_symbols(entries: DataFrame, folder: str) -> None:
    """Overwrite the lists present in `entries`, leaving all other saved lists unchanged."""
    output_df = entries.select(
        *LIST_COLUMNS, csv_name(col("list_name")).alias("file_name")
    )
    (
        encode_file_names(output_df, folder)
        .repartition("file_name", floor(col("list_pos") / ROWS_PER_TASK))
        .sortWithinPartitions("file_name", "list_pos")
        .write.partitionBy("file_name")
        .option("partitionOverwriteMode", "dynamic")
        .csv(folder, mode="overwrite", **LOSSLESS_CSV_OPTIONS)
    )


def read_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries of all saved lists. A missing folder or an empty file yields no rows."""
    if not folders.exists(spark, folder):
        return no_rows(spark, LIST_SCHEMA)
    entries = spark.read.schema(LIST_SCHEMA).csv(
        folder, recursiveFileLookup=True, **_LOSSLESS_READ_OPTIONS
    )
    # A list with no remaining members is saved as a placeholder row with a null position.
    return entries.filter(col("list_pos").isNotNull())
