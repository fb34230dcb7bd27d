"""Schemas and readers for the six raw input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.sources.folders import exists, list_names

IMPORTS_DIR = "imports"

PRICES = ("open_price", "high_price", "low_price", "close_price", "adjclose")
BAR_VALUES = (*PRICES, "volume")
BAR_KEY = ("symbol", "bar_date")

BAR_VALUES_DDL = ", ".join(f"{column} double" for column in PRICES) + ", volume bigint"

SCHEMAS = {
    "daily_bars": (
        f"bar_id bigint, symbol string, bar_date date, {BAR_VALUES_DDL}, loaded_at timestamp_ntz"
    ),
    "symbol_lists": "entry_id bigint, list_name string, symbol string",
    "index_payloads": (
        "payload_id bigint, index_name string, fetched_at timestamp_ntz, json_text string"
    ),
    "fetch_log": (
        "fetch_id bigint, symbol string, fetched_at timestamp_ntz, lookback_days int, "
        "outcome string, error_text string"
    ),
    "fetched_bars": (
        f"row_id bigint, fetch_id bigint, bar_date date, {BAR_VALUES_DDL}, ticker string, "
        "landed_at timestamp_ntz"
    ),
    "bar_files": "file_name string, modified_at timestamp_ntz, csv_text string",
}


class SchemaMismatch(ValueError):
    """Raised when an input table is missing a declared column or stores it with a different type."""


def input_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table}.parquet"


def find_input(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the table's `input_path`, falling back to the latest import if that does not exist."""
    landing_path = input_path(data_dir, table)
    imports = (
        []
        if exists(spark, landing_path)
        else list_names(spark, f"{data_dir}/{IMPORTS_DIR}")
    )
    return (
        input_path(f"{data_dir}/{IMPORTS_DIR}/{imports[-1]}", table)
        if imports
        else landing_path
    )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(find_input(spark, data_dir, table))


def check_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Validate the stored schema against the declared one. Extra columns are allowed.

    Reading with an explicit schema would otherwise silently fill a missing column with nulls.
    """
    actual_types = _column_types(
        spark.read.parquet(find_input(spark, data_dir, table)).schema
    )
    expected_types = _column_types(StructType.fromDDL(SCHEMAS[table]))
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def _column_types(schema: StructType) -> dict[str, str]:
    # Whether a stored timestamp is reported with a time zone depends on the session, not the data.
    return {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in schema
    }
