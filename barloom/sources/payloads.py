"""Parse the exchange's JSON payloads of index constituents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    size,
    when,
)

USABLE = "usable"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse and deduplicate payloads, adding a `verdict` and, for 'usable' ones, their `symbols`.

    The other verdicts are 'empty', 'malformed' (not a single JSON object) and 'no_records' (`data`
    is not a non-empty array of objects). Only these retain `json_text`: parsing happens before the
    deduplication shuffle, so usable payloads shuffle their symbols instead of the raw JSON.
    """
    text = col("json_text")
    records = get("typed.answers", 0)["data"]
    has_records = (size(records) > 0) & forall(
        records, lambda record: record.isNotNull()
    )
    parsed_df = payloads.withColumn(
        "typed", _parse_json(text, "array<struct<symbol: string>>")
    )
    symbols = when(
        _is_single_json_object(col("typed")), when(has_records, records["symbol"])
    )
    is_usable = col("symbols").isNotNull()
    deduplicated_df = (
        parsed_df.withColumn("symbols", symbols)
        .withColumn("json_text", when(~is_usable, text))
        .drop("typed")
        .dropDuplicates(["payload_id"])
    )
    status = (
        when(is_usable, USABLE)
        .when(text.isNull() | ~text.rlike(r"\S"), "empty")
        .when(_is_single_json_object(_parse_json(text, "string")), "no_records")
        .otherwise("malformed")
    )
    return deduplicated_df.withColumn("verdict", status)


def usable(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed payloads that contain records."""
    return parsed_df.filter(col("symbols").isNotNull()).drop("json_text", "verdict")


def get_unusable_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the payloads to quarantine, with their raw JSON and `verdict`."""
    return parsed_df.filter(col("symbols").isNull()).drop("symbols")


def read_constituents(parsed_df: DataFrame) -> DataFrame:
    """Explode usable payloads into one row per record, numbered from 1 within each payload."""
    return (
        usable(parsed_df)
        .select(
            "payload_id",
            "index_name",
            posexplode("symbols").alias("position", "symbol"),
        )
        .select(
            "payload_id",
            (col("position") + 1).alias("record_no"),
            "index_name",
            "symbol",
        )
    )


def _parse_json(text: Column, data_type: str) -> Column:
    # Spark stops parsing after the first JSON value. Wrapping the text in an envelope forces it to
    # read any trailing content, which then either fails to parse or appears as a second element.
    envelope = concat(lit('{"answers": ['), text, lit('], "closed": true}'))
    schema = f"answers array<struct<data: {data_type}>>, closed boolean, misfit string"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _is_single_json_object(envelope: Column) -> Column:
    json_values = envelope["answers"]
    is_well_formed = envelope["misfit"].isNull() & envelope["closed"]
    return is_well_formed & (size(json_values) == 1) & get(json_values, 0).isNotNull()
