"""Read and write WARC archives as DataFrames, with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    first,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from barloom.llm.joins import LookupTable
from barloom.llm.warc_source import BLOCK_COLUMNS, HEADER_COLUMNS, WarcSource
from barloom.sources.folders import generate_folder_name, qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | None = None,
    *,
    payloads: bool = True,
    more_headers: str | None = None,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read the records matching `where` from one archive or from all archives under a folder.

    Header predicates are pushed down and evaluated before a block is read. With `payloads=False`,
    no blocks are read. `more_headers` declares extra columns, such as "warc_ip_address string";
    missing headers are null. A corrupt file fails the read unless `skip_corrupt` is set, in which
    case it is read up to the point of corruption.
    """
    _register_data_source(spark)
    schema = ", ".join(
        filter(None, [HEADER_COLUMNS, more_headers, payloads and BLOCK_COLUMNS])
    )
    options = {
        "min_partitions": spark.sparkContext.defaultParallelism,
        "skip_corrupt": skip_corrupt,
    }
    records = spark.read.load(
        qualify_path(spark, path),
        WarcSource.name(),
        schema,
        push_filters=where is not None,
        **options,
    )
    # observe() blocks pushdown of downstream filters, since the source supports only one condition.
    return (
        records
        if where is None
        else records.filter(where).observe(f"warc {generate_folder_name()}", count("*"))
    )


def write_warc(
    records: DataFrame, folder: str, *, file_bytes: int = 128 * 2**20
) -> None:
    """Append the records to a folder as gzipped archives of up to roughly `file_bytes` each.

    The `http_head` and `payload` columns form the block, and every other non-null column becomes a
    header. An empty DataFrame writes no files.
    """
    spark = records.sparkSession
    _register_data_source(spark)
    records.write.save(
        qualify_path(spark, folder), WarcSource.name(), "append", file_bytes=file_bytes
    )


def build_page_records(
    pages: DataFrame, captured_at: datetime, *, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a record for `write_warc` from each row of `page_id`, `url` and `html`.

    The payload is the full HTML in UTF-8, or empty if `html` is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the greatest page id becomes the response, and the others
    become revisits that reference it and store no payload. Duplicate rows produce duplicate records.
    Null ids sort lowest. Null ids and URLs are omitted from the headers. Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    original_page = F.max(struct("page_id", "url")).alias("original")
    eligible = df.filter(length("payload") >= min_revisit_bytes)
    duplicates = (
        eligible.groupBy("content")
        .agg(original_page, count("*").alias("n"))
        .filter(col("n") > 1)
    )
    df = LookupTable(duplicates.drop("n"), "content").join(df, "page_id", "left")

    is_revisit = col("original").isNotNull() & (
        col("original") != struct("page_id", "url")
    )
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    return df.withColumn("sha1", sha1("payload")).select(
        when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        _record_id(struct("page_id", "url"), date).alias("warc_record_id"),
        date.alias("warc_date"),
        col("url").alias("warc_target_uri"),
        concat(lit("sha1:"), sha1_hex_to_base32(col("sha1"))).alias(
            "warc_payload_digest"
        ),
        when(is_revisit, _REVISIT_PROFILE).alias("warc_profile"),
        when(is_revisit, _record_id(col("original"), date)).alias("warc_refers_to"),
        when(is_revisit, col("original.url")).alias("warc_refers_to_target_uri"),
        when(is_revisit, date).alias("warc_refers_to_date"),
        "page_id",
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEADER_PREFIX), length("payload").cast("string")).alias(
            "http_head"
        ),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def resolve_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each revisit to the response it references, as the struct `original` (null if unmatched).

    Prune `responses` to `warc_record_id` and the required columns before calling this.
    """
    responses_by_id = responses.groupBy(col("warc_record_id").alias("warc_refers_to"))
    lookup = LookupTable(
        responses_by_id.agg(first(struct(*responses.columns)).alias("original")),
        "warc_refers_to",
    )
    return lookup.join(revisits.drop("original"), "warc_record_id", "left")


def sha1_hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to the Base32 form used in WARC. Ten hex digits map to eight characters."""
    chunks = (
        lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _record_id(page: Column, date: Column) -> Column:
    """Return a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = md5(concat(to_json(page), date, col("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
