"""Jobs that run the corpus operators on a directory of Parquet tables with production settings.

| Table | Columns |
| --- | --- |
| `documents` | doc_id, text, source and any others |
| `labels` | doc_id, toxic |
| `pages` | page_id, url, html |
| `embeddings` | vec_id, embedding, label |
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    floor,
    length,
    lit,
    sha1,
    sha2,
    to_json,
    transform,
)

from barloom.llm import bpe, mixing, warc
from barloom.llm.embedding_dedup import find_near_duplicate_vectors
from barloom.llm.html_text import extract_main_text
from barloom.llm.minhash import near_duplicates
from barloom.llm.token_files import read_token_files, write_token_files
from barloom.llm.top_k import top_k_join
from barloom.llm.toxicity import ToxicityModel, fit_toxicity
from barloom.llm.vectors import is_finite_vector
from barloom.sources.folders import checkpoint_to_shared_folder, resolve_output_folder
from barloom.sources.inputs import input_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOD_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.5
N_FOLDS = 5
MIX_CONFIG = {
    "weighting": mixing.cyclic_weights([3, 1, 2]),
    "budget_factor": 1.5,
    "max_repeats": 2.0,
}
# WARC records require a timestamp, but `pages` has no crawl time.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` with all its columns."""
    return spark.read.parquet(input_path(data_dir, name))


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Write all pages as WARC files under `archives`, deduplicating payloads, and summarize the records read back.

    Size and digest are computed from the bytes read back; a revisit record inherits them from its original response.
    """
    archive_dir = f"{resolve_output_folder(spark, out_dir)}/archives"
    warc.write_warc(
        warc.build_page_records(read_table(spark, data_dir, "pages"), captured_at),
        archive_dir,
    )

    def read_records(warc_type: str, include_payloads: bool) -> DataFrame:
        return warc.read_warc(
            spark,
            archive_dir,
            col("warc_type") == warc_type,
            payloads=include_payloads,
            more_headers="page_id long",
        )

    size = length("payload").cast("long").alias("payload_bytes")
    digest = sha1("payload").alias("sha1")
    responses_df = checkpoint_to_shared_folder(
        read_records("response", True).select(
            "warc_record_id", "warc_type", "page_id", size, digest
        )
    )
    revisits_df = warc.resolve_revisits(
        read_records("revisit", False), responses_df
    ).select(
        "warc_type",
        "page_id",
        "original.payload_bytes",
        "original.sha1",
        col("original.page_id").alias("refers_to"),
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        warc.sha1_hex_to_base32(col("sha1")).alias("payload_digest"),
        col("warc_type").alias("record_type"),
        "refers_to",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and markup."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.93
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold, within="label"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def top_inner_products(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_step: int = 50
) -> DataFrame:
    """For each embedding whose id is a multiple of `query_step`, find the top `k` others by inner product.

    Components are quantized to `floor(256 * x)` so that scores and ties are exact.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantized = transform(
        "embedding", lambda component: floor(256 * component.cast("double"))
    )
    vectors_df = embeddings_df.select("vec_id", quantized.alias("embedding"))
    return top_k_join(
        vectors_df.filter(col("vec_id") % query_step == 0),
        vectors_df,
        k,
        exclude_own_id=True,
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labelled documents, holding out one fifth for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    score = toxicity_model(spark, data_dir).score(col("text"))
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = docs_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix, with its source's target."""
    docs_df = read_table(spark, data_dir, "documents")
    sizes_df = checkpoint_to_shared_folder(
        docs_df.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix_df = mixing.add_copy_counts(sizes_df, size=col("size"), **MIX_CONFIG)
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_file: str = WORD_TOKENIZER,
) -> DataFrame:
    """Write all documents as token files under `tokens`, then read back their offsets, token counts and checksums."""
    token_dir = f"{resolve_output_folder(spark, out_dir)}/tokens"
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        tokenizer_file,
        EOD_TOKEN_ID,
    )
    n_tokens = (length("ids") / 4).cast("long").alias("n_tokens")
    tokens_df = read_token_files(spark, token_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe_digests(bpe.encode(docs_df, tokenizer_file), tokenizer_file).drop("ids")


def bpe_digests(
    encoded_df: DataFrame, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, SHA-256 digests of its token ids and decoded text, and `ids`."""
    return bpe.decode(encoded_df, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        # `to_json` joins the ids with commas without allocating a string per id.
        sha2(btrim(to_json("ids").cast("binary"), lit(b"[]")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
