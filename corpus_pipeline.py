"""Corpus pipeline: toxicity filtering, near-duplicate removal, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input data directory.
Its result is written to Parquet and read back to avoid recomputation.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.llm import bpe, jobs
from barloom.llm.minhash import drop_near_duplicates
from barloom.llm.mixing import mix_sources
from barloom.llm.toxicity import drop_toxic
from barloom.sources.folders import checkpoint_to_shared_folder, resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Only the text is scored, and null text is treated as empty. If there are no labels, all
    documents are kept.
    """
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and drop duplicate rows.

    Documents with no words or a null ID are never treated as near duplicates.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Repeated documents keep their `doc_id`.

    Documents with a null source are treated as one source. Sources with no words are excluded.
    """
    return mix_sources(docs, **jobs.MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and add digests of the token `ids` and decoded text.

    Null or empty text produces no tokens. The IDs are checkpointed before decoding so that each
    task needs one Python worker instead of two.
    """
    return jobs.bpe_digests(
        checkpoint_to_shared_folder(
            bpe.encode(docs.select("doc_id", "text"), jobs.BYTE_TOKENIZER)
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, saving each result under the stage's name."""
    folder = resolve_output_folder(spark, out_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
