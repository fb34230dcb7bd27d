"""Helpers for running a streaming writer until all available input has been processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from barloom.sources import folders
from barloom.sources.inputs import SCHEMAS, input_path, read_input

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        folder, recursiveFileLookup=True
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stream(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
    folder: str,
    follow: bool = False,
) -> None:
    """Stream the input tables through the writer returned by `build_writer(*streams, folder)`.

    With `follow`, each table is a folder of incoming files, and each call processes those added
    since the previous call. Otherwise the tables are replayed: their rows are split into
    out-of-order batches, and the query is restarted from its checkpoint before the last batch.
    """
    if follow:
        streams = [
            read_stream(spark, input_path(data_dir, table), table) for table in tables
        ]
        run_available_now(build_writer(*streams, folder), f"{folder}/checkpoint")
        return

    replay_id = folders.generate_folder_name()
    staging = {table: f"{folder}/staging/{replay_id}/{table}" for table in tables}
    batch_dirs = {
        table: _write_replay_batches(read_input(spark, data_dir, table), staging[table])
        for table in tables
    }
    for batch_slice in (
        slice(None, REPLAY_BATCHES - 1),
        slice(REPLAY_BATCHES - 1, None),
    ):
        streams = []
        for table in tables:
            source_dir = f"{folder}/inbox/{table}"
            files_per_batch = 1
            for batch_dir in batch_dirs[table][batch_slice]:
                files_per_batch = len(
                    folders.list_names(spark, f"{staging[table]}/{batch_dir}")
                )
                folders.move(
                    spark,
                    f"{staging[table]}/{batch_dir}",
                    f"{source_dir}/{replay_id}/{batch_dir}",
                )
            streams.append(read_stream(spark, source_dir, table, files_per_batch))
        run_available_now(build_writer(*streams, folder), f"{folder}/checkpoint")


def _write_replay_batches(df: DataFrame, folder: str) -> list[str]:
    """Write rows round-robin to one directory per replay batch and return the directory names.

    Empty input produces a single empty batch.
    """
    batch_index = pmod("_metadata.row_index", lit(REPLAY_BATCHES))
    df.withColumn("wave", batch_index).write.partitionBy("wave").parquet(folder)
    batch_dirs = [
        name
        for name in folders.list_names(df.sparkSession, folder)
        if name.startswith("wave=")
    ]
    if not batch_dirs:
        df.write.parquet(f"{folder}/wave=0")
    return batch_dirs or ["wave=0"]
