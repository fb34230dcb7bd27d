"""Write many small text files to a mounted file system directly from executor tasks.

Without Hadoop's native library, Spark's writer spawns a process for every file, checksum and folder
it creates there, and then commits the partitions sequentially.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.sources import folders

_MOUNTED = "file:"
_PART_FILE = "part-00000.csv"
# Characters that are percent-encoded in partition folder names.
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def overwrite_files(
    df: DataFrame,
    file_contents: DataFrame,
    folder: str,
    fallback_writer: Callable[[DataFrame], None],
) -> None:
    """Write each row of `file_contents` as the only file in the partition `file_name=<name>/`.

    `file_contents` holds the `file_name` and full `text` of each file that `fallback_writer`, a
    Spark writer, would produce from `df`. Each file is written atomically. The fallback handles
    partitions that contain any other file, and all rows if the folder is not on a mounted file system.
    """
    qualified_path = folders.qualify_path(df.sparkSession, folder)
    if not qualified_path.startswith(_MOUNTED):
        fallback_writer(df)
        return
    root = qualified_path.removeprefix(_MOUNTED)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch["file_name"].to_pylist(), batch["text"])
            skipped_names = [
                name for name, text in files if not _write(root, name, text.as_buffer())
            ]
            yield pa.record_batch({"unwritten": pa.array(skipped_names, pa.string())})

    Path(root).mkdir(parents=True, exist_ok=True)
    skipped_df = folders.checkpoint_to_shared_folder(
        file_contents.mapInArrow(write_batches, "unwritten string")
    )
    if not skipped_df.isEmpty():
        fallback_writer(
            df.join(
                skipped_df, col("file_name").eqNullSafe(col("unwritten")), "left_semi"
            )
        )


def _write(root: str, name: str | None, content: pa.Buffer) -> bool:
    """Atomically write `content` as its partition's only file. Return False if the write is skipped."""
    if not name:
        return False
    partition_dir = Path(
        root, "file_name=" + _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", name)
    )
    partition_dir.mkdir(exist_ok=True)
    if any(entry.name != _PART_FILE for entry in partition_dir.iterdir()):
        return False
    temp_path = partition_dir / f".{uuid.uuid4().hex}.draft"
    temp_path.write_bytes(content)
    temp_path.replace(partition_dir / _PART_FILE)
    return True
