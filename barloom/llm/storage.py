"""Shared storage access from Python tasks, for file formats that Spark cannot read natively."""

import re
from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI (local mount, HDFS, S3 or GCS) to an Arrow filesystem and path."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
