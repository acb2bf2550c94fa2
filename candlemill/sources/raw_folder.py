"""Distributed listing and reading of raw payload files in a directory tree.

Executors list the tree breadth-first and then read the files. Spark's built-in `binaryFile` source
holds the entire listing on the driver and skips empty files and names that start with `_`
or `.`, all of which must be loaded or quarantined.
"""

import os
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.paths import PAYLOAD_SUFFIX
from candlemill.session import materialize, create_small_dataframe

BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 16 << 20
OPEN_COST_BYTES = 64 << 10

_LISTING_SCHEMA = (
    "blob_path string, is_folder boolean, n_bytes bigint, modified_ns bigint"
)
_FILES_SCHEMA = pa.schema({"blob_path": pa.string(), "content": pa.binary()})


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Split a local path or a URI into its file system and the path within it."""
    scheme = urlparse(root).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(root.removeprefix("file:"))
    uri = root.replace("s3a", "s3", 1) if scheme == "s3a" else root
    return fs.FileSystem.from_uri(uri.rstrip("/"))


def list_payload_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the `.json` files whose path relative to `root` starts with `prefix`.

    Each row includes `n_bytes` and `modified_ns` for change detection.
    """
    file_system, base_path = resolve_filesystem(root)

    def should_include(path: str, is_folder: bool) -> bool:
        if is_folder:
            return path.startswith(prefix) or prefix.startswith(path)
        return path.startswith(prefix) and path.endswith(PAYLOAD_SUFFIX)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            path for batch in batches for path in batch["blob_path"].to_pylist()
        ):
            entries = []
            selector = fs.FileSelector(
                f"{base_path}/{folder}", allow_not_found=bool(folder)
            )
            for info in file_system.get_file_info(selector):
                is_folder = info.type == fs.FileType.Directory
                path = folder + info.base_name + ("/" if is_folder else "")
                if should_include(path, is_folder):
                    metadata = {
                        "n_bytes": info.size or 0,
                        "modified_ns": info.mtime_ns or 0,
                    }
                    entries.append(
                        {"blob_path": path, "is_folder": is_folder, **metadata}
                    )
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    parallelism = spark.sparkContext.defaultParallelism
    listing_df = folders_df = create_small_dataframe(
        spark, [("", True, 0, 0)], _LISTING_SCHEMA
    )
    while n_folders := folders_df.count():
        repartitioned_df = folders_df.repartition(min(n_folders, parallelism))
        children_df = materialize(
            repartitioned_df.mapInArrow(list_children, _LISTING_SCHEMA)
        )
        listing_df = listing_df.unionByName(children_df)
        folders_df = children_df.filter("is_folder")
    return listing_df.filter(~F.col("is_folder")).drop("is_folder")


def read_payload_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the payload files and read each into a `(blob_path, content)` row."""
    return read_listed_files(list_payload_files(spark, root, prefix), root)


def read_listed_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the listed files, returning null `content` for missing or unreadable ones."""
    file_system, base_path = resolve_filesystem(root)

    def read_file(path: str) -> bytes | None:
        try:
            with file_system.open_input_file(f"{base_path}/{path}") as stream:
                return stream.read()
        except OSError:
            return None

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, batch_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["blob_path"].to_pylist()
        ):
            files.append({"blob_path": path, "content": read_file(path)})
            batch_bytes += len(files[-1]["content"] or b"") + OPEN_COST_BYTES
            if batch_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files, _FILES_SCHEMA)
                files, batch_bytes = [], 0
        if files:
            yield pa.RecordBatch.from_pylist(files, _FILES_SCHEMA)

    cost_bytes = (
        listing_df.agg(F.sum(F.col("n_bytes") + OPEN_COST_BYTES)).first()[0] or 0
    )
    n_tasks = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // BYTES_PER_TASK,
    )
    return listing_df.repartition(n_tasks, "blob_path").mapInArrow(
        read_files, "blob_path string, content binary"
    )
