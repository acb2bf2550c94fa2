"""Batch and streaming readers for Parquet inputs with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from candlemill.schemas import INPUT_SCHEMAS
from candlemill.sources.storage import Folder


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory using the named input's schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input from `data_dir`."""
    return read_parquet(spark, input_path(data_dir, name), name)


def stream_parquet(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob matching only this file.
        parent, slash, file_name = path.rpartition("/")
        path = f"{parent}{slash}{{{file_name}}}"
    return file_stream(spark, INPUT_SCHEMAS[name], files_per_batch).parquet(path)


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    The default `maxFileAge` skips files more than a week older than the newest file.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input from `data_dir` as a stream."""
    return stream_parquet(spark, input_path(data_dir, name), name)


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores only if its rows are concentrated in a few partitions.

    JSON compresses so well that a few small files can take minutes to parse. A Parquet row group
    belongs to a single split, which can leave others empty, so file scans count rows per partition.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.inputFiles():
        row_counts = [
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        effective_partitions = sum(row_counts) / max(row_counts, default=1)
    else:
        effective_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(parallelism) if 2 * effective_partitions <= parallelism else df
    )
