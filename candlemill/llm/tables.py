"""Helpers for materializing intermediate tables and joining attributes back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.session import new_scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared scratch directory and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    The table itself is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        # With concurrent writers, only the thread that found cleanup disabled restores the setting.
        if previous_setting != "true":
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Return a 16-byte join key hashed from id and text, which tolerates null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", doc_id, F.xxhash64("text").cast("string"))))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    name = unique_column_name(df, "record")
    with_struct = df.withColumn(name, struct_col)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)


def enrich_by_row_key(
    docs: DataFrame,
    attributes: DataFrame,
    transform: Callable[[Column], Column] = lambda attrs: attrs,
    how: str = "left",
) -> DataFrame:
    """Join `attributes` to `docs` on `row_key` and add the fields of `transform(attrs)`.

    `attrs` is a struct of the non-key columns of `attributes`, or null for unmatched documents.
    """
    key_name = unique_column_name(docs, "row_key")
    attrs_name = unique_column_name(docs, "fact")
    lookup = attributes.select(
        F.col("row_key").alias(key_name),
        F.struct(*attributes.drop("row_key").columns).alias(attrs_name),
    )
    joined = docs.withColumn(key_name, row_key()).join(lookup, key_name, how)
    return expand_struct(joined, transform(F.col(attrs_name))).drop(
        key_name, attrs_name
    )
