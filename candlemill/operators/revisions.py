"""Build a version history (SCD Type 2) from repeated loads of a bar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.keys import ROWS_PER_TASK, deduplicate_by_key, find_hot_keys
from candlemill.operators.ordering import assign_range_slices
from candlemill.schemas import KEY_COLUMNS, VALUE_COLUMNS


def build_revision_history(
    loads: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Collapse consecutive loads with equal values into one version with a validity period.

    To avoid skew, loads of hot keys are range-partitioned into time slices. Versions that span
    a slice boundary are merged afterwards.
    """
    hot_keys = find_hot_keys(loads, KEY_COLUMNS, rows_per_task)
    regular_loads = (
        loads if hot_keys is None else loads.join(hot_keys, KEY_COLUMNS, "left_anti")
    )
    versions = _build_versions(
        _deduplicate_loads(regular_loads.repartition(*KEY_COLUMNS)), KEY_COLUMNS
    )
    if hot_keys is None:
        return versions
    hot_loads = _deduplicate_loads(loads.join(hot_keys, KEY_COLUMNS, "left_semi"))
    sliced = assign_range_slices(hot_loads, [*KEY_COLUMNS, "loaded_at"])
    return versions.unionByName(
        _merge_slice_versions(_build_versions(sliced, [*KEY_COLUMNS, "slice"]))
    )


def _deduplicate_loads(loads: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        loads, [*KEY_COLUMNS, "loaded_at"], ["source", *VALUE_COLUMNS]
    )


def _build_versions(loads: DataFrame, group: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*group).orderBy("loaded_at")
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = F.struct(*VALUE_COLUMNS)
    version_starts = loads.withColumns(
        {
            "load_no": F.row_number().over(window),
            "end_no": F.count("*").over(full_frame) + 1,
            "changed": ~values.eqNullSafe(F.lag(values).over(window)),
        }
    ).filter("changed")
    next_start = F.coalesce(F.lead("load_no").over(window), "end_no")
    return version_starts.select(
        *group,
        F.row_number().over(window).alias("version"),
        *VALUE_COLUMNS,
        "source",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(window).alias("valid_to"),
        (next_start - F.col("load_no")).alias("n_loads"),
    )


def _merge_slice_versions(slice_versions: DataFrame) -> DataFrame:
    """Renumber each key's versions across slices and merge those that span a slice boundary."""
    values = F.struct(*VALUE_COLUMNS)
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("slice")
    boundaries = (
        slice_versions.groupBy(*KEY_COLUMNS, "slice")
        .agg(
            F.count("*").alias("n_pieces"),
            F.min("valid_from").alias("start"),
            F.min_by(values, "version").alias("first"),
            F.max_by(values, "version").alias("last"),
        )
        .withColumn(
            "continues",
            F.col("first").eqNullSafe(F.lag("last").over(window)).cast("int"),
        )
    )
    n_versions = F.sum(F.col("n_pieces") - F.col("continues")).over(window)
    offsets = boundaries.select(
        *KEY_COLUMNS,
        "slice",
        (n_versions - F.col("n_pieces")).cast("int").alias("offset"),
        F.lead("start").over(window).alias("next_start"),
    )
    return (
        slice_versions.join(offsets, [*KEY_COLUMNS, "slice"])
        .groupBy(
            *KEY_COLUMNS,
            (F.col("version") + F.col("offset")).alias("version"),
            *VALUE_COLUMNS,
        )
        .agg(
            F.min_by("source", "valid_from").alias("source"),
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_start"), "valid_from").alias(
                "valid_to"
            ),
            F.sum("n_loads").alias("n_loads"),
        )
    )
