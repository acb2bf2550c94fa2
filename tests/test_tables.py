"""Tests for table overwrites and upserts."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill.session import materialize_clustered
from candlemill.sources import tables
from candlemill.sources.inputs import repartition_scan
from candlemill.sources.storage import ConcurrentWriteError, VersionLog
from candlemill.sources.tables import WRITTEN_IN, KeyedTable
from tests.building import frame, values
from tests.stopping import stopping_before

SCHEMA = "k string, stamp int, v int"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    partition_expr = F.when(F.col("k") < "n", "early")
    return KeyedTable(spark, str(tmp_path / "a table"), SCHEMA, ["k"], partition_expr)


def make_rows(stamp: int | None = 0, **values_by_key: int):
    return frame([(key, stamp, value) for key, value in values_by_key.items()], SCHEMA)


def read_values_by_key(table: KeyedTable) -> dict[str, int]:
    pairs = values(table.read(), "k", "v")
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_ensure_creates_table_and_preserves_existing_rows(table):
    table.ensure()
    assert Path(table.path).exists() and read_values_by_key(table) == {}
    table.replace(make_rows(a=1))
    table.ensure()
    assert read_values_by_key(table) == {"a": 1}


def test_reader_keeps_snapshot_when_table_is_replaced(table):
    table.replace(make_rows(a=1))
    snapshot_df = table.read()
    table.replace(make_rows(b=2))
    assert (values(snapshot_df, "k"), read_values_by_key(table)) == (["a"], {"b": 2})


def test_lookup_returns_each_matching_row_once(table):
    table.replace(make_rows(a=1, b=2, c=3, d=4))
    keys_df = frame([("a",), ("c",), ("c",)], "k string")
    assert values(table.lookup(keys_df), "v") == [1, 3]
    assert table.lookup(keys_df.limit(0)).isEmpty()


def test_upsert_overwrites_regardless_of_timestamp_and_is_idempotent(table):
    table.upsert(make_rows(5, a=1, b=1).coalesce(1))
    for batch_df in (make_rows(0, b=2, c=2), make_rows(0, b=2, c=2), make_rows()):
        table.upsert(batch_df)
        assert read_values_by_key(table) == {"a": 1, "b": 2, "c": 2}


def test_upsert_keeps_row_with_highest_precedence(table):
    table.replace(
        make_rows(5, newer=1)
        .union(make_rows(1, older=1))
        .union(make_rows(None, unstamped=1))
    )
    incoming_df = table.upsert(
        make_rows(3, newer=2, older=2, unstamped=2, added=2), ["stamp"]
    )
    assert read_values_by_key(table) == {
        "newer": 1,
        "older": 2,
        "unstamped": 2,
        "added": 2,
    }
    assert incoming_df.count() == 4


def test_upsert_keeps_existing_row_on_tie_unless_write_version_is_tiebreaker(table):
    table.replace(make_rows(a=1))
    table.upsert(make_rows(a=2), ["stamp"])
    assert (read_values_by_key(table), table.version()) == ({"a": 1}, 1)
    table.upsert(make_rows(a=2), ["stamp", WRITTEN_IN])
    assert (read_values_by_key(table), table.version()) == ({"a": 2}, 2)


def test_upsert_rewrites_only_affected_partitions(table):
    table.replace(make_rows(a=1, b=1, y=1, z=1))
    early_path, other_path = table.live_paths()
    table.upsert(make_rows(x=2, z=2))
    assert {early_path, other_path} & set(table.live_paths()) == {early_path}
    table.upsert(make_rows(a=3))
    assert read_values_by_key(table) == {"a": 3, "b": 1, "x": 2, "y": 1, "z": 2}
    assert len(table.read().inputFiles()) == 2
    assert [values(table.written_since(n), "k") for n in (1, 2, 3)] == [
        ["a", "x", "z"],
        ["a"],
        [],
    ]


def test_replace_keys_deletes_keys_without_replacement_rows(table):
    table.replace(make_rows(a=1, b=1, c=1, z=1))
    table.replace_keys(make_rows(a=0, b=0, z=0).select("k"), make_rows(b=2))
    assert read_values_by_key(table) == {"b": 2, "c": 1}


def test_interrupted_upsert_leaves_table_unchanged(table):
    table.replace(make_rows(a=1, b=1).coalesce(1))
    with stopping_before(table.path):
        table.upsert(make_rows(b=2))
    assert read_values_by_key(table) == {"a": 1, "b": 1}
    table.upsert(make_rows(b=2))
    assert read_values_by_key(table) == {"a": 1, "b": 2}


def test_small_upsert_to_large_partition_writes_only_changed_rows(spark, table):
    table.replace(
        spark.range(50_000).select(F.sha1(F.col("id").cast("string")).alias("k"))
    )
    (original_path,) = table.live_paths()
    key = table.read().first().k
    table.upsert(make_rows(**{key: 1, "a": 2}))
    base_path, delta_path = table.live_paths()
    assert (base_path, spark.read.parquet(delta_path).count()) == (original_path, 2)
    assert table.read().count() == 50_001
    assert values(table.lookup(frame([(key,)], "k string")), "v") == [1]


def test_layers_are_merged_on_read_and_eventually_compacted(
    table, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(tables, "MIN_LAYERED_BYTES", 0)
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    monkeypatch.setattr(tables, "MAX_BROADCAST_VALUES", 2)
    rng, expected, path_counts = random.Random(3), {}, []
    for batch_id in range(7):
        batch = [
            (key, rng.randrange(batch_id + 1), batch_id)
            for key in rng.sample("abcxyz", 4)
        ]
        upserted_rows = [row for row in batch if row[1] >= expected.get(row[0], row)[1]]
        expected |= {row[0]: row for row in upserted_rows}
        version = table.version()
        table.upsert(frame(batch, SCHEMA), ["stamp", WRITTEN_IN])
        assert sorted(table.read().collect()) == sorted(expected.values())
        assert sorted(table.written_since(version).collect()) == sorted(upserted_rows)
        path_counts.append(len(table.live_paths()))
    assert 2 < max(path_counts) <= 6 and path_counts != sorted(path_counts)
    table.replace_keys(table.read().select("k"), make_rows(b=9))
    assert read_values_by_key(table) == {"b": 9}


def test_row_group_spanning_many_splits_is_repartitioned_across_cores(spark, tmp_path):
    path = str(tmp_path / "rows")
    split_size_key = "spark.sql.files.maxPartitionBytes"
    spark.range(0, 10_000, numPartitions=1).write.parquet(path)
    spark.conf.set(split_size_key, "2k")
    try:
        partition_counts_df = (
            repartition_scan(spark.read.parquet(path))
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert (
            len(partition_counts_df.collect()) == spark.sparkContext.defaultParallelism
        )
    finally:
        spark.conf.unset(split_size_key)


def test_rows_are_clustered_by_column_without_sorting(spark):
    years_df = spark.range(0, 400, numPartitions=1).withColumn("year", -F.col("id"))
    rows_in_file_order = materialize_clustered(years_df, "year").collect()
    assert sorted(rows_in_file_order) == years_df.collect()
    assert rows_in_file_order[0].id < rows_in_file_order[1].id


def test_version_can_be_published_only_once(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    for version in range(1, 13):
        log.publish(version, {"by": "first"})
        assert log.latest() == version
    with pytest.raises(ConcurrentWriteError):
        log.publish(12, {"by": "second"})
    assert log.read(12) == {"by": "first"}
