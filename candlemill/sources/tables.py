"""Atomic replace and upsert for partitioned Parquet tables.

Plain Parquet has no MERGE, and overwriting in place loses rows if a job fails between deleting
the old files and moving the new ones. Every write therefore goes to a new folder, and a versioned
manifest then maps each partition to its folders. Files are never deleted.

Upserts into large partitions are merge-on-read: they append a layer, and reads skip rows that a
later layer supersedes. Layers are compacted once their count or size exceeds a threshold.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.session import materialize, create_small_dataframe
from candlemill.sources.storage import Folder, VersionLog

# Every stored row records the version that wrote it. Use this as the last precedence column to
# break ties in favor of the incoming row.
WRITTEN_IN = "written_in"

# Below this size, rewriting a partition is cheaper than merging its layers on read.
MIN_LAYERED_BYTES = 1_000_000
MAX_LAYERS = 12
# Lookups broadcast up to this many keys to avoid shuffling the stored rows.
MAX_BROADCAST_VALUES = 250_000

# Maps each partition to its folders, oldest layer first.
PartitionFolders = dict[str, list[str]]


class KeyedTable:
    """A single-writer table with one row per key.

    `partition` derives a simple partition name, such as a date, from the key columns. An update
    reads and rewrites only the partitions containing its keys. Incoming rows are aligned to the
    schema by column name; missing columns are filled with null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._partition = F.coalesce(
            F.lit(partition).cast("string"), F.lit("rest")
        ).alias("part")
        self._stored_schema = f"{schema}, {WRITTEN_IN} int"
        self._log = VersionLog(spark, path)

    def version(self) -> int:
        """Return the version, incremented on every commit, or 0 if the table does not exist."""
        return self._log.latest()

    def ensure(self) -> None:
        """Create the table if it does not exist, leaving existing rows unchanged."""
        if self.version() == 0:
            self.clear()

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self._publish(self.version() + 1, {})

    def partitions(self) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(self._folders(self.version()))

    def partitions_of(self, keys_df: DataFrame) -> set[str]:
        """Return the names of the partitions that the given keys map to."""
        return {
            name for (name,) in keys_df.select(self._partition).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self._scan(self._folders(self.version()), partitions).drop(WRITTEN_IN)

    def lookup(
        self, keys_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the current rows matching `keys_df`, which has a subset of the key columns."""
        folders = self._folders(self.version())
        return self._scan(folders, partitions, _build_match_filter(keys_df)).drop(
            WRITTEN_IN
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows written after `version`, scanning only changed partitions."""
        previous = self._folders(version)
        current = self._folders(self.version())
        added = {
            name: [x for x in current[name] if x not in previous.get(name, ())]
            for name in current
        }
        return self._scan(added).filter(F.col(WRITTEN_IN) > version).drop(WRITTEN_IN)

    def live_paths(self) -> list[str]:
        """Return the current version's Parquet folders; a retention policy may expire the rest."""
        return self._locate(self._folders(self.version()))

    def replace(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table with `df`.

        With `rebalance=False` there is no shuffle, and each task writes one file per partition.
        """
        version = self.version() + 1
        self._publish(version, self._write(self._conformed(df, version), rebalance))

    def upsert(self, df: DataFrame, precedence: Sequence[str] = ()) -> DataFrame:
        """Upsert rows with unique keys into the table, creating it if needed.

        An incoming row replaces the existing row with the same key. If `precedence` is given, it
        must compare greater on those columns, which makes upserts order-independent.

        Returns the incoming rows read back from storage, so later steps avoid recomputing them.
        """
        version = self.version()
        folders = self._folders(version)
        incoming = accepted = self._write(self._conformed(df, version + 1))
        if precedence and incoming.keys() & folders.keys():
            accepted = self._outranking(incoming, folders, precedence)
        if accepted or not folders:
            layered = {
                name: folders.get(name, []) + accepted[name] for name in accepted
            }
            to_compact = [
                name for name in layered if self._needs_merging(name, layered[name])
            ]
            compacted = (
                self._write(self._scan(layered, to_compact)) if to_compact else {}
            )
            self._publish(version + 1, folders | layered | compacted)
        return self._scan(incoming).drop(WRITTEN_IN)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the distinct keys in `keys_df` and insert `df`, whose keys must be among them."""
        version = self.version()
        if self._folders(version):
            self._exchange(version, keys_df, self._conformed(df, version + 1))
        else:
            self.replace(df)

    def _outranking(
        self,
        incoming: PartitionFolders,
        existing: PartitionFolders,
        precedence: Sequence[str],
    ) -> PartitionFolders:
        """Return the incoming partitions, rewritten to drop any rows that lose on precedence."""
        incoming_df = self._scan(incoming)
        rank = F.struct(*precedence)
        existing_df = self._scan(
            existing, incoming, _build_match_filter(incoming_df.select(self.key[0]))
        )
        matched_df = incoming_df.join(
            existing_df.select(*self.key, rank.alias("to_beat")), self.key
        )
        stale_keys_df = materialize(
            matched_df.filter(rank <= F.col("to_beat")).select(*self.key)
        )
        if not (affected := self.partitions_of(stale_keys_df)):
            return incoming
        accepted_df = self._scan(incoming, affected).join(
            stale_keys_df, self.key, "left_anti"
        )
        return {
            name: incoming[name] for name in incoming.keys() - affected
        } | self._write(accepted_df)

    def _needs_merging(self, name: str, layers: list[str]) -> bool:
        """Check whether to compact: small, too many layers, or doubled before the newest layer."""
        if len(layers) == 1:
            return False
        paths = self._locate({name: layers[:-1]})
        base_size, *delta_sizes = (Folder(self.spark, path).n_bytes() for path in paths)
        return (
            base_size < max(MIN_LAYERED_BYTES, sum(delta_sizes))
            or len(layers) > MAX_LAYERS
        )

    def _exchange(self, version: int, keys_df: DataFrame, df: DataFrame) -> None:
        """Rewrite the affected partitions, replacing the rows that match `keys_df` with `df`."""
        folders = self._folders(version)
        if affected := self.partitions_of(keys_df):
            retained_df = self._scan(folders, affected).join(
                keys_df, self.key, "left_anti"
            )
            unaffected = {name: folders[name] for name in folders.keys() - affected}
            self._publish(
                version + 1, unaffected | self._write(retained_df.unionByName(df))
            )

    def _folders(self, version: int) -> PartitionFolders:
        manifest = self._log.read(version) if version else {"partitions": {}}
        deltas = manifest.get("layers", {})
        return {
            name: [base, *deltas.get(name, ())]
            for name, base in manifest["partitions"].items()
        }

    def _publish(self, version: int, folders: PartitionFolders) -> None:
        bases = {name: folders[name][0] for name in sorted(folders)}
        deltas = {name: folders[name][1:] for name in bases if folders[name][1:]}
        self._log.publish(version, {"partitions": bases, "layers": deltas})

    def _locate(self, folders: PartitionFolders) -> list[str]:
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{x}/part={name}"
            for name in sorted(folders)
            for x in folders[name]
        ]

    def _scan(
        self,
        folders: PartitionFolders,
        partitions: Collection[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read rows not superseded by a later layer, applying `key_filter` before the merge."""
        names = [name for name in folders if partitions is None or name in partitions]

        def read_layers(start: int, stop: int | None = None) -> DataFrame:
            if paths := self._locate(
                {name: folders[name][start:stop] for name in names}
            ):
                return key_filter(
                    self.spark.read.schema(self._stored_schema).parquet(*paths)
                )
            return key_filter(
                create_small_dataframe(self.spark, [], self._stored_schema)
            )

        if all(len(folders[name]) <= 1 for name in names):
            return read_layers(0)
        older_df = read_layers(0, -1)
        newer_df = read_layers(1)
        join_conditions = [older_df[column] == newer_df[column] for column in self.key]
        join_conditions.append(older_df[WRITTEN_IN] < newer_df[WRITTEN_IN])
        return older_df.join(newer_df, join_conditions, "left_anti").unionByName(
            read_layers(-1)
        )

    def _conformed(self, df: DataFrame, version: int) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema)).withColumn(
            WRITTEN_IN, F.lit(version)
        )

    def _write(self, df: DataFrame, rebalance: bool = True) -> PartitionFolders:
        """Write a new folder. Rebalancing gives small partitions one file and splits large ones."""
        folder = uuid.uuid4().hex
        path = f"{self.path}/data/{folder}"
        with_partition_df = df.select("*", self._partition)
        output_df = (
            with_partition_df.hint("rebalance", "part")
            if rebalance
            else with_partition_df
        )
        output_df.sortWithinPartitions("part", *self.key).write.partitionBy(
            "part"
        ).parquet(path)
        names = Folder(self.spark, path).names("part=*")
        return {name.removeprefix("part="): [folder] for name in names}


def _build_match_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter that keeps the rows matching `keys_df`.

    A min/max predicate on each column enables data skipping based on Parquet statistics.
    """
    lookup_df = materialize(keys_df.distinct())
    bounds = (
        F.array(F.min(name), F.max(name)).alias(name) for name in lookup_df.columns
    )
    (stats,) = lookup_df.agg(F.count("*").alias("_n"), *bounds).toArrow().to_pylist()
    in_range = reduce(
        and_, (F.col(name).between(*stats[name]) for name in lookup_df.columns)
    )
    if stats["_n"] <= MAX_BROADCAST_VALUES:
        lookup_df = F.broadcast(lookup_df)
    return lambda df: df.filter(in_range).join(
        lookup_df, lookup_df.columns, "left_semi"
    )
