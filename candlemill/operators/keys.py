"""Skew-resistant deduplication and joins, for data where one key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.session import create_small_dataframe

# A key with more rows than this is treated as a hot key.
ROWS_PER_TASK = 10_000
MAX_HOT_KEYS = 10_000


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values per key; the other columns break ties.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles
    only one row per key, regardless of the number of duplicates.
    """
    tiebreakers = [name for name in df.columns if name not in {*key, *order_by}]
    window = Window.partitionBy(*key).orderBy(*map(F.desc, [*order_by, *tiebreakers]))
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def find_hot_keys(
    df: DataFrame, key: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame | None:
    """Return the hot keys and their salt bucket counts (`n_shares`), or None if there are none.

    The result is capped at `MAX_HOT_KEYS` rows, so it is broadcast. A key excluded by the cap has
    less than 1 / `MAX_HOT_KEYS` of the rows and is treated as a regular key.
    """
    if len(key) > 1:
        # A composite key can only be hot if its prefix is, and prefixes are far cheaper to count.
        hot_prefixes = find_hot_keys(df, key[:-1], rows_per_task)
        if hot_prefixes is None:
            return None
        df = df.join(hot_prefixes, list(key[:-1]), "left_semi")
    # Allow more salt buckets than partitions, because hashing distributes them unevenly.
    max_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = F.least(F.ceil(4 * F.col("count") / rows_per_task), F.lit(max_buckets))
    hot_keys = (
        df.groupBy(*key)
        .count()
        .filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"), *key)
        .limit(MAX_HOT_KEYS)
        .select(*key, n_buckets.alias("n_shares"))
    )
    rows = hot_keys.collect()
    return (
        F.broadcast(
            create_small_dataframe(df.sparkSession, rows, hot_keys.schema.toDDL())
        )
        if rows
        else None
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    spread_by: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join `df` to `lookup`, salting hot keys with a hash of `spread_by` to reduce skew.

    Only the lookup rows of hot keys are replicated. `how` is inner, left, left_semi or left_anti.
    """
    hot_keys = find_hot_keys(df, key, rows_per_task)
    if hot_keys is None:
        return df.join(lookup, list(key), how)
    n_buckets = F.coalesce("n_shares", F.lit(1))
    salts = (
        F.pmod(F.xxhash64(spread_by), n_buckets),
        F.explode(F.sequence(F.lit(0), n_buckets - 1)),
    )
    salted_df, replicated_lookup = (
        side.join(hot_keys, list(key), "left").withColumn("salt", salt).drop("n_shares")
        for side, salt in zip((df, lookup), salts, strict=True)
    )
    return salted_df.join(replicated_lookup, [*key, "salt"], how).drop("salt")
