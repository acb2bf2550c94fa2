"""Point-in-time features from only the data loaded so far, to avoid look-ahead bias in backtests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.indicators import ticker_series
from candlemill.operators.bars import LOAD_ORDER, latest_load
from candlemill.operators.features import LOOKBACK, compute_gold_features
from candlemill.operators.keys import deduplicate_by_key, salted_join
from candlemill.schemas import KEY_COLUMNS
from candlemill.session import materialize


def features_as_of(loads: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the gold table at `as_of`, flagging the bars that were `restated` since."""
    if as_of.tzinfo is None:
        raise ValueError("The instant needs a time zone.")
    snapshot, latest = F.col("then"), F.col("now")
    restated = (snapshot["close"] != latest["close"]) | (
        snapshot["volume"] != latest["volume"]
    )
    bars = (
        loads.groupBy(*KEY_COLUMNS)
        .agg(
            latest_load(F.col("loaded_at") <= as_of).alias("then"),
            latest_load().alias("now"),
        )
        .filter(snapshot.isNotNull())
        .select(*KEY_COLUMNS, "then.close", "then.volume", restated.alias("restated"))
    )
    return compute_gold_features(bars, keep=["restated"])


def features_as_first_seen(loads: DataFrame) -> DataFrame:
    """Compute each bar's gold row as of its `first_loaded_at`.

    Each timestamp at which a ticker gained dates gets its own snapshot: the new dates and the
    `LOOKBACK` preceding dates loaded by then, each in the version current at that timestamp.
    """
    prioritized = loads.withColumn("earliness", -F.unix_micros("loaded_at"))
    first_loads = materialize(
        deduplicate_by_key(prioritized, KEY_COLUMNS, ["earliness", *LOAD_ORDER]).select(
            *KEY_COLUMNS, F.col("loaded_at").alias("instant"), "close", "volume"
        )
    )
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("instant")
    forward_fill = {
        name: F.last(name, ignorenulls=True).over(window)
        for name in ("close", "volume")
    }
    history = _get_latest_loads_between_snapshots(
        loads, _find_later_snapshots(first_loads)
    ).withColumns(forward_fill)
    bars = first_loads.withColumn("is_new", F.lit(True)).unionByName(
        history, allowMissingColumns=True
    )
    features = compute_gold_features(
        bars, keep=["instant", "is_new"], series=ticker_series("instant")
    )
    return (
        features.filter("is_new")
        .drop("is_new")
        .withColumnRenamed("instant", "first_loaded_at")
    )


def _find_later_snapshots(first_loads: DataFrame) -> DataFrame:
    """For each key, list the sorted `instants` of later snapshots whose lookback includes it."""
    timeline = F.col("timeline")

    def index_if_new_timestamp(load: Column, position: Column) -> Column:
        return F.when(
            load["instant"] != F.get(timeline, position - 1)["instant"], position
        )

    # Consecutive dates loaded together share a snapshot, so only the first needs a lookback.
    start_indices = F.array_compact(F.transform(timeline, index_if_new_timestamp))
    snapshots = (
        first_loads.repartition("ticker")
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(F.struct("bar_date", "instant"))).alias(
                "timeline"
            )
        )
        .select("ticker", F.inline(F.transform(start_indices, _lookback_dates)))
    )
    return materialize(
        snapshots.select("ticker", "instant", F.explode("dates").alias("bar_date"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("instant")).alias("instants"))
    )


def _lookback_dates(index: Column) -> Column:
    """Return a timeline entry's load timestamp and the previously loaded dates in its lookback."""
    timeline = F.col("timeline")
    as_of = timeline[index]["instant"]

    def is_visible(load: Column) -> Column:
        return load["instant"] <= as_of

    n_recent = F.least(index, F.lit(LOOKBACK))
    recent = F.slice(timeline, index - n_recent + 1, n_recent)
    visible = F.reverse(F.filter(F.slice(timeline, 1, index), is_visible))
    lookback = F.when(F.forall(recent, is_visible), recent).otherwise(
        F.slice(visible, 1, LOOKBACK)
    )
    earlier_loads = F.filter(lookback, lambda load: load["instant"] < as_of)
    return F.struct(as_of.alias("instant"), earlier_loads["bar_date"].alias("dates"))


def _get_latest_loads_between_snapshots(
    loads: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """For each key and snapshot, return the latest load since the previous snapshot, or nulls.

    Each load is assigned to the first snapshot at or after it, so reloads deduplicate to one row.
    """
    first_snapshot = F.get(
        F.filter("instants", lambda as_of: as_of >= F.col("loaded_at")), 0
    )
    assigned_loads = (
        salted_join(loads, snapshots, KEY_COLUMNS, "inner", spread_by="loaded_at")
        .select(*KEY_COLUMNS, first_snapshot.alias("instant"), *LOAD_ORDER)
        .filter(F.isnotnull("instant"))
    )
    all_snapshots = snapshots.select(
        *KEY_COLUMNS, F.explode("instants").alias("instant")
    )
    candidates = assigned_loads.unionByName(all_snapshots, allowMissingColumns=True)
    key = [*KEY_COLUMNS, "instant"]
    return deduplicate_by_key(candidates, key, LOAD_ORDER).select(
        *key, "close", "volume"
    )
