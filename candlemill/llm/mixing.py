"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for every allowed epoch. A
document's virtual finish time is `source's cumulative words / source's target`. Serving all queues
by finish time maintains the target proportions throughout the mix, until the budget is exhausted.
Running totals are computed over range partitions, so no source has to fit in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.tables import row_key, materialize, unique_column_name
from candlemill.llm.words import word_count
from candlemill.operators.ordering import running_totals

# Takes a DataFrame with one row per `source` and adds a `weight` column.
Weighting = Callable[[DataFrame], DataFrame]


class MixResult(NamedTuple):
    """The result of `mix_sources`.

    `shares` has one row per input row: `doc_id`, `source`, `size`, `source_size`, the source's
    `target` and the number of `copies` selected. `schedule` has one row per copy, with its
    `position`: its word offset in the mix.
    """

    shares: DataFrame
    schedule: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per scheduled copy, in mix order, with its full text and original columns."""
        key_col = unique_column_name(docs, "row_key")
        position_col = unique_column_name(docs, "position")
        schedule = self.schedule.select(
            F.col("row_key").alias(key_col), F.col("position").alias(position_col)
        )
        unique_docs = (
            docs.withColumn(key_col, _row_key())
            .repartition(key_col)
            .dropDuplicates([key_col])
        )
        return (
            unique_docs.join(schedule, key_col)
            .orderBy(position_col)
            .drop(key_col, position_col)
        )


def fixed_weights(weights: Mapping[str, float], default_weight: float = 0) -> Weighting:
    """Weight sources by name, using `default_weight` for unlisted and null sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        entries = [
            F.lit(item)
            for name, value in weights.items()
            for item in (name, float(value))
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*entries).cast("map<string, double>"), "source"
        )
        return sources.withColumn(
            "weight", F.coalesce(mapped_weight, F.lit(default_weight))
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` to sources round-robin, in code point order with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = running_totals(
            sources.withColumn("n", F.lit(1)), [], [F.asc_nulls_last("source")], ["n"]
        )
        weight_index = ((F.col("n_so_far") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, F.get(F.lit(list(weights)), weight_index).alias("weight")
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Mix documents by `source`, with a budget of `budget_share` times their total word count.

    The budget is allocated to sources by weight. Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed by weight. A document is included in full if at
    least half of it fits in the budget. Null is treated as a separate source. Texts that are null
    or have no words have size 0 and are never selected. Duplicate rows and null ids are queued
    normally, and ties are broken by hash, so results are deterministic.
    """
    doc_sizes = docs.select(
        _row_key().alias("row_key"), "doc_id", "source", word_count().alias("size")
    )
    # Wrap `source` in a struct, which is never null, to get a null-safe grouping and join key.
    grouped = materialize(
        doc_sizes.groupBy(*doc_sizes.columns)
        .count()
        .withColumn("queue", F.struct("source"))
    )
    grouped = grouped.withColumn("words", F.col("size") * F.col("count"))
    sources = grouped.groupBy("queue", "source").agg(
        F.sum("words").alias("source_size")
    )
    sources = materialize(weighting(sources))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    docs_with_targets = grouped.join(
        _allocate_budget(sources, budget, max_epochs), "queue"
    )

    ordered_copies = running_totals(
        materialize(_compute_finish_times(docs_with_targets, max_epochs, seed)),
        [],
        ["finish", "row_key"],
        ["size"],
    )
    schedule = materialize(
        ordered_copies.filter(
            F.col("size_so_far") - F.col("size") / 2 <= budget
        ).select(
            "row_key",
            "doc_id",
            (F.col("size_so_far") - F.col("size")).alias("position"),
        )
    )
    return MixResult(_count_copies(docs_with_targets, schedule), schedule)


def _row_key() -> Column:
    return F.concat(row_key(), F.unhex(F.hex(F.xxhash64("source"))))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: each source gets `min(level * weight, cap)`.

    Capping the first n sources to saturate and distributing the remaining budget gives a lower
    bound on the level. The bound is tight for the correct n, so the level is the maximum over all n.
    """
    capped = sources.withColumn(
        "cap", (max_epochs * F.col("source_size")).cast("double")
    )
    cap, weight = F.col("cap"), F.col("weight")
    cumulative = running_totals(
        capped.filter(weight > 0), [], [cap / weight, "source"], ["cap", "weight"]
    )
    remaining_budget = budget - F.col("cap_so_far") + cap
    remaining_weight = F.col("weight_total") - F.col("weight_so_far") + weight
    level = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0
    target = F.least(cap, level * F.greatest(weight, F.lit(0)))
    return capped.select("queue", "source_size", target.alias("target"))


def _compute_finish_times(
    docs_with_targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return the virtual finish time of each candidate copy. Duplicates are queued consecutively."""
    queued = running_totals(
        docs_with_targets.filter("size > 0 and target > 0"),
        ["source"],
        [F.xxhash64(F.lit(seed), "row_key"), "row_key"],
        ["words"],
    )
    copies = queued.withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    ).withColumn("equals_behind", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
    cumulative_words = F.expr(
        "epoch * source_size + words_so_far - equals_behind * size"
    )
    return copies.select(
        "row_key",
        "doc_id",
        "size",
        (cumulative_words / F.col("target")).alias("finish"),
    )


def _count_copies(docs_with_targets: DataFrame, schedule: DataFrame) -> DataFrame:
    """Count the scheduled copies of each input row, distributing them evenly among duplicates."""
    copy_counts = schedule.groupBy("row_key").agg(F.count("*").alias("turns"))
    exploded = docs_with_targets.join(copy_counts, "row_key", "left").withColumn(
        "equal_no", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    copies = F.expr("(coalesce(turns, 0) + equal_no) div count").alias("copies")
    return exploded.select("doc_id", "source", "size", "source_size", "target", copies)
