"""Expanding-window yearly folds: train on the years before a test year, holding out the last 20%.

A fold is defined by a few values, mainly the key at which its validation set starts. A row's role
is then a row-level predicate, so folds are never joined to the data or materialized as copies.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import MAXYEAR
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.ordering import running_totals, short_running_totals
from candlemill.session import create_small_dataframe, materialize_clustered

ORDER_BY_TICKER = ("ticker", "bar_date")
ORDER_BY_DATE = ("bar_date", "ticker")

# Sentinel test year for the final model, which trains on all available years.
NO_TEST_YEAR = MAXYEAR + 1


@dataclass(frozen=True)
class FoldPlan:
    """The years to use, and the sort order whose last rows are held out for early stopping."""

    train_start_year: int = 2010
    first_test_year: int = 2024
    order: tuple[str, str] = ORDER_BY_TICKER

    def trains_for(self, test_year: int) -> Column:
        """Return a predicate matching the fit and validation rows for `test_year`."""
        return F.col("year").between(self.train_start_year, test_year - 1)


@dataclass(frozen=True)
class Split:
    """One fold's training set sizes and its `role` expression: fit, validation, test or null."""

    test_year: int
    n_fit: int
    n_validation: int
    role: Column


class Folds:
    """Folds of a training DataFrame, which is clustered by year and materialized once for reuse.

    Set `is_materialized` if the DataFrame is already read from such a copy.
    """

    def __init__(
        self,
        frame: DataFrame,
        plan: FoldPlan = FoldPlan(),
        is_materialized: bool = False,
    ) -> None:
        self.frame = frame if is_materialized else materialize_clustered(frame, "year")
        self.plan = plan
        self._years = (
            self.frame.groupBy("year").agg(F.count("*"), F.sum("target")).collect()
        )

    @cached_property
    def test_years(self) -> list[int]:
        """The test years that have both test rows and training rows."""
        candidates = (
            year for year, _, _ in self._years if year >= self.plan.first_test_year
        )
        return sorted(year for year in candidates if self.training_counts(year)[0])

    def training_counts(self, test_year: int) -> tuple[int, int]:
        """Return the total and positive training row counts for `test_year`."""
        return self._counts(self.plan.train_start_year, test_year - 1)

    def splits(self, test_years: Sequence[int]) -> list[Split]:
        """Split the training rows for each test year into fit and validation sets."""
        n_train = {year: self.training_counts(year)[0] for year in test_years}
        n_fit = {year: n - validation_size(n) for year, n in n_train.items() if n}
        validation_starts = self._rows_after(n_fit)
        splits = []
        for year in test_years:
            role = F.when(F.col("year") == year, "test")
            if year in validation_starts:
                start_key = (
                    F.lit(v).alias(n)
                    for n, v in zip(self.plan.order, validation_starts[year])
                )
                is_validation = F.struct(*self.plan.order) >= F.struct(*start_key)
                training_role = F.when(is_validation, "validation").otherwise("fit")
                role = role.when(self.plan.trains_for(year), training_role)
            fit_size = n_fit.get(year, 0)
            splits.append(Split(year, fit_size, n_train[year] - fit_size, role))
        return splits

    def members(self) -> DataFrame:
        """Return each row once per fold it belongs to, with `test_year` and `role`."""
        roles = {split.test_year: split.role for split in self.splits(self.test_years)}
        return explode_by_test_year(self.frame, "role", roles)

    def majority_baseline(self) -> DataFrame:
        """Return each fold's size and the accuracy of predicting its majority training class."""
        records = []
        for year in self.test_years:
            n_train, n_train_up = self.training_counts(year)
            n_test, n_test_up = self._counts(year, year)
            majority = int(2 * n_train_up > n_train)
            n_correct = n_test_up if majority else n_test - n_test_up
            records.append(
                (
                    year,
                    year - 1,
                    n_train,
                    n_test,
                    majority,
                    n_test_up / n_test,
                    n_correct / n_test,
                )
            )
        schema = (
            "test_year int, train_end_year int, n_train bigint, n_test bigint, "
            "majority_label int, class_balance double, baseline_accuracy double"
        )
        return create_small_dataframe(self.frame.sparkSession, records, schema)

    def _counts(self, first_year: int, last_year: int) -> tuple[int, int]:
        counts = [
            (n, n_up)
            for year, n, n_up in self._years
            if first_year <= year <= last_year
        ]
        return sum(n for n, _ in counts), sum(n_up for _, n_up in counts)

    def _rows_after(self, offsets: dict[int, int]) -> dict[int, list]:
        """Return the key of the training row at the given zero-based offset for each test year.

        The key is resolved one column at a time from counts, without sorting the rows.
        """
        keys = {year: [] for year in offsets}
        predicates = {year: self.plan.trains_for(year) for year in offsets}
        for column in self.plan.order if offsets else ():
            offset_exprs = {
                year: F.when(predicates[year], F.lit(n).cast("bigint"))
                for year, n in offsets.items()
            }
            counts = (
                explode_by_test_year(self.frame, "n_before", offset_exprs)
                .groupBy("test_year", "n_before", column)
                .agg(F.count("*").alias("n"))
            )
            totals_fn = short_running_totals if column == "bar_date" else running_totals
            offset_in_group = F.col("n_before") - (F.col("n_so_far") - F.col("n"))
            matches = (
                totals_fn(counts, ["test_year"], [column], ["n"])
                .filter(offset_in_group.between(0, F.col("n") - 1))
                .select("test_year", column, offset_in_group)
                .collect()
            )
            offsets = {year: offset for year, _, offset in matches}
            for year, value, _ in matches:
                keys[year].append(value)
                predicates[year] &= F.col(column) == F.lit(value)
        return keys


def validation_size(n_train: int) -> int:
    """Return the validation set size: 20% of the training rows, and at least one if any exist."""
    return min(n_train, max(1, n_train // 5))


def explode_by_test_year(
    df: DataFrame, col_name: str, values: dict[int, Column]
) -> DataFrame:
    """Emit each row once per test year with a non-null value, adding `test_year` and `col_name`."""
    entries = [
        F.struct(F.lit(year).alias("test_year"), value.alias(col_name))
        for year, value in (
            values or {NO_TEST_YEAR: F.lit(None).cast("string")}
        ).items()
    ]
    return df.select("*", F.inline(F.array(*entries))).filter(
        F.col(col_name).isNotNull()
    )
