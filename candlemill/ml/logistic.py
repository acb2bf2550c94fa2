"""Ridge logistic regression on standardized features, as a baseline for the tree models.

Pooled and per-ticker models are compared with each other, so both are fit to convergence on the
same objective. Spark ML fits the pooled models. Each per-ticker model has only a few thousand rows
and is fit in a single task with Newton's method.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.doubles import varies
from candlemill.ml.folds import Folds, explode_by_test_year
from candlemill.schemas import FEATURE_COLUMNS, KEY_COLUMNS
from candlemill.session import run_concurrently

# The objective is the mean log loss plus L2_PENALTY times the sum of squared weights.
L2_PENALTY = 0.005
LOSS_TOLERANCE = 1e-15
STEP_TOLERANCE = 1e-7
MAX_STEPS = 200


def score_with_pooled_model(folds: Folds) -> DataFrame:
    """Score each fold's test rows with a single model fit on all of its training rows."""
    years = folds.test_years
    fit_tasks = (partial(_fit_pooled, folds, year) for year in years)
    models = run_concurrently(folds.frame.sparkSession, *fit_tasks)
    scores = {
        year: F.when(F.col("year") == year, p_up) for year, p_up in zip(years, models)
    }
    return explode_by_test_year(folds.frame, "p_up", scores).select(
        *KEY_COLUMNS, "test_year", "target", F.col("p_up").cast("double")
    )


def compare_with_ticker_models(folds: Folds, min_training_rows: int = 250) -> DataFrame:
    """Compute Brier scores of the per-ticker and pooled models for each fold and ticker."""
    test_years = folds.test_years

    def evaluate_ticker(history: pd.DataFrame) -> pd.DataFrame:
        records = []
        for year in test_years:
            train = history[history["year"] < year]
            test = history[history["year"] == year]
            if len(train) >= min_training_rows and len(test):
                brier = np.mean(
                    (_fit_and_score(train, test) - test["target"].to_numpy()) ** 2
                )
                records.append(
                    (year, history["ticker"].iloc[0], len(train), len(test), brier)
                )
        return pd.DataFrame(records)

    # Each group has one ticker's dates. Drop tickers too short for any fold before the pandas UDF.
    n_training = F.count_if(F.col("year") < max(test_years, default=0))
    ticker_scores = (
        folds.frame.where(F.col("year") >= folds.plan.train_start_year)
        .withColumn("n_training", n_training.over(Window.partitionBy("ticker")))
        .where(F.col("n_training") >= min_training_rows)
        .select("ticker", "year", "target", *FEATURE_COLUMNS)
        .groupBy("ticker")
        .applyInPandas(
            evaluate_ticker,
            "test_year int, ticker string, n_train bigint, n_test bigint, own_brier double",
        )
    )
    pooled_scores = (
        score_with_pooled_model(folds)
        .groupBy("test_year", "ticker")
        .agg(F.avg((F.col("p_up") - F.col("target")) ** 2).alias("pooled_brier"))
    )
    return ticker_scores.join(pooled_scores, ["test_year", "ticker"])


def _fit_pooled(folds: Folds, test_year: int) -> Column:
    """Fit one fold and return the predicted probability as an expression over the features."""
    n_rows, n_up = folds.training_counts(test_year)
    train_df = folds.frame.where(folds.plan.trains_for(test_year))
    has_variance = train_df.agg(*map(varies, FEATURE_COLUMNS)).first()
    input_cols = [
        name
        for name, is_varying in zip(FEATURE_COLUMNS, has_variance, strict=True)
        if is_varying
    ]
    if n_up in (0, n_rows) or not input_cols:
        return F.lit(n_up / n_rows)
    # Spark ML halves its penalty, and applies it to the weights of standardized features.
    estimator = LogisticRegression(
        labelCol="target",
        regParam=2 * L2_PENALTY,
        tol=LOSS_TOLERANCE,
        maxIter=MAX_STEPS,
    )
    model = estimator.fit(
        VectorAssembler(inputCols=input_cols, outputCol="features").transform(train_df)
    )
    coefficients = zip(input_cols, model.coefficients.toArray().tolist(), strict=True)
    margin = sum(
        (F.col(name) * coef for name, coef in coefficients), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-margin))


def _fit_and_score(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    features = train[FEATURE_COLUMNS].to_numpy()
    target = train["target"].to_numpy()
    if np.ptp(target) == 0:
        return np.full(len(test), float(target[0]))
    scales = np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0, ddof=1), np.inf
    )

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        standardized = (
            pdf[FEATURE_COLUMNS].to_numpy() - features.mean(axis=0)
        ) / scales
        return np.column_stack([np.ones(len(pdf)), standardized])

    return _sigmoid(
        build_design_matrix(test) @ _minimize(build_design_matrix(train), target)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _minimize(design_matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit weights (intercept first) by Newton's method, halving steps that raise the objective."""
    n_rows, n_weights = design_matrix.shape
    ridge = 2 * L2_PENALTY * (np.arange(n_weights) > 0)
    weights = np.zeros(n_weights)
    step = np.zeros(n_weights)
    best_loss = np.inf
    for _ in range(MAX_STEPS):
        candidate = weights + step
        margin = design_matrix @ candidate
        loss = (
            np.mean(np.logaddexp(0, margin) - target * margin)
            + ridge @ candidate**2 / 2
        )
        if loss > best_loss and not np.isclose(loss, best_loss, rtol=1e-10, atol=0):
            step /= 2
            continue
        weights = candidate
        best_loss = loss
        p_up = _sigmoid(margin)
        hessian = (
            design_matrix.T * (p_up * (1 - p_up))
        ) @ design_matrix / n_rows + np.diag(ridge)
        step = -np.linalg.solve(
            hessian, design_matrix.T @ (p_up - target) / n_rows + ridge * weights
        )
        if np.abs(step).max() < STEP_TOLERANCE:
            return weights + step
    raise ArithmeticError(f"The logistic fit did not converge in {MAX_STEPS} steps.")
