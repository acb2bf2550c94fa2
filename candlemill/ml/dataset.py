"""Build the labelled training dataset for the direction models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.indicators import ticker_series
from candlemill.schemas import FEATURE_COLUMNS, KEY_COLUMNS

# Moving averages are non-null wherever a return is. Skipping their null checks lets Spark prune them
# when only labels are needed, and keeps the generated filter small enough for the JVM to compile.
_NULLABLE_FEATURES = [name for name in FEATURE_COLUMNS if not name.startswith("ma_")]


def label(bars: DataFrame) -> DataFrame:
    """Add the ticker's `next_close`, its `label_date`, and `target`: 1 if that close is higher.

    A ticker's last bar has no next close and gets target 0.
    """
    ticker_window = ticker_series()
    lead_columns = {
        "next_close": F.lead("close").over(ticker_window),
        "label_date": F.lead("bar_date").over(ticker_window),
    }
    target = F.when(F.col("next_close") > F.col("close"), 1).otherwise(0)
    return bars.withColumns(lead_columns).withColumn("target", target)


def build_training_frame(gold: DataFrame, drop_unlabelled: bool = False) -> DataFrame:
    """Label each ticker's full history, then keep the rows that have all nine features."""
    training_df = label(gold).dropna(subset=_NULLABLE_FEATURES)
    if drop_unlabelled:
        training_df = training_df.filter(F.col("next_close").isNotNull())
    return training_df.select(
        *KEY_COLUMNS,
        F.col("close").cast("double"),
        *FEATURE_COLUMNS,
        F.year("bar_date").alias("year"),
        F.col("next_close").cast("double"),
        "target",
        "label_date",
    )


def profile_by_year(df: DataFrame) -> DataFrame:
    """Summarize rows, tickers, labels and dates by year, plus an `all` row even if `df` is empty."""
    ticker_year_stats = df.groupBy("ticker", "year").agg(
        F.count("*").alias("n_rows"),
        F.sum("target").alias("n_up"),
        F.count_if(F.col("next_close").isNull()).alias("n_unlabelled"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
    )
    scopes = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    placeholder_df = df.sparkSession.sql("select 'all' as scope")
    return (
        ticker_year_stats.withColumn("scope", scopes)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.sum("n_up").alias("n_up"),
            F.sum("n_unlabelled").alias("n_unlabelled"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .fillna(0)
    )
