"""Point-in-time forecasts that use only data available before the prediction time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lag,
    lit,
    log,
    log1p,
    tanh,
    unix_seconds,
    when,
)

from tapewire.config import DEFAULTS, Settings
from tapewire.functions import exchange
from tapewire.functions.amounts import vwap_change_pct, vwap_rose
from tapewire.functions.times import MINUTE, bar_start, timestamp_literal
from tapewire.models.text import build_hashing_tf, warn_if_not_converged, with_terms
from tapewire.operators.bars import aggregate_bar_totals
from tapewire.operators.event_windows import post_span, pre_span, with_span_totals
from tapewire.runtime import checkpoint_to_shared_dir

_DRIFT_MINUTES = 3
# The drift feature saturates above this percentage, limiting the effect of outliers such as bad prints.
_STRONG_DRIFT_PCT = 0.3
# Regularisation is sized for thousands of term weights, so the single drift feature is scaled up.
_DRIFT_SCALE = 3.0


def predict_reaction_direction(
    news: DataFrame,
    trades: DataFrame,
    test_from: datetime,
    settings: Settings = DEFAULTS,
    max_iter: int = 1000,
) -> DataFrame:
    """Predict the probability that each article's post VWAP exceeds its pre VWAP.

    Fits a logistic regression on the article's terms and the price drift just before publication.
    To avoid leakage, it trains only on articles whose post window closed before `test_from`.
    """
    spans = {
        "pre": pre_span(settings.pre_minutes),
        "latest": pre_span(_DRIFT_MINUTES),
        "post": post_span(settings.post_minutes),
    }
    drift = (
        coalesce(vwap_change_pct(col("pre"), col("latest")), lit(0)) / _STRONG_DRIFT_PCT
    )
    split = (
        when(col("went_up").isNull(), "unlabelled")
        .when(
            col("published_at")
            < timestamp_literal(test_from - settings.post_minutes * MINUTE),
            "train",
        )
        .otherwise("test")
    )
    articles = checkpoint_to_shared_dir(
        with_terms(with_span_totals(news, trades, spans))
        .withColumn("went_up", vwap_rose(col("pre"), col("post")))
        .select(
            "article_id",
            split.alias("data_split"),
            "went_up",
            "terms",
            (tanh(drift) * _DRIFT_SCALE).alias("drift"),
        )
    )
    training_data = articles.where("data_split = 'train'").withColumn(
        "label", col("went_up").cast("double")
    )
    num_examples, num_positive = training_data.agg(
        F.count("*"), count_if("went_up")
    ).first()
    if 0 < num_positive < num_examples:
        stages = [
            build_hashing_tf(training_data, "counts"),
            VectorAssembler(inputCols=["counts", "drift"], outputCol="features"),
            LogisticRegression(
                regParam=0.5 / num_examples**0.5,
                standardization=False,
                maxIter=max_iter,
            ),
        ]
        model = Pipeline(stages=stages).fit(training_data)
        warn_if_not_converged(
            "reaction model", model.stages[-1].summary.totalIterations, max_iter
        )
        articles = model.transform(articles)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((num_positive + 1) / (num_examples + 2))
    return articles.select(
        "article_id", "data_split", "went_up", probability.alias("probability_up")
    )


def _build_volume_features(
    trades: DataFrame, news: DataFrame, minutes: int
) -> DataFrame:
    """Build each bar's `inputs` features from earlier bars and articles, dropping each symbol's first bar."""
    volumes = aggregate_bar_totals(trades, minutes).select(
        "symbol",
        "window_start",
        log1p(greatest("volume", lit(0))).alias("log_volume"),
        log("trade_count").alias("log_count"),
    )
    news_counts = news.groupBy(
        "symbol", bar_start("published_at", minutes).alias("window_start")
    ).count()
    symbol_window = Window.partitionBy("symbol").orderBy("second")

    def rolling_log_news_count(lookback_minutes: int) -> Column:
        count = F.sum("count").over(
            symbol_window.rangeBetween(-60 * lookback_minutes, -1)
        )
        return log1p(coalesce(count, lit(0)))

    def trailing_mean(name: str, frame_start: int) -> Column:
        return avg(name).over(symbol_window.rowsBetween(frame_start, -1))

    def proximity_to(time_of_day) -> Column:
        distance = F.abs(exchange.local_minute("window_start") - time_of_day // MINUTE)
        return col("in_hours") * exp(-distance / 30)

    features = array(
        trailing_mean("log_volume", Window.unboundedPreceding),
        *[
            trailing_mean(name, -num_bars)
            for name in ("log_volume", "log_count")
            for num_bars in (1, 12)
        ],
        log(col("second") - lag("second").over(symbol_window)),
        *["news_15", "news_60", "in_hours"],
        trailing_mean("in_hours", -12),
        proximity_to(exchange.MARKET_OPEN),
        proximity_to(exchange.MARKET_CLOSE),
    )
    return (
        volumes.unionByName(news_counts, allowMissingColumns=True)
        .withColumn("second", unix_seconds("window_start"))
        .withColumns(
            {
                "news_15": rolling_log_news_count(15),
                "news_60": rolling_log_news_count(60),
            }
        )
        .dropna(subset="log_volume")
        .withColumn(
            "in_hours",
            (exchange.session_name("window_start") == "regular").cast("double"),
        )
        .select("symbol", "window_start", "log_volume", features.alias("inputs"))
        .where(col("inputs")[0].isNotNull())
    )


def forecast_bar_volume(
    trades: DataFrame,
    news: DataFrame,
    test_from: datetime,
    minutes: int = DEFAULTS.bar_minutes,
) -> DataFrame:
    """Forecast each bar's log volume by linear regression on recent bars, recent news and time of day."""
    split = when(col("window_start") < timestamp_literal(test_from), "train").otherwise(
        "test"
    )
    bars = checkpoint_to_shared_dir(
        _build_volume_features(trades, news, minutes)
    ).withColumns({"data_split": split, "features": array_to_vector(col("inputs"))})
    training_data = bars.where("data_split = 'train'")
    if training_data.isEmpty():
        bars = bars.withColumn("predicted", col("inputs")[0])
    else:
        regression = LinearRegression(
            labelCol="log_volume",
            predictionCol="predicted",
            solver="normal",
            regParam=1e-3,
        )
        bars = regression.fit(training_data).transform(bars)
    return bars.select(
        "symbol", "window_start", "data_split", "log_volume", "predicted"
    )
