"""Tests for the models: held-out accuracy, look-ahead leakage and behaviour with little training data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tapewire import Dataset, Warehouse
from tapewire.functions.times import timestamp_literal
from tapewire.models import activity, articles, forecasts
from tapewire.models.text import TextClassifier
from tapewire.plans import sentiment
from tapewire.queries import models
from tapewire.queries.moments import TEST_FROM
from tapewire.queries.shared_sql import NEWS, TRADES, windows
from tests.compare import assert_matches_sql, assert_rows, collect_records
from tests.rows import article, at, read_export, table, trade

pytestmark = pytest.mark.concurrent

SPLIT_EXPR = "if(published_at < '2025-03-10', 'train', 'test')"


def held_out(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["data_split"] == "test"]


def test_sentiment(spark, folder, exports):
    scored_df = models.news_sentiment(spark, folder)
    expected_sql = f"""
        WITH {NEWS}, agreed AS (
            SELECT article_id, any_value(sentiment) AS label FROM news_labels
            WHERE sentiment IN ('positive', 'neutral', 'negative')
            GROUP BY ALL HAVING count(DISTINCT sentiment) = 1)
        SELECT article_id, if(label IS NULL, 'unlabelled', {SPLIT_EXPR}) AS data_split, label
        FROM news LEFT JOIN agreed USING (article_id)"""
    assert_matches_sql(
        scored_df.select("article_id", "data_split", "label"), folder, expected_sql
    )
    rows = collect_records(scored_df)
    assert all(
        row["sentiment"] in articles.SENTIMENTS and 0 <= row["confidence"] <= 1
        for row in rows
    )
    if folder == exports.get("sample"):
        assert (
            np.mean([row["sentiment"] == row["label"] for row in held_out(rows)]) > 0.7
        )


def test_saved_sentiment_model_scores_only_new_articles(spark):
    headlines = [
        "great gains",
        "great gains again",
        "heavy losses",
        "heavy losses again",
        "losses",
        "gains",
    ]
    news_df = table(
        spark,
        "raw_news",
        [article(n, "A", "10:00", headline) for n, headline in enumerate(headlines)],
    )
    labels = [
        {"article_id": n, "sentiment": "positive" if n < 2 else "negative"}
        for n in range(4)
    ]
    initial_warehouse = Warehouse.scratch(spark, news=news_df.where("id < 4"))
    model_path = f"{initial_warehouse.root}/model"
    sentiment.score_new_articles(
        initial_warehouse,
        sentiment.train_sentiment(
            initial_warehouse,
            table(spark, "news_labels", labels),
            at("11:00"),
            model_path,
        ),
    )
    updated_warehouse = Warehouse(spark, initial_warehouse.root, news=news_df)
    sentiment.score_new_articles(updated_warehouse, TextClassifier.load(model_path))
    expected = ["positive", "positive", "negative", "negative", "negative", "positive"]
    assert_rows(
        updated_warehouse.news_sentiment.read().select("article_id", "sentiment"),
        list(enumerate(expected)),
    )


def test_category_fill(spark, folder, exports):
    filled_df = models.news_category_fill(spark, folder)
    expected_sql = f"""
        WITH {NEWS}
        SELECT article_id, if(category <> '', {SPLIT_EXPR}, 'missing') AS data_split, category FROM news"""
    assert_matches_sql(
        filled_df.select("article_id", "data_split", "category"), folder, expected_sql
    )
    rows = collect_records(filled_df)
    train_categories = {row["category"] for row in rows if row["data_split"] == "train"}
    assert all(row["predicted_category"] in train_categories for row in rows)
    assert all(
        row["filled_category"] == (row["category"] or row["predicted_category"])
        for row in rows
    )
    if folder == exports.get("sample"):
        assert (
            np.mean(
                [row["predicted_category"] == row["category"] for row in held_out(rows)]
            )
            > 0.75
        )


@pytest.mark.parametrize("category", [None, "only"])
def test_category_fill_with_zero_or_one_training_example(spark, category):
    news_df = table(
        spark,
        "raw_news",
        [article(1, "A", "10:00", "!", category=category), article(2, "A", "10:00")],
    )
    assert_rows(
        articles.fill_categories(news_df, at("11:00")).select("filled_category"),
        [(category,)] * 2,
    )


def test_reaction_direction(spark, folder, exports):
    predictions_df = models.reaction_direction_model(spark, folder)
    expected_sql = f"""
        WITH {TRADES}, {NEWS}
        SELECT article_id, CASE WHEN went_up IS NULL THEN 'unlabelled'
            WHEN published_at + INTERVAL 1 HOUR < '2025-03-10' THEN 'train' ELSE 'test' END AS data_split,
            went_up
        FROM (
            SELECT *, CASE WHEN sign(pre_pv) * sign(pre_v) > 0 AND sign(post_pv) * sign(post_v) > 0
                THEN abs(post_pv * pre_v) > abs(pre_pv * post_v) END AS went_up
            FROM {windows()})"""
    assert_matches_sql(predictions_df.drop("probability_up"), folder, expected_sql)
    rows = collect_records(predictions_df)
    assert all(0 <= row["probability_up"] <= 1 for row in rows)
    if folder == exports.get("sample"):
        up_scores, down_scores = (
            [row["probability_up"] for row in held_out(rows) if row["went_up"] is label]
            for label in (True, False)
        )
        assert np.greater.outer(up_scores, down_scores).mean() > 0.7


def test_volume_forecast(spark, folder, exports):
    forecast_df = models.bar_volume_forecast(spark, folder)
    expected_sql = f"""
        WITH {TRADES}
        SELECT symbol, window_start, if(window_start < '2025-03-10', 'train', 'test') AS data_split,
            ln(1 + greatest(sum(volume), 0)) AS log_volume
        FROM trades GROUP BY symbol, window_start
        QUALIFY window_start > min(window_start) OVER (PARTITION BY symbol)"""
    assert_matches_sql(forecast_df.drop("predicted"), folder, expected_sql)
    bars_pdf = forecast_df.toPandas().sort_values(["symbol", "window_start"])
    assert np.isfinite(bars_pdf.predicted.astype(float)).all()
    if folder == exports.get("sample"):
        is_test = bars_pdf.data_split == "test"
        predictions = (
            bars_pdf.predicted,
            bars_pdf.log_volume[~is_test].mean(),
            bars_pdf.groupby("symbol").log_volume.shift(),
        )
        model_mse, *baseline_mses = (
            ((prediction - bars_pdf.log_volume)[is_test] ** 2).mean()
            for prediction in predictions
        )
        assert model_mse < 0.9 * min(baseline_mses)


def test_predictions_have_no_lookahead_leakage(spark, exports):
    dataset = Dataset(spark, exports["sample"])
    publication_times = sorted(
        row["published_at"] for row in read_export(exports["sample"], "raw_news")
    )
    cutoff = next(time for time in publication_times if time > at("2025-03-11 15:00"))
    bar_start = cutoff.replace(minute=cutoff.minute // 5 * 5, second=0)

    def perturb_future_trades(since):
        is_future = col("trade_timestamp") >= timestamp_literal(since)
        return dataset.trades.withColumns(
            {
                name: when(is_future, 7).otherwise(col(name))
                for name in ("price", "volume")
            }
        )

    def predict_probabilities(trades_df, news_df):
        published_df = dataset.news.where(
            col("published_at") <= timestamp_literal(cutoff)
        )
        scored_df = forecasts.predict_reaction_direction(
            news_df, trades_df, TEST_FROM
        ).join(published_df, "article_id")
        return scored_df.select("article_id", "probability_up")

    def predict_volumes(trades_df, news_df):
        forecast_df = forecasts.forecast_bar_volume(
            trades_df, news_df, TEST_FROM
        ).select("symbol", "window_start", "predicted")
        return forecast_df.where(col("window_start") <= timestamp_literal(bar_start))

    published_at = col("published_at")
    for predict, trades_df, news_df in (
        (
            predict_probabilities,
            perturb_future_trades(cutoff),
            dataset.news.where(published_at <= timestamp_literal(cutoff)),
        ),
        (
            predict_volumes,
            perturb_future_trades(bar_start),
            dataset.news.where(published_at < timestamp_literal(bar_start)),
        ),
    ):
        expected, actual = (
            {row[:-1]: row[-1] for row in predict(*input_dfs).collect()}
            for input_dfs in ((dataset.trades, dataset.news), (trades_df, news_df))
        )
        assert actual == pytest.approx(expected, abs=1e-6)


def test_activity_clusters(spark, folder):
    hourly_counts = defaultdict(Counter)
    for row in read_export(folder, "raw_trades"):
        local_time = (
            row["trade_timestamp"]
            .replace(tzinfo=UTC)
            .astimezone(ZoneInfo("America/New_York"))
        )
        hourly_counts[row["symbol"]][local_time.hour] += 1
    active_symbols = sorted(
        symbol for symbol, counts in hourly_counts.items() if counts.total() >= 100
    )
    rows = collect_records(
        models.symbol_activity_clusters(spark, folder).orderBy("symbol")
    )
    assert [(row["symbol"], row["trade_count"]) for row in rows] == [
        (s, hourly_counts[s].total()) for s in active_symbols
    ]
    if not active_symbols:
        return
    profiles = np.array(
        [
            [hourly_counts[s][hour] / hourly_counts[s].total() for hour in range(24)]
            for s in active_symbols
        ]
    )

    def get_centroid_distances(labels: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            profiles - [profiles[labels == label].mean(axis=0) for label in labels],
            axis=1,
        )

    pairwise_distances = np.linalg.norm(profiles[:, None] - profiles, axis=2)
    seeds = [0]
    for _ in range(3):
        seeds.append(pairwise_distances[:, seeds].min(axis=1).argmax())
    cluster_ids = np.array([row["cluster_id"] for row in rows])
    assert set(cluster_ids) == set(range(4))
    assert [row["distance"] for row in rows] == pytest.approx(
        get_centroid_distances(cluster_ids)
    )
    assert (get_centroid_distances(cluster_ids) ** 2).sum() <= (
        get_centroid_distances(pairwise_distances[:, seeds].argmin(axis=1)) ** 2
    ).sum() + 1e-12


def test_equal_profiles_share_a_cluster(spark):
    trade_times = {"A": "15:00", "B": "15:30", "C": "18:00"}
    trades_df = table(
        spark,
        "raw_trades",
        [trade(ord(s), s, time, 1, 1) for s, time in trade_times.items()],
    )
    assert_rows(
        activity.cluster_by_activity(trades_df, 4, 1),
        [("A", 1, 0, 0.0), ("B", 1, 0, 0.0), ("C", 1, 1, 0.0)],
    )


def test_every_bar_gets_an_anomaly_score(spark, folder):
    scored_df = models.bar_anomaly_model(spark, folder)
    expected_sql = f"WITH {TRADES} SELECT DISTINCT symbol, window_start FROM trades"
    assert_matches_sql(scored_df.select("symbol", "window_start"), folder, expected_sql)
    assert all(
        math.isfinite(row["anomaly_score"]) for row in collect_records(scored_df)
    )


def test_detects_injected_bar_anomalies(spark):
    rng, rows = random.Random(1), []
    for bar_index in range(280):
        for trade_index in range(rng.randint(4, 8)):
            price = (
                100
                + rng.randint(-5, 5) / 100
                + (3 * trade_index if bar_index == 200 else 0)
            )
            volume = rng.randint(80, 120) * (500 if bar_index == 100 else 1)
            time = at("00:00") + timedelta(minutes=5 * bar_index, seconds=trade_index)
            rows.append(trade(len(rows), "A", time, round(price, 2), volume))
    anomalies = collect_records(
        activity.score_bar_anomalies(table(spark, "raw_trades", rows)).where(
            "is_anomaly"
        )
    )
    assert {
        (row["window_start"], row["main_factor"] == "volume") for row in anomalies
    } == {
        (at("08:20"), True),
        (at("16:40"), False),
    }


def test_topics_cover_every_article(spark, folder):
    topics = collect_records(models.news_topics(spark, folder))
    assert sum(row["articles"] for row in topics) == len(
        read_export(folder, "raw_news")
    )
    assert all(row["rises"] <= row["measured"] <= row["articles"] for row in topics)


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(2)
    vocabularies = [
        [f"{prefix}{letter}" for letter in "abcdefghijklmnopqrst"]
        for prefix in ("court", "merger", "launch")
    ]
    news = [
        article(n, "A", "10:00", " ".join(rng.sample(vocabularies[n % 3], 5)))
        for n in range(300)
    ]
    assignments = collect_records(
        articles.with_topics(table(spark, "raw_news", news), 3)
    )
    top_pairs = Counter(
        (row["id"] % 3, row["topic_id"]) for row in assignments
    ).most_common(3)
    assert len({topic for (_, topic), _ in top_pairs}) == 3
    assert sum(count for _, count in top_pairs) > 270


def test_rare_term_determines_category_in_large_vocabulary(spark):
    def encode_as_letters(number: int) -> str:
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    shared_summary = " ".join(map(encode_as_letters, range(70_000)))
    train_rows = [
        article(n, "A", "10:00", headline, summary=shared_summary, category=category)
        for n, (headline, category) in enumerate([("walrus", "one"), ("zebra", "two")])
    ]
    news_df = table(
        spark,
        "raw_news",
        [
            *train_rows,
            article(8, "A", "10:00", "walrus"),
            article(9, "A", "10:00", "zebra"),
        ],
    )
    filled_df = articles.fill_categories(news_df, at("11:00")).where(
        "data_split = 'missing'"
    )
    assert_rows(
        filled_df.select("article_id", "filled_category"), [(8, "one"), (9, "two")]
    )


def test_large_topics_retain_distinctive_top_terms(spark):
    headlines = ["earnings profit quarter", "court judge lawsuit", "bid merger offer"]
    rows = [
        article(n, "A", "10:00", headlines[n % 3], summary="company") for n in range(60)
    ]
    assignments = collect_records(
        articles.with_topics(table(spark, "raw_news", rows), 3)
    )
    assert all(
        row["top_terms"] == [*row["headline"].split(), "company"] for row in assignments
    )
