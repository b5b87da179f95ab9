"""Queries for market-adjusted returns, betas, correlations and peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewire import Dataset
from tapewire.operators import market
from tapewire.operators.bars import filter_positive_prices


def market_adjusted_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the abnormal return (symbol minus market) over the hour after each article."""
    dataset = Dataset(spark, data_dir)
    return market.compute_adjusted_reactions(dataset.news, dataset.trades)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta."""
    return market.compute_betas(
        market.compute_interval_returns(Dataset(spark, data_dir).trades)
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations between symbols."""
    return market.compute_correlations(
        market.compute_interval_returns(Dataset(spark, data_dir).trades)
    )


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are connected through their most correlated peers."""
    trades = Dataset(spark, data_dir).trades
    top_correlations = market.compute_correlations(
        market.compute_interval_returns(trades), closest_only=True
    )
    return market.find_peer_groups(
        filter_positive_prices(trades).select("symbol").distinct(), top_correlations
    )
