"""Tapewire: ingestion, curation and analysis of stock trades and company news on Spark."""

from tapewire.config import Settings
from tapewire.session import build_session
from tapewire.sources.dataset import Dataset
from tapewire.sources.warehouse import Warehouse

__all__ = ["Dataset", "Settings", "Warehouse", "build_session"]
