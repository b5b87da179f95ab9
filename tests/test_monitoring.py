"""Tests for warnings logged by checks and models."""

from __future__ import annotations

import logging

from tapewire import Dataset
from tapewire.models import articles
from tests.rows import at


def test_topic_model_warns_when_not_converged(spark, exports, caplog):
    with caplog.at_level(logging.WARNING, "tapewire"):
        articles.with_topics(Dataset(spark, exports["awkward"]).news, 3, most_steps=1)
    assert "had not converged" in caplog.text
