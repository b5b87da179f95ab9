"""Default timestamps for the built-in queries."""

from datetime import UTC, datetime

AS_OF = datetime(2025, 3, 12, 18, tzinfo=UTC)
HOURLY_RUNS = (datetime(2025, 3, 12, 17, tzinfo=UTC), AS_OF)
MIDNIGHT_RUNS = (datetime(2025, 3, 12, tzinfo=UTC), datetime(2025, 3, 13, tzinfo=UTC))
# The second run's lookback cutoffs are not aligned to bar or day boundaries.
UNEVEN_RUNS = (
    datetime(2025, 3, 12, 15, 40, tzinfo=UTC),
    datetime(2025, 3, 12, 17, 32, 30, tzinfo=UTC),
)
HEALTH_CHECKS = (
    datetime(2025, 3, 12, 17, 5, tzinfo=UTC),
    AS_OF,
    datetime(2025, 3, 12, 18, 15, tzinfo=UTC),
)
# Train/test split: models are trained on data before this time and tested on the rest.
TEST_FROM = datetime(2025, 3, 10, tzinfo=UTC)
