"""Settings shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

# Maps each integer-valued environment variable to its `Settings` field.
_NUMERIC_ENV_VARS = {
    "FLUSH_INTERVAL": "flush_seconds",
    "SUMMARY_WINDOW_MINUTES": "bar_minutes",
    "PRE_WINDOW_MINUTES": "pre_minutes",
    "POST_WINDOW_MINUTES": "post_minutes",
    "STALE_THRESHOLD_MINUTES": "stale_minutes",
}


@dataclass(frozen=True)
class Settings:
    """Window sizes, lookbacks and thresholds for ingestion and curation.

    `align_cutoff` rounds a refresh's cutoff down to the start of its bar or day, so that a
    partial aggregate never overwrites a complete one. `require_complete` keeps an article pending
    until its post-publication window has closed and one more flush interval has elapsed.
    """

    symbols: tuple[str, ...] = ("AAPL", "MSFT", "AMZN")
    flush_seconds: int = 60
    bar_minutes: int = 5
    pre_minutes: int = 15
    post_minutes: int = 60
    stale_minutes: int = 10
    poll_lookback_days: int = 2
    bar_lookback: timedelta = timedelta(hours=2)
    daily_lookback: timedelta = timedelta(days=2)
    trade_freshness: timedelta = timedelta(days=1)
    news_freshness: timedelta = timedelta(days=2)
    align_cutoff: bool = True
    require_complete: bool = False

    def __post_init__(self) -> None:
        for name in ("flush_seconds", "bar_minutes", "stale_minutes"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        for name in ("pre_minutes", "post_minutes", "poll_lookback_days"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def flush_interval(self) -> timedelta:
        return timedelta(seconds=self.flush_seconds)

    @property
    def window_settles_after(self) -> timedelta:
        """The delay after publication until all on-time trades in an article's window are stored."""
        return timedelta(minutes=self.post_minutes) + self.flush_interval

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> Settings:
        """Load settings from environment variables, using defaults for any that are unset.

        `TRADE_SYMBOLS` is split on commas without trimming whitespace.
        """
        overrides: dict = {
            name: int(environment[env_var])
            for env_var, name in _NUMERIC_ENV_VARS.items()
            if env_var in environment
        }
        if "TRADE_SYMBOLS" in environment:
            overrides["symbols"] = tuple(environment["TRADE_SYMBOLS"].split(","))
        return cls(**overrides)


DEFAULTS = Settings()
