"""Structured Streaming jobs. Each returns a writer for `lifecycle.drain` or `run_until_stopped`."""
