"""Idempotent batch jobs that read and maintain the warehouse tables."""
