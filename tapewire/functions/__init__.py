"""Column expressions for exact decimal arithmetic, dates and times, and JSON access."""
