"""Data sources and sinks: exports, tables, archives, feeds and databases."""
