"""Models trained on the stored trades and articles."""
