"""Models trained on historical data to identify which idle accounts to retain."""
