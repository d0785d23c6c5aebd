"""Models trained on recency, frequency and spend, each evaluated on held-out data."""
