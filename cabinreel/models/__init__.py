"""Statistical models trained on the ratings data."""
