"""Anomaly detection on ratings by account, movie and day."""
