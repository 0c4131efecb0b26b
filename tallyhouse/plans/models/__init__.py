"""Spark ML models trained on the books."""
