"""Spark ML models that estimate values missing from the inventory."""
