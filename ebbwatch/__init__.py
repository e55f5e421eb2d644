"""Churn labels, features, models and campaign economics for monthly customer snapshots."""

__version__ = "0.1.0"
