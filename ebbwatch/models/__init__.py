"""Spark ML churn models and hyperparameter tuning."""
