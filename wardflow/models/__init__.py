"""Deterioration risk models, fitted with MLlib or with Newton's method over Spark aggregates."""
