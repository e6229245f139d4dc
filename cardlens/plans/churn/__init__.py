"""Churn prediction for card members."""
