"""Fraud detection on card authorizations."""
