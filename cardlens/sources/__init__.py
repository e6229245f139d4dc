"""Readers and writers for input tables, CSV files, result tables, JSON documents and synthetic data."""
