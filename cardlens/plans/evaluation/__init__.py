"""Evaluation of deployed models using their logged scores."""
