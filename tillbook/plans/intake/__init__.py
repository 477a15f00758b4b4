"""Validation and cleaning of raw input data."""
