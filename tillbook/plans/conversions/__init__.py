"""Pricing and currency flow reports for conversion requests."""
