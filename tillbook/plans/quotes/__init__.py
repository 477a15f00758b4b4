"""The bank-wide quote feed: current rates, their history, and market statistics."""
