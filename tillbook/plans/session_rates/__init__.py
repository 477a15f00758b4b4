"""Per-session exchange rates and the currency exchanges that use them."""
