"""Interest calculations for accounts and session balances."""
