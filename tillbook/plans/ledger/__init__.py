"""Session replay, ledger maintenance and balance reports."""
