"""Build one labelled row per user from the accounts and the ledger."""
