"""Activation analytics for a consumer wallet, from the raw ledger to published scores."""

__version__ = "0.1.0"
