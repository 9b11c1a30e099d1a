"""Ledger calculations, implemented as DataFrame transformations."""
