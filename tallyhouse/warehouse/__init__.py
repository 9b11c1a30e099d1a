"""Warehouse table storage and audit logging."""
