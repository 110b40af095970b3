"""Warehouse table definitions, storage and catalog registration."""
