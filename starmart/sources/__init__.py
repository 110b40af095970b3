"""Readers for landed source extracts, and the connector to relational databases."""
