"""Transformations from source tables to dimension members and fact rows. This package performs no writes."""
