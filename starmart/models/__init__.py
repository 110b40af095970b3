"""Predictive models trained on order and sales data."""
