"""Command-line interface for loads, streams, reports, audits and models."""
