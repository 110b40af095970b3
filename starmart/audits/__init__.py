"""Data quality audits that report what a load includes, excludes and modifies."""
