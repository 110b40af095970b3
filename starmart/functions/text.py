"""Column helpers for names and contact details. Arguments are column names or SQL expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder used when the first or last name is missing.
UNKNOWN_NAME = "N/A"


def full_name(first_name: str, last_name: str) -> Column:
    """Join the first and last name with a space, or return ``UNKNOWN_NAME`` if either is null."""
    return F.expr(f"coalesce(concat({first_name}, ' ', {last_name}), '{UNKNOWN_NAME}')")


def normalise_contact(contact: str) -> Column:
    """Trim an email address or phone number and lowercase its ASCII letters. Return null if empty."""
    return F.expr(
        f"nullif(translate(trim({contact}), '{ascii_uppercase}', '{ascii_lowercase}'), '')"
    )
