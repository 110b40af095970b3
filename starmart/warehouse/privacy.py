"""Define PII columns and redact them for people who have requested erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import CUSTOMER, EMPLOYEE, Dimension, Table

ERASED_PERSONS = Table(name="erased_persons", columns={"person_nk": "bigint"})

# Maps each dimension to its person key column and its PII columns.
PII_COLUMNS = {
    CUSTOMER: ("person_nk", ("customer_name", "email_address", "phone")),
    EMPLOYEE: ("employee_nk", ("employee_name",)),
}


def with_erased_flag(
    df: DataFrame, warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Add a boolean ``erased`` column indicating whether the person has requested erasure."""
    person_key, _ = PII_COLUMNS[dimension]
    erasure_requests_df = warehouse.read(ERASED_PERSONS).toDF(person_key)
    return lookup(df, erasure_requests_df, person_key, "true AS erased").fillna(
        False, "erased"
    )


def redact_erased_pii(
    df: DataFrame, warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Null out the names and contact details of erased persons in stored or incoming dimension rows."""
    if dimension not in PII_COLUMNS or not warehouse.table(ERASED_PERSONS).folders:
        return df
    redacted_columns = {
        name: F.expr(f"if(erased, NULL, {name})") for name in PII_COLUMNS[dimension][1]
    }
    return (
        with_erased_flag(df, warehouse, dimension)
        .withColumns(redacted_columns)
        .select(df.columns)
    )
