"""Data quality audits for the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalise_contact
from starmart.operators.components import connected_components
from starmart.operators.joins import skew_join
from starmart.runtime import checkpoint, union_all
from starmart.sources.extracts import Sources
from starmart.sources.schemas import SOURCE_COLUMNS

# Extract table -> SQL expression for a row's entity type.
_ENTITIES = {
    "product": "'product'",
    "salescustomer": "'customer'",
    "creditcard": "'creditcard'",
    "businessentity": "kind",
    "codelist": "kind",
}


def count_source_nulls(sources: Sources) -> DataFrame:
    """Count rows and nulls per source table and column, in one scan per table. Raises on a schema mismatch."""
    sources.verify()

    def profile_table(table: str) -> DataFrame:
        null_counts_sql = ", ".join(
            f"'{name}', count(*) - count({name})" for name in SOURCE_COLUMNS[table]
        )
        return sources.table(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"map({null_counts_sql}) AS nulls",
        )

    stats = union_all(map(profile_table, SOURCE_COLUMNS)).selectExpr(
        "*", "explode(nulls) AS (column_name, null_count)"
    )
    return stats.select("table_name", "column_name", "row_count", "null_count")


def vanished_members(sources: Sources, run_date: date) -> DataFrame:
    """Detect source deletes: members present in earlier extracts but missing on ``run_date``.

    These members remain current in the dimensions.
    """
    history = sources.between(None, run_date)
    key_history = union_all(
        history.table(table).selectExpr(
            f"'{table}' AS source_table",
            f"{entity} AS entity",
            f"{next(iter(SOURCE_COLUMNS[table]))} AS natural_key",
            "extractdate",
        )
        for table, entity in _ENTITIES.items()
    )
    return (
        key_history.groupBy("source_table", "entity", "natural_key")
        .agg(
            F.min("extractdate").alias("first_seen"),
            F.max("extractdate").alias("last_seen"),
            F.count("*").alias("extract_count"),
        )
        .filter(F.col("last_seen") < F.lit(run_date))
    )


def duplicate_customers(sources: Sources, run_date: date) -> DataFrame:
    """Group customers that share a person, email address or phone number, directly or transitively.

    ``group_id`` is the group's smallest customer id. Nodes that share a value are linked only to the
    smallest of them, so a placeholder value shared by millions adds just one edge per node.
    """
    extract = sources.on(run_date)
    customers = (
        extract.table("salescustomer")
        .filter("personid IS NOT NULL")
        .select("customerid", "personid")
    )
    persons = checkpoint(
        customers.groupBy("personid").agg(
            F.min("customerid").alias("node"), F.count("*").alias("customer_count")
        )
    )
    contacts = extract.table("personcontact").select(
        F.col("businessentityid").alias("personid"),
        "kind",
        normalise_contact("contact").alias("contact"),
    )
    contact_nodes = skew_join(
        contacts.filter("contact IS NOT NULL"), persons, "personid"
    )
    shared_contacts = (
        contact_nodes.groupBy("contact", "kind")
        .agg(F.min("node").alias("first_holder"), F.max("node").alias("last_holder"))
        .filter("first_holder < last_holder")
    )
    components = connected_components(
        skew_join(contact_nodes, shared_contacts, ["contact", "kind"]).select(
            "node", "first_holder"
        )
    )
    person_groups = persons.join(components, "node", "left").selectExpr(
        "personid", "customer_count", "coalesce(root, node) AS group_id"
    )
    group_sizes = person_groups.groupBy("group_id").agg(
        F.sum("customer_count").alias("group_size")
    )
    customer_groups = skew_join(
        customers, skew_join(person_groups, group_sizes, "group_id"), "personid"
    )
    return customer_groups.selectExpr(
        "customerid AS customer_nk", "group_id", "group_size"
    )
