"""Staging of dimension members from the source extracts.

Each dimension gets one row per member and extract, with its natural key, its attributes and
``extract_date``. Joins only match rows from the same extract.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import full_name
from starmart.operators.joins import fan_out_join, skew_join
from starmart.runtime import union_all
from starmart.sources.extracts import Sources
from starmart.warehouse import schema
from starmart.warehouse.schema import Dimension

# The two values of customer_type.
INDIVIDUAL = "Individual"
STORE = "Store"


def members(sources: Sources, dimension: Dimension) -> DataFrame:
    """Return a dimension's members for every extract in ``sources``."""
    mapping = _SOURCE_MAPPINGS[dimension]
    enriched = mapping.enrich(sources.table(mapping.table, mapping.kind), sources)
    column_names = (dimension.natural_key, *dimension.attributes)
    return enriched.selectExpr(
        *(f"{mapping.columns.get(name, name)} AS {name}" for name in column_names),
        "extractdate AS extract_date",
    )


def get_source_table_name(dimension: Dimension) -> str:
    """Return the name of a dimension's primary source table."""
    return _SOURCE_MAPPINGS[dimension].table


def build_customer_candidates(sources: Sources) -> DataFrame:
    """Build each customer's candidate rows: one per email and phone combination of its person, and one for its store.

    The customer dimension selects one of these candidates without enumerating them all.
    """
    customers = sources.table("salescustomer")
    individuals = skew_join(
        customers, _read_persons(sources), ["personid", "extractdate"]
    )
    for kind, column in (("email", "email_address"), ("phone", "phone")):
        contacts = (
            _read_contacts(sources)
            .filter(f"kind = '{kind}'")
            .selectExpr("personid", "extractdate", f"contact AS {column}")
        )
        individuals = fan_out_join(individuals, contacts, ["personid", "extractdate"])
    stores = skew_join(customers, _read_stores(sources), ["storeid", "extractdate"])
    common_columns = (
        "extractdate AS extract_date",
        "customerid AS customer_nk",
        "territoryid AS territory_nk",
    )
    candidates = [
        individuals.selectExpr(
            *common_columns,
            f"'{INDIVIDUAL}' AS customer_type",
            "personid AS person_nk",
            "person_name AS customer_name",
            "email_address",
            "phone",
        ),
        stores.selectExpr(
            *common_columns,
            f"'{STORE}' AS customer_type",
            "storeid AS store_nk",
            "store_name AS customer_name",
        ),
    ]
    return union_all(candidates).select(
        "extract_date", "customer_nk", *schema.CUSTOMER.attributes
    )


def count_customer_candidates(sources: Sources) -> DataFrame:
    """Count the total and distinct rows that ``build_customer_candidates`` would produce per customer.

    Multiplies contact counts instead of generating the combinations.
    """
    contacts = _read_contacts(sources)
    counts_per_person = (
        contacts.groupBy(*contacts.columns)
        .count()
        .groupBy("personid", "extractdate")
        .agg(
            *(
                F.expr(f"sum(count) FILTER (WHERE kind = '{kind}') AS {kind}_rows")
                for kind in ("email", "phone")
            ),
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}_values")
                for kind in ("email", "phone")
            ),
        )
        .join(_read_persons(sources), ["personid", "extractdate"], "right")
        .selectExpr(
            "personid",
            "extractdate",
            "greatest(email_rows, 1) * greatest(phone_rows, 1) AS combinations",
            "greatest(email_values, 1) * greatest(phone_values, 1) AS distinct_combinations",
        )
    )
    with_store = skew_join(
        sources.table("salescustomer"),
        _read_stores(sources),
        ["storeid", "extractdate"],
        "left",
    )
    return skew_join(
        with_store, counts_per_person, ["personid", "extractdate"], "left"
    ).selectExpr(
        "customerid AS customer_nk",
        "coalesce(combinations, 0) + if(is_store, 1, 0) AS row_count",
        "coalesce(distinct_combinations, 0) + if(is_store, 1, 0) AS distinct_rows",
    )


def _read_contacts(sources: Sources) -> DataFrame:
    return sources.table("personcontact").withColumnRenamed(
        "businessentityid", "personid"
    )


def _read_persons(sources: Sources) -> DataFrame:
    persons = sources.table("businessentity", "person").withColumn(
        "person_name", full_name("firstname", "lastname")
    )
    return persons.selectExpr(
        "businessentityid AS personid", "extractdate", "person_name"
    )


def _read_stores(sources: Sources) -> DataFrame:
    return sources.table("businessentity", "store").selectExpr(
        "businessentityid AS storeid",
        "extractdate",
        "name AS store_name",
        "true AS is_store",
    )


def _with_hierarchy(products: DataFrame, sources: Sources) -> DataFrame:
    """Add each product's subcategory and category.

    The lookup is deduplicated on the join keys, so the optimizer can drop the join when neither column is used.
    """
    join_keys = ["productsubcategoryid", "extractdate"]
    subcategories = sources.table("codelist", "productsubcategory").selectExpr(
        "codeid AS productsubcategoryid",
        "extractdate",
        "name AS subcategory",
        "parentid",
    )
    categories = sources.table("codelist", "productcategory").selectExpr(
        "codeid AS parentid", "extractdate", "name AS category"
    )
    hierarchy = subcategories.join(
        categories, ["parentid", "extractdate"], "left"
    ).dropDuplicates(join_keys)
    return skew_join(products, hierarchy, join_keys, "left")


def _with_store_or_person(customers: DataFrame, sources: Sources) -> DataFrame:
    """Enrich each customer with its store, falling back to its person's name and minimum email and phone.

    Customers that match neither a store nor a person are dropped.
    """
    contacts = (
        _read_contacts(sources)
        .groupBy("personid", "extractdate")
        .agg(
            F.expr("min(if(kind = 'email', contact, NULL)) AS email_address"),
            F.expr("min(if(kind = 'phone', contact, NULL)) AS phone"),
        )
    )
    persons = _read_persons(sources).join(contacts, ["personid", "extractdate"], "left")
    with_store = skew_join(
        customers, _read_stores(sources), ["storeid", "extractdate"], "left"
    )
    with_store_precedence = with_store.withColumn(
        "personid", F.expr("if(is_store, NULL, personid)")
    )
    enriched = skew_join(
        with_store_precedence, persons, ["personid", "extractdate"], "left"
    )
    return enriched.filter("is_store OR person_name IS NOT NULL")


def _with_person(salespeople: DataFrame, sources: Sources) -> DataFrame:
    person_ids = salespeople.selectExpr("businessentityid AS personid", "extractdate")
    return person_ids.join(_read_persons(sources), ["personid", "extractdate"])


def _passthrough(rows: DataFrame, sources: Sources) -> DataFrame:
    return rows


@dataclass(frozen=True)
class _SourceMapping:
    """Source-to-target mapping for a dimension.

    ``columns`` maps target columns to SQL expressions. Unlisted columns are copied unchanged.
    """

    table: str
    kind: str | None
    columns: dict[str, str]
    enrich: Callable[[DataFrame, Sources], DataFrame] = _passthrough


_SOURCE_MAPPINGS = {
    schema.PRODUCT: _SourceMapping(
        "product",
        None,
        {
            "product_nk": "productid",
            "product_name": "name",
            "product_number": "productnumber",
            "standard_cost": "standardcost",
            "list_price": "listprice",
        },
        _with_hierarchy,
    ),
    schema.CUSTOMER: _SourceMapping(
        "salescustomer",
        None,
        {
            "customer_nk": "customerid",
            "customer_type": f"if(is_store, '{STORE}', '{INDIVIDUAL}')",
            "person_nk": "personid",
            "store_nk": "if(is_store, storeid, NULL)",
            "customer_name": "if(is_store, store_name, person_name)",
            "territory_nk": "territoryid",
        },
        _with_store_or_person,
    ),
    schema.TERRITORY: _SourceMapping(
        "codelist",
        "salesterritory",
        {
            "territory_nk": "codeid",
            "country_region_code": "countryregioncode",
            "territory_group": "territorygroup",
        },
    ),
    schema.EMPLOYEE: _SourceMapping(
        "businessentity",
        "salesperson",
        {"employee_nk": "personid", "employee_name": "person_name"},
        _with_person,
    ),
    schema.STORE: _SourceMapping(
        "businessentity",
        "store",
        {"store_nk": "businessentityid", "store_name": "name"},
    ),
    schema.SHIP_METHOD: _SourceMapping(
        "codelist", "shipmethod", {"ship_method_nk": "codeid"}
    ),
    schema.PROMOTION: _SourceMapping(
        "codelist",
        "specialoffer",
        {
            "promotion_nk": "codeid",
            "description": "name",
            "discount_pct": "discountpct",
            "type": "offertype",
            "category": "offercategory",
        },
    ),
    schema.VENDOR: _SourceMapping(
        "businessentity",
        "vendor",
        {"vendor_nk": "businessentityid", "vendor_name": "name"},
    ),
    schema.CREDIT_CARD: _SourceMapping(
        "creditcard", None, {"credit_card_nk": "creditcardid", "card_type": "cardtype"}
    ),
    schema.LOCATION: _SourceMapping(
        "codelist", "location", {"location_nk": "codeid", "location_name": "name"}
    ),
}
