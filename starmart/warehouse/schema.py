"""The star schema: eleven dimensions, three facts, the control table and the quarantine tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from starmart.functions.money import MONEY


@dataclass(frozen=True, kw_only=True, eq=False)
class Table:
    """A table definition: name, column types and constraints.

    ``defaults`` holds SQL expressions for columns missing from the input. ``partition`` is the name of
    the integer partition column, and ``sort_by`` is the sort order within each file.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The first column, which is the primary key of every table in the star schema."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class Dimension(Table):
    """A dimension table with surrogate keys: SCD Type 2 if ``keeps_history`` is true, otherwise Type 1."""

    natural_key: str
    attributes: tuple[str, ...]
    keeps_history: bool


@dataclass(frozen=True, kw_only=True, eq=False)
class Fact(Table):
    """A fact table with measures and foreign keys to the date dimension and ``dimensions``.

    ``line_id`` names the column holding the source row ID, if any. Rows missing a required value are
    routed to the ``quarantine`` table.
    """

    date_keys: tuple[str, ...]
    dimensions: tuple[Dimension, ...]
    line_id: str | None
    quarantine: Table


def define_dimension(
    name: str,
    entity: str,
    attributes: Mapping[str, str],
    *,
    keeps_history: bool = False,
) -> Dimension:
    """Define a dimension with ``<entity>_key``, ``<entity>_nk``, the given attributes and SCD metadata columns."""
    key_columns = {f"{entity}_key": "bigint", f"{entity}_nk": "bigint"}
    if keeps_history:
        scd_columns = {
            "valid_from": "date",
            "valid_to": "date",
            "is_current": "boolean",
        }
    else:
        scd_columns = {"first_loaded": "date"}
    return Dimension(
        name=name,
        columns={**key_columns, **attributes, **scd_columns},
        required=tuple(
            column for column in (*key_columns, *scd_columns) if column != "valid_to"
        ),
        defaults={"is_current": "true"} if keeps_history else {},
        natural_key=f"{entity}_nk",
        attributes=tuple(attributes),
        keeps_history=keeps_history,
    )


_CALENDAR_COLUMNS = {
    "date_key": "int",
    "full_date": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "day": "int",
    "week": "int",
    "day_of_week": "int",
    "is_weekend": "boolean",
}
CALENDAR = Table(
    name="dim_date", columns=_CALENDAR_COLUMNS, required=tuple(_CALENDAR_COLUMNS)
)

PRODUCT = define_dimension(
    "dim_product",
    "product",
    {
        "product_name": "string",
        "product_number": "string",
        "color": "string",
        "size": "string",
        "style": "string",
        "subcategory": "string",
        "category": "string",
        "standard_cost": MONEY,
        "list_price": MONEY,
    },
    keeps_history=True,
)
CUSTOMER = define_dimension(
    "dim_customer",
    "customer",
    {
        "customer_type": "string",
        "person_nk": "bigint",
        "store_nk": "bigint",
        "customer_name": "string",
        "email_address": "string",
        "phone": "string",
        "territory_nk": "bigint",
    },
    keeps_history=True,
)
TERRITORY = define_dimension(
    "dim_territory",
    "territory",
    {"name": "string", "country_region_code": "string", "territory_group": "string"},
)
EMPLOYEE = define_dimension("dim_employee", "employee", {"employee_name": "string"})
STORE = define_dimension("dim_store", "store", {"store_name": "string"})
SHIP_METHOD = define_dimension("dim_shipmethod", "ship_method", {"name": "string"})
PROMOTION = define_dimension(
    "dim_promotion",
    "promotion",
    {
        "description": "string",
        "discount_pct": "decimal(9,6)",
        "type": "string",
        "category": "string",
    },
)
VENDOR = define_dimension("dim_vendor", "vendor", {"vendor_name": "string"})
CREDIT_CARD = define_dimension("dim_creditcard", "credit_card", {"card_type": "string"})
LOCATION = define_dimension("dim_location", "location", {"location_name": "string"})

_AUDIT_COLUMNS = {"load_date": "date", "created_at": "timestamp"}
_QUARANTINE_COLUMNS = {"missing_columns": "array<string>", "load_date": "date"}
_NOW = "current_timestamp()"

SALES = Fact(
    name="fact_sales",
    columns={
        "fact_sales_id": "bigint",
        "order_date_key": "int",
        "due_date_key": "int",
        "ship_date_key": "int",
        "customer_key": "bigint",
        "product_key": "bigint",
        "territory_key": "bigint",
        "employee_key": "bigint",
        "store_key": "bigint",
        "ship_method_key": "bigint",
        "promotion_key": "bigint",
        "credit_card_key": "bigint",
        "sales_order_number": "string",
        "sales_order_line_id": "bigint",
        "order_qty": "int",
        "unit_price": MONEY,
        "unit_price_discount": "decimal(18,6)",
        "line_subtotal": MONEY,
        "tax_amount_alloc": MONEY,
        "freight_amount_alloc": MONEY,
        "total_due_line": MONEY,
        "standard_cost_amount": MONEY,
        "gross_margin_amount": MONEY,
        "shipping_days": "int",
        "on_time_delivery": "boolean",
        **_AUDIT_COLUMNS,
        "order_month": "int",
    },
    required=(
        "fact_sales_id",
        "order_date_key",
        "order_qty",
        "unit_price",
        "unit_price_discount",
        "line_subtotal",
        "tax_amount_alloc",
        "freight_amount_alloc",
        "total_due_line",
        "standard_cost_amount",
        "gross_margin_amount",
        *_AUDIT_COLUMNS,
    ),
    defaults={
        "tax_amount_alloc": "0",
        "freight_amount_alloc": "0",
        "standard_cost_amount": "0",
        "gross_margin_amount": "0",
        "created_at": _NOW,
    },
    partition="order_month",
    sort_by=("order_month", "order_date_key", "fact_sales_id"),
    date_keys=("order_date_key", "due_date_key", "ship_date_key"),
    dimensions=(
        CUSTOMER,
        PRODUCT,
        TERRITORY,
        EMPLOYEE,
        STORE,
        SHIP_METHOD,
        PROMOTION,
        CREDIT_CARD,
    ),
    line_id="sales_order_line_id",
    quarantine=Table(
        name="quarantine_sales",
        columns={
            "sales_order_line_id": "bigint",
            "sales_order_id": "bigint",
            "order_date_key": "int",
            "product_nk": "bigint",
            "order_qty": "int",
            "unit_price": MONEY,
            "unit_price_discount": "decimal(18,6)",
            **_QUARANTINE_COLUMNS,
        },
    ),
)

PURCHASES = Fact(
    name="fact_purchases",
    columns={
        "fact_purchases_id": "bigint",
        "order_date_key": "int",
        "vendor_key": "bigint",
        "product_key": "bigint",
        "location_key": "bigint",
        "purchase_order_number": "string",
        "purchase_order_line_id": "bigint",
        "order_qty": "int",
        "unit_price": MONEY,
        "line_total": MONEY,
        **_AUDIT_COLUMNS,
    },
    required=(
        "fact_purchases_id",
        "order_date_key",
        "order_qty",
        "unit_price",
        "line_total",
        *_AUDIT_COLUMNS,
    ),
    defaults={"created_at": _NOW},
    sort_by=("order_date_key", "fact_purchases_id"),
    date_keys=("order_date_key",),
    dimensions=(VENDOR, PRODUCT, LOCATION),
    line_id="purchase_order_line_id",
    quarantine=Table(
        name="quarantine_purchases",
        columns={
            "purchase_order_line_id": "bigint",
            "purchase_order_number": "string",
            "order_date_key": "int",
            "product_nk": "bigint",
            "order_qty": "int",
            "unit_price": MONEY,
            **_QUARANTINE_COLUMNS,
        },
    ),
)

INVENTORY = Fact(
    name="fact_inventory_snapshot",
    columns={
        "fact_inventory_snapshot_id": "bigint",
        "snapshot_date_key": "int",
        "product_key": "bigint",
        "location_key": "bigint",
        "source_product_id": "bigint",
        "source_location_id": "bigint",
        "quantity_on_hand": "int",
        **_AUDIT_COLUMNS,
    },
    required=(
        "fact_inventory_snapshot_id",
        "snapshot_date_key",
        "quantity_on_hand",
        *_AUDIT_COLUMNS,
    ),
    defaults={"created_at": _NOW},
    partition="snapshot_date_key",
    date_keys=("snapshot_date_key",),
    dimensions=(PRODUCT, LOCATION),
    line_id=None,
    quarantine=Table(
        name="quarantine_inventory",
        columns={
            "snapshot_date_key": "int",
            "product_nk": "bigint",
            "location_nk": "bigint",
            **_QUARANTINE_COLUMNS,
        },
        partition="snapshot_date_key",
    ),
)

RUN_CONTROL = Table(
    name="etl_run_control",
    columns={
        "pipeline_name": "string",
        "last_watermark_value": "string",
        "updated_at": "timestamp",
    },
    required=("pipeline_name", "updated_at"),
    defaults={"updated_at": _NOW},
)

DIMENSIONS = (
    PRODUCT,
    CUSTOMER,
    TERRITORY,
    EMPLOYEE,
    STORE,
    SHIP_METHOD,
    PROMOTION,
    VENDOR,
    CREDIT_CARD,
    LOCATION,
)
FACTS = (SALES, PURCHASES, INVENTORY)
TABLES = (CALENDAR, *DIMENSIONS, *FACTS, RUN_CONTROL)
