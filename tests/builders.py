"""Builders for small test source tables. Columns omitted from a row default to null."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.schemas import SOURCE_COLUMNS

JANUARY = date(2011, 1, 31)
FEBRUARY = date(2011, 2, 28)
MARCH = date(2011, 3, 31)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(9,6)": pa.decimal128(9, 6),
}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file. Decimals and timestamps may be passed as strings."""
    columns = SOURCE_COLUMNS[table]
    assert all(set(row) <= set(columns) for row in rows)
    arrays = {
        name: pa.array(
            [_coerce_value(row.get(name), dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for name, dtype in columns.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to a directory and return its path. Omitted tables are empty."""
    assert set(tables) <= set(SOURCE_COLUMNS)
    for table in SOURCE_COLUMNS:
        write_table(source_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(source_dir)


def make_sales_line(line_id: int, order_id: int = 1, **overrides) -> dict:
    """Build a sales line, defaulting to one unit of product 1 at price 10, landed in January."""
    defaults = {
        "productid": 1,
        "orderqty": 1,
        "unitprice": 10,
        "unitpricediscount": 0,
        "landedat": "2011-01-10",
    }
    return {
        "salesorderdetailid": line_id,
        "salesorderid": order_id,
        **defaults,
        **overrides,
    }


def make_order(order_id: int = 1, **overrides) -> dict:
    """Build a sales order, defaulting to customer 1 and a January order date."""
    defaults = {
        "salesordernumber": f"SO{order_id}",
        "orderdate": "2011-01-10",
        "customerid": 1,
    }
    return {"salesorderid": order_id, **defaults, **overrides}


def make_purchase_line(line_id: int, order_id: int = 1, **overrides) -> dict:
    """Build a purchase line, defaulting to one unit of product 1 at price 10, landed in January."""
    defaults = {
        "productid": 1,
        "orderqty": 1,
        "unitprice": 10,
        "landedat": "2011-01-10",
    }
    return {
        "purchaseorderdetailid": line_id,
        "purchaseorderid": order_id,
        **defaults,
        **overrides,
    }


def stock(product_id: int, location_id: int, quantity: int | None) -> dict:
    return {"productid": product_id, "locationid": location_id, "quantity": quantity}


def make_code(kind: str, code_id: int, name: str | None = None, **values) -> dict:
    return {"kind": kind, "codeid": code_id, "name": name, **values}


def make_entity(kind: str, entity_id: int, **values) -> dict:
    return {"kind": kind, "businessentityid": entity_id, **values}


def make_extract(extract_dates: date | list[date], *rows: dict) -> list[dict]:
    """Return a copy of each row for each extract date, with ``extractdate`` set."""
    return [
        {**row, "extractdate": day}
        for day in (
            [extract_dates] if isinstance(extract_dates, date) else extract_dates
        )
        for row in rows
    ]


def _coerce_value(value, dtype: str):
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype == "timestamp_ntz":
        return datetime.fromisoformat(value)
    return value
