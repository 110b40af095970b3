"""Declared columns and types of the twelve landed source tables."""

from __future__ import annotations

from starmart.functions.money import MONEY

ID = "bigint"
TEXT = "string"
TIMESTAMP_NTZ = "timestamp_ntz"

SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "salesorderdetail": {
        "salesorderdetailid": ID,
        "salesorderid": ID,
        "productid": ID,
        "orderqty": "int",
        "unitprice": MONEY,
        "unitpricediscount": "decimal(18,6)",
        "linetotal": MONEY,
        "landedat": TIMESTAMP_NTZ,
    },
    "salesorderheader": {
        "salesorderid": ID,
        "salesordernumber": TEXT,
        "orderdate": TIMESTAMP_NTZ,
        "duedate": TIMESTAMP_NTZ,
        "shipdate": TIMESTAMP_NTZ,
        "customerid": ID,
        "salespersonid": ID,
        "territoryid": ID,
        "shipmethodid": ID,
        "creditcardid": ID,
        "subtotal": MONEY,
        "taxamt": MONEY,
        "freight": MONEY,
    },
    "purchaseorderdetail": {
        "purchaseorderdetailid": ID,
        "purchaseorderid": ID,
        "productid": ID,
        "orderqty": "int",
        "unitprice": MONEY,
        "landedat": TIMESTAMP_NTZ,
    },
    "purchaseorderheader": {
        "purchaseorderid": ID,
        "orderdate": TIMESTAMP_NTZ,
        "vendorid": ID,
    },
    "product": {
        "productid": ID,
        "name": TEXT,
        "productnumber": TEXT,
        "color": TEXT,
        "size": TEXT,
        "style": TEXT,
        "productsubcategoryid": ID,
        "standardcost": MONEY,
        "listprice": MONEY,
        "discontinueddate": TIMESTAMP_NTZ,
        "extractdate": "date",
    },
    "productinventory": {
        "productid": ID,
        "locationid": ID,
        "quantity": "int",
        "extractdate": "date",
    },
    "specialofferproduct": {"specialofferid": ID, "productid": ID},
    "salescustomer": {
        "customerid": ID,
        "personid": ID,
        "storeid": ID,
        "territoryid": ID,
        "extractdate": "date",
    },
    "businessentity": {
        "businessentityid": ID,
        "kind": TEXT,
        "firstname": TEXT,
        "lastname": TEXT,
        "name": TEXT,
        "extractdate": "date",
    },
    "personcontact": {
        "businessentityid": ID,
        "kind": TEXT,
        "contact": TEXT,
        "extractdate": "date",
    },
    "creditcard": {"creditcardid": ID, "cardtype": TEXT, "extractdate": "date"},
    "codelist": {
        "codeid": ID,
        "kind": TEXT,
        "name": TEXT,
        "parentid": ID,
        "countryregioncode": TEXT,
        "territorygroup": TEXT,
        "discountpct": "decimal(9,6)",
        "offertype": TEXT,
        "offercategory": TEXT,
        "extractdate": "date",
    },
}


def get_source_schema(table: str) -> str:
    """Return a source table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SOURCE_COLUMNS[table].items())
