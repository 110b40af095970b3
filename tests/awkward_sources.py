"""Generate a small random source database with the edge cases its constraints allow.

The data includes zero, negative and above-2**53 IDs, nulls in all nullable columns, rounding ties,
timestamps at day boundaries, unscheduled extracts, and rows dated after the last run.
All names, addresses and phone numbers are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

from starmart.queries.periods import RUN_DATES

IDS = [-(2**40), -1, *range(12), 2**53 + 1, 2**62]
CODES = [-1, 0, 1, 2, 3]
UNKNOWN_ID = 99
TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    'it\'s "x",\ny',
    "N/A",
]
CONTACTS = [
    "",
    " ",
    "x@example.com",
    " X@EXAMPLE.COM ",
    "x@example.com\t",
    "\u00c9@example.com",
    "\u00e9@example.com",
]
AMOUNTS = ["0", "0.0001", "0.0005", "1", "2", "2.5", "-3", "19.99", "20001"]
EXTRACT_DATES = sorted(
    [*RUN_DATES, date(2014, 6, 1), date(2015, 9, 15), date(2016, 3, 1)]
)
STOCK_DATES = sorted(
    [*RUN_DATES, date(2014, 1, 31), date(2015, 6, 10), date(2016, 2, 29)]
)
LANDING_DELAYS = [
    timedelta(hours=hours) for hours in (-25, -2, 0, 2, 24, 47, 48, 49, 240, 1000)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve source tables, keyed by table name."""
    rng = Random(seed)

    def choice_or_null(values: list, null_rate: float = 0.15):
        return None if rng.random() < null_rate else rng.choice(values)

    def generate_timestamp() -> datetime:
        day = rng.choice(
            [*RUN_DATES, date(2012, 12, 30), date(2015, 3, 8), date(2015, 11, 1)]
        )
        time_of_day = rng.choice(
            [time.min, time(1, 30), time(2, 30), time(23), time.max]
        )
        return datetime.combine(
            day - timedelta(days=rng.choice([-1, 0, 0, 1, 20, 365])), time_of_day
        )

    def generate_extracts(
        id_column: str, ids: list[int], choices: dict[str, list], **constants
    ) -> list[dict]:
        rows = []
        for entity_id in ids:
            values = {
                name: choice_or_null(options) for name, options in choices.items()
            }
            for day in EXTRACT_DATES:
                values |= {
                    name: choice_or_null(options, 0.4)
                    for name, options in choices.items()
                    if rng.random() < 0.15
                }
                if rng.random() < 0.8:
                    rows.append(
                        {
                            id_column: entity_id,
                            "extractdate": day,
                            **values,
                            **constants,
                        }
                    )
        return rows

    def generate_order_lines(
        prefix: str, headers: list[dict], **extra_choices: list
    ) -> list[dict]:
        rows, line_id = [], -20
        for header in [*headers, {f"{prefix}id": 10**6, "orderdate": None}]:
            for _ in range(rng.choice([0, 1, 2, 3, 12])):
                line_id += 1 if line_id < 5 else rng.choice([1, 7, 2**50])
                row = {
                    f"{prefix}detailid": line_id,
                    f"{prefix}id": header[f"{prefix}id"],
                    "productid": choice_or_null([*IDS, UNKNOWN_ID], 0.05),
                    "orderqty": choice_or_null([-2, 0, 1, 1, 3, 40], 0.05),
                    "unitprice": choice_or_null(AMOUNTS, 0.05),
                    "landedat": (
                        header["orderdate"] + rng.choice(LANDING_DELAYS)
                        if header["orderdate"]
                        else last_run_cutoff
                    ),
                    **{
                        name: choice_or_null(options, 0.05)
                        for name, options in extra_choices.items()
                    },
                }
                rows += [row] * rng.choice([1, 1, 1, 1, 2, 5])
        rng.shuffle(rows)
        return rows

    last_run_cutoff = datetime.combine(RUN_DATES[-1], time.max)
    entity_ids = [*IDS, UNKNOWN_ID]
    code_ids = [*CODES, UNKNOWN_ID]
    sales_orders = [
        {
            "salesorderid": order_id,
            "salesordernumber": choice_or_null(
                [f"SO{order_id}"] * 6 + ["", "SO1", "so1", "SO1 "], 0.05
            ),
            "orderdate": choice_or_null([ordered_at], 0.05),
            "duedate": choice_or_null([ordered_at + delay for delay in LANDING_DELAYS]),
            "shipdate": choice_or_null(
                [ordered_at + delay for delay in LANDING_DELAYS]
            ),
            "customerid": choice_or_null(entity_ids, 0.05),
            "salespersonid": choice_or_null(entity_ids),
            "territoryid": choice_or_null(code_ids),
            "shipmethodid": choice_or_null(code_ids),
            "creditcardid": choice_or_null(entity_ids),
            "subtotal": choice_or_null(
                ["0", "2", "3", "-4", "20001", "123456789.1234"]
            ),
            "taxamt": choice_or_null(AMOUNTS),
            "freight": choice_or_null(AMOUNTS),
        }
        for order_id, ordered_at in enumerate(
            sorted(
                [datetime(1999, 12, 31), *(generate_timestamp() for _ in range(200))]
            )
        )
    ]
    purchase_orders = [
        {
            "purchaseorderid": order_id,
            "orderdate": choice_or_null([ordered_at], 0.05),
            "vendorid": choice_or_null(entity_ids),
        }
        for order_id, ordered_at in enumerate(
            sorted(generate_timestamp() for _ in range(60)), start=-3
        )
    ]
    product_values = {
        **dict.fromkeys(
            ["name", "productnumber", "color", "size", "style"], ["", "", *TEXTS]
        ),
        "productsubcategoryid": code_ids,
        "standardcost": ["0", *AMOUNTS],
        "listprice": ["0", "1"],
    }
    code_values = {
        **dict.fromkeys(
            [
                "name",
                "countryregioncode",
                "territorygroup",
                "offertype",
                "offercategory",
            ],
            TEXTS[:4],
        ),
        "parentid": code_ids,
        "discountpct": ["0", "0.125"],
    }
    code_kinds = [
        "productcategory",
        "productsubcategory",
        "location",
        "shipmethod",
        "salesterritory",
        "specialoffer",
    ]
    customer_values = {
        "personid": entity_ids,
        "storeid": [*[UNKNOWN_ID] * 6, 0, 1, 2**62],
        "territoryid": [0, *code_ids],
    }
    name_values = dict.fromkeys(["firstname", "lastname", "name"], TEXTS)
    return {
        "salesorderheader": sales_orders,
        "salesorderdetail": generate_order_lines(
            "salesorder",
            sales_orders,
            unitpricediscount=["0", "0.5", "0.333333", "1", "-0.1", "12.5"],
            linetotal=AMOUNTS,
        ),
        "purchaseorderheader": purchase_orders,
        "purchaseorderdetail": generate_order_lines("purchaseorder", purchase_orders),
        "product": generate_extracts("productid", IDS, product_values),
        "salescustomer": generate_extracts("customerid", IDS, customer_values),
        "creditcard": generate_extracts("creditcardid", IDS, {"cardtype": TEXTS[:4]}),
        "codelist": [
            row
            for kind in code_kinds
            for row in generate_extracts("codeid", CODES, code_values, kind=kind)
        ],
        "businessentity": [
            row
            for kind in ("person", "salesperson", "store", "vendor")
            for row in generate_extracts(
                "businessentityid", IDS, name_values, kind=kind
            )
        ],
        "personcontact": [
            {
                "businessentityid": person_id,
                "kind": kind,
                "contact": contact,
                "extractdate": day,
            }
            for person_id in entity_ids
            for kind in ("email", "phone")
            for contact in [
                choice_or_null([*CONTACTS, *TEXTS])
                for _ in range(rng.choice([0, 0, 1, 1, 3]))
            ]
            for day in EXTRACT_DATES
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
        ],
        "specialofferproduct": [
            {"specialofferid": offer_id, "productid": product_id}
            for product_id in entity_ids
            for offer_id in rng.sample(code_ids, rng.choice([0, 1, 3]))
        ],
        "productinventory": [
            {
                "productid": product_id,
                "locationid": location_id,
                "quantity": choice_or_null([-1, 0, 5, 2**31 - 1]),
                "extractdate": day,
            }
            for product_id in entity_ids
            for location_id in rng.sample(code_ids, rng.choice([0, 1, 3]))
            for day in STOCK_DATES
            if rng.random() < 0.8
        ],
    }
