"""DuckDB reference queries for ``audits``."""

from __future__ import annotations

from starmart.queries.dimensions_sql import CUSTOMER_CANDIDATES_SQL
from starmart.queries.periods import RUN_DATE
from starmart.queries.shared_sql import SALES_MEMBER_IDS, with_shared_ctes
from starmart.sources.schemas import SOURCE_COLUMNS

SOURCE_SCAN = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count
    FROM {table}""" for table, columns in SOURCE_COLUMNS.items() for column in columns)

SOURCE_DELETES = f"""
    SELECT source_table, entity, natural_key, min(day) AS first_seen, max(day) AS last_seen,
           count(DISTINCT day) AS extract_count
    FROM (SELECT 'product', 'product', productid, extractdate FROM product
          UNION ALL SELECT 'salescustomer', 'customer', customerid, extractdate FROM salescustomer
          UNION ALL SELECT 'creditcard', 'creditcard', creditcardid, extractdate FROM creditcard
          UNION ALL SELECT 'businessentity', kind, businessentityid, extractdate FROM businessentity
          UNION ALL SELECT 'codelist', kind, codeid, extractdate FROM codelist
         ) sightings(source_table, entity, natural_key, day)
    WHERE day <= '{RUN_DATE}' GROUP BY ALL HAVING NOT bool_or(day = '{RUN_DATE}')"""

CUSTOMER_DUPLICATES = f"""
    WITH RECURSIVE customers AS (
        SELECT customerid, personid FROM salescustomer WHERE extractdate = '{RUN_DATE}' AND personid IS NOT NULL),
    tokens AS (
        SELECT customerid, 'person:' || personid AS token FROM customers
        UNION
        SELECT customerid, 'contact:' || kind || ':'
                   || translate(trim(contact, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FROM customers JOIN personcontact ON businessentityid = personid
        WHERE extractdate = '{RUN_DATE}' AND trim(contact, ' ') != ''),
    reached(customer_nk, other) AS (
        SELECT customerid, customerid FROM customers
        UNION
        SELECT b.customerid, other
        FROM reached JOIN tokens a ON a.customerid = customer_nk JOIN tokens b USING (token)
        WHERE other < b.customerid)
    SELECT customer_nk, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
    FROM reached GROUP BY customer_nk"""


def _duplicate_keys_sql(rule: str, relation: str, key: str) -> str:
    return f"""
    SELECT '{rule}' AS rule_name, {key}::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT checked) AS distinct_rows
    FROM {relation} checked WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""


_LATEST_CUSTOMER_ROWS = (
    f"(SELECT * FROM ({CUSTOMER_CANDIDATES_SQL}) WHERE extract_date = '{RUN_DATE}')"
)

CHECK_UNIQUE = with_shared_ctes(
    f"""
    {_duplicate_keys_sql("sales_line", "salesorderdetail", "salesorderdetailid")}
    UNION ALL {_duplicate_keys_sql("purchase_line", "purchaseorderdetail", "purchaseorderdetailid")}
    UNION ALL {_duplicate_keys_sql("order_number", "salesorderheader", "salesordernumber")}
    UNION ALL {_duplicate_keys_sql("current_customer", _LATEST_CUSTOMER_ROWS, "customer_nk")}"""
)

CHECK_NOT_NULL = with_shared_ctes("""
    SELECT table_name, column_name, checked_rows, checked_rows - filled AS null_rows, checked_rows = filled AS passed
    FROM (SELECT 'fact_sales',
                 unnest(['order_date_key', 'order_qty', 'unit_price', 'unit_price_discount', 'line_subtotal']),
                 count(*),
                 unnest([count(orderdate), count(orderqty), count(unitprice), count(unitpricediscount), count(net)])
          FROM staged
          UNION ALL
          SELECT 'fact_purchases', unnest(['order_date_key', 'order_qty', 'unit_price', 'line_total']), count(*),
                 unnest([count(orderdate), count(orderqty), count(unitprice), count(line_total)])
          FROM purchase_lines
          UNION ALL
          SELECT 'fact_inventory_snapshot', 'quantity_on_hand', count(*), count(quantity) FROM productinventory
         ) checks(table_name, column_name, checked_rows, filled)""")


def _foreign_key_check_sql(
    table: str, relation: str, member: str, source_expr: str
) -> str:
    if member.endswith("_date"):
        source_expr = f"{source_expr}::DATE"
        match_condition = "value BETWEEN '2000-01-01' AND '2015-12-31'"
    else:
        match_condition = f"value IN (SELECT {member}_nk FROM {member}_now)"
    return f"""
    SELECT '{table}' AS table_name, '{member}_key' AS column_name, count(*) - count(value) AS null_rows,
           count(value) FILTER (held) AS matched_rows, count(value) FILTER (NOT held) AS orphan_rows,
           count(DISTINCT value) FILTER (NOT held) AS orphan_values
    FROM (SELECT value, {match_condition} AS held FROM (SELECT {source_expr} AS value FROM {relation}))"""


_FOREIGN_KEYS = [
    (
        "fact_sales",
        "facts",
        {
            "order_date": "orderdate",
            "due_date": "duedate",
            "ship_date": "shipdate",
            **SALES_MEMBER_IDS,
        },
    ),
    (
        "fact_purchases",
        "purchases LEFT JOIN first_locations USING (productid)",
        {
            "order_date": "orderdate",
            "vendor": "vendorid",
            "product": "productid",
            "location": "locationid",
        },
    ),
    (
        "fact_inventory_snapshot",
        "stock_now WHERE quantity IS NOT NULL",
        {
            "snapshot_date": f"'{RUN_DATE}'",
            "product": "productid",
            "location": "locationid",
        },
    ),
]

CHECK_FOREIGN_KEYS = with_shared_ctes(
    " UNION ALL ".join(
        _foreign_key_check_sql(table, relation, member, source_expr)
        for table, relation, keys in _FOREIGN_KEYS
        for member, source_expr in keys.items()
    )
)

SALES_RECONCILIATION = f"""
    SELECT year(landedat)::INT AS year, month(landedat)::INT AS month, outcome, count(*) AS line_count,
           sum(coalesce(orderqty, 0))::BIGINT AS units, sum(coalesce(linetotal, 0))::DECIMAL(28,4) AS source_amount
    FROM (SELECT line.*,
                 CASE WHEN row_number() OVER (PARTITION BY salesorderdetailid) > 1 THEN 'copy'
                      WHEN head.salesorderid IS NULL THEN 'no_header'
                      WHEN buyer.customerid IS NULL THEN 'no_customer'
                      WHEN orderdate IS NULL THEN 'undated'
                      WHEN orderqty IS NULL OR unitprice IS NULL OR unitpricediscount IS NULL THEN 'incomplete'
                      ELSE 'loaded' END AS outcome
          FROM salesorderdetail line
          LEFT JOIN salesorderheader head ON head.salesorderid = line.salesorderid
          LEFT JOIN salescustomer buyer ON buyer.customerid = head.customerid AND extractdate = '{RUN_DATE}')
    GROUP BY ALL"""

ALLOCATION_RESIDUALS = with_shared_ctes("""
    SELECT salesorderid, count(*) AS line_count,
           (coalesce(subtotal, 0) - sum(net))::DECIMAL(28,4) AS subtotal_residual,
           (coalesce(taxamt, 0) - sum(tax_share))::DECIMAL(28,4) AS tax_residual,
           (coalesce(freight, 0) - sum(freight_share))::DECIMAL(28,4) AS freight_residual
    FROM facts GROUP BY salesorderid, subtotal, taxamt, freight
    HAVING subtotal_residual != 0 OR tax_residual != 0 OR freight_residual != 0""")

FAN_OUT_INFLATION = with_shared_ctes("""
    SELECT table_name, year, month, count(DISTINCT id) AS line_count, count(*) AS fanned_count,
           (sum(value) FILTER (nth = 1))::DECIMAL(28,4) AS amount, sum(value)::DECIMAL(28,4) AS fanned_amount,
           if(amount > 0, fanned_amount::DOUBLE / amount, NULL) AS inflation
    FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id) AS nth
          FROM (SELECT 'fact_sales', year, month, sales_order_line_id, net
                FROM facts LEFT JOIN specialofferproduct USING (productid)
                UNION ALL
                SELECT 'fact_purchases', year, month, purchase_order_line_id, line_total
                FROM purchases LEFT JOIN stock_now USING (productid)) fanned(table_name, year, month, id, value))
    GROUP BY table_name, year, month""")

WATERMARK_MISSED_LINES = with_shared_ctes("""
    SELECT sales_order_line_id, passed_on, if(landedat::DATE > passed_on, 'late', 'no_customer') AS reason,
           landedat AS landed_at, orderqty AS order_qty, unitprice AS unit_price
    FROM (SELECT *, (SELECT min(run_date) FROM watermarks WHERE mark_after >= facts.sales_order_line_id) AS passed_on
          FROM facts ANTI JOIN batches USING (sales_order_line_id))
    WHERE passed_on IS NOT NULL""")
