"""DuckDB SQL equivalents of the queries in ``facts``."""

from __future__ import annotations

from starmart.queries.periods import RUN_DATE
from starmart.queries.shared_sql import SALES_MEMBER_IDS, known, with_shared_ctes

FACT_SALES = with_shared_ctes(f"""
    SELECT fact_sales_id, sales_order_line_id, salesordernumber AS sales_order_number,
           order_date_key, due_date_key, ship_date_key,
           {", ".join(known(source_id, member) for member, source_id in SALES_MEMBER_IDS.items())},
           orderqty AS order_qty, unitprice AS unit_price, unitpricediscount AS unit_price_discount,
           net AS line_subtotal, tax_share AS tax_amount_alloc, freight_share AS freight_amount_alloc,
           total_due AS total_due_line, cost AS standard_cost_amount, margin AS gross_margin_amount,
           shipping_days, on_time_delivery
    FROM facts""")

SALES_QUARANTINE = with_shared_ctes(f"""
    SELECT sales_order_line_id, salesorderid AS sales_order_id, order_date_key, productid AS product_nk,
           orderqty AS order_qty, unitprice AS unit_price, unitpricediscount AS unit_price_discount,
           concat_ws(', ', if(orderdate IS NULL, 'order_date_key', NULL), if(orderqty IS NULL, 'order_qty', NULL),
                     if(unitprice IS NULL, 'unit_price', NULL),
                     if(unitpricediscount IS NULL, 'unit_price_discount', NULL),
                     if(net IS NULL, 'line_subtotal', NULL)) AS missing_columns,
           DATE '{RUN_DATE}' AS load_date
    FROM staged WHERE NOT complete""")

FACT_SALES_FAN_OUT = with_shared_ctes(f"""
    SELECT row_number() OVER (ORDER BY sales_order_line_id, promotion_nk NULLS FIRST) AS fact_sales_id, *
    FROM (SELECT sales_order_line_id, {known("specialofferid", "promotion")}, order_date_key,
                 {known("productid", "product")}, orderqty AS order_qty, net AS line_subtotal,
                 total_due AS total_due_line, margin AS gross_margin_amount
          FROM facts LEFT JOIN specialofferproduct USING (productid))""")

_SALES_WITH_LOAD_TIME_VERSIONS = """
    SELECT b.*, p.valid_from AS product_from, c.valid_from AS customer_from, p.standard_cost AS unit_cost
    FROM batches b
    LEFT JOIN product_runs p ON product_nk = productid
        AND p.valid_from <= run_date AND run_date < coalesce(p.valid_to, 'infinity')
    LEFT JOIN customer_runs c ON customer_nk = customerid
        AND c.valid_from <= run_date AND run_date < coalesce(c.valid_to, 'infinity')
    WHERE complete"""

FACT_SALES_INCREMENTAL = with_shared_ctes(f"""
    SELECT sales_order_line_id, row_number() OVER (ORDER BY sales_order_line_id) AS fact_sales_id,
           run_date AS load_date, order_date_key, product_from AS product_valid_from,
           customer_from AS customer_valid_from, total_due AS total_due_line,
           (orderqty * coalesce(unit_cost, 0))::DECIMAL(18,4) AS standard_cost_amount,
           (net - standard_cost_amount)::DECIMAL(18,4) AS gross_margin_amount
    FROM ({_SALES_WITH_LOAD_TIME_VERSIONS})""")

FACT_ORDER_LIFECYCLE = with_shared_ctes(f"""
    WITH seen AS (
        SELECT *, shipdate::DATE <= run_date AS shipped,
               CASE WHEN shipped THEN 'shipped' WHEN duedate::DATE < run_date THEN 'overdue' ELSE 'open' END AS status
        FROM facts JOIN runs ON landedat::DATE <= run_date),
    states AS (
        SELECT run_date, salesorderid, salesordernumber, customerid, order_date_key, due_date_key, ship_date_key,
               shipping_days, on_time_delivery, shipped, status, count(*) AS line_count, sum(orderqty)::BIGINT AS units,
               sum(net)::DECIMAL(28,4) AS net_sales, sum(total_due)::DECIMAL(28,4) AS total_due
        FROM seen GROUP BY ALL)
    SELECT salesorderid, salesordernumber AS sales_order_number, {known("customerid", "customer")}, order_date_key,
           due_date_key, if(shipped, ship_date_key, NULL) AS ship_date_key,
           if(shipped, shipping_days, NULL) AS shipping_days, if(shipped, on_time_delivery, NULL) AS on_time_delivery,
           line_count, units, net_sales, total_due, status,
           min(run_date) OVER (PARTITION BY salesorderid) AS first_loaded,
           min(run_date) OVER (PARTITION BY salesorderid, line_count, status) AS last_changed
    FROM states QUALIFY run_date = '{RUN_DATE}'""")

LATE_MEMBER_REPAIR = with_shared_ctes(f"""
    SELECT sales_order_line_id,
           product_from IS NULL AND p.valid_from IS NOT NULL AS product_repaired,
           customer_from IS NULL AND c.valid_from IS NOT NULL AS customer_repaired,
           coalesce(product_from, p.valid_from) AS product_valid_from,
           coalesce(customer_from, c.valid_from) AS customer_valid_from,
           (orderqty * coalesce(if(product_repaired, p.standard_cost, unit_cost), 0))::DECIMAL(18,4)
               AS standard_cost_amount,
           (net - standard_cost_amount)::DECIMAL(18,4) AS gross_margin_amount
    FROM ({_SALES_WITH_LOAD_TIME_VERSIONS})
    LEFT JOIN (SELECT DISTINCT ON (product_nk) * FROM product_runs ORDER BY valid_from) p ON product_nk = productid
    LEFT JOIN (SELECT DISTINCT ON (customer_nk) * FROM customer_runs ORDER BY valid_from) c ON customer_nk = customerid
    WHERE product_repaired OR customer_repaired""")

FACT_PURCHASES = with_shared_ctes(f"""
    SELECT row_number() OVER (ORDER BY purchase_order_line_id) AS fact_purchases_id, purchase_order_line_id,
           purchase_order_number, order_date_key, {known("vendorid", "vendor")}, {known("productid", "product")},
           {known("locationid", "location")}, orderqty AS order_qty, unitprice AS unit_price, line_total
    FROM purchases LEFT JOIN first_locations USING (productid)""")

FACT_PURCHASES_FAN_OUT = with_shared_ctes(f"""
    SELECT purchase_order_line_id, {known("locationid", "location")}, order_date_key, {known("vendorid", "vendor")},
           {known("productid", "product")}, orderqty AS order_qty, line_total
    FROM purchases LEFT JOIN stock_now USING (productid)""")

FACT_PURCHASES_APPEND = with_shared_ctes("""
    WITH dated AS (
        SELECT *, (SELECT min(run_date) FROM runs WHERE run_date >= landedat::DATE) AS load_date FROM purchases),
    places AS (SELECT productid, extractdate AS load_date, min(locationid) AS place FROM productinventory GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY load_date, purchase_order_line_id) AS fact_purchases_id,
           purchase_order_line_id, load_date, order_date_key, vendor_nk, product_nk,
           valid_from AS product_valid_from, location_nk, line_total
    FROM dated
    LEFT JOIN places USING (productid, load_date)
    LEFT JOIN vendor_runs v ON vendor_nk = vendorid AND v.first_loaded <= load_date
    LEFT JOIN location_runs l ON location_nk = place AND l.first_loaded <= load_date
    LEFT JOIN product_runs ON product_nk = productid
        AND valid_from <= load_date AND load_date < coalesce(valid_to, 'infinity')
    WHERE load_date IS NOT NULL""")

FACT_INVENTORY_SNAPSHOT = with_shared_ctes(
    """
    WITH held AS (
        SELECT *, extractdate = (SELECT max(extractdate) FROM productinventory) AS reloaded
        FROM productinventory WHERE quantity IS NOT NULL)
    SELECT row_number() OVER (ORDER BY extractdate, productid, locationid)
               + if(reloaded, count(*) OVER (PARTITION BY extractdate), 0) AS fact_inventory_snapshot_id,
           strftime(extractdate, '%Y%m%d')::INT AS snapshot_date_key, product_nk, valid_from AS product_valid_from,
           location_nk, quantity AS quantity_on_hand
    FROM held
    LEFT JOIN location_dim ON location_nk = locationid AND first_loaded <= extractdate
    LEFT JOIN product_dim ON product_nk = productid
        AND valid_from <= extractdate AND extractdate < coalesce(valid_to, 'infinity')"""
)
