"""DuckDB SQL equivalents of the queries in ``steps``."""

from __future__ import annotations

from starmart.queries.periods import PREVIOUS_RUN_DATE, RUN_DATE, RUN_DATES
from starmart.queries.shared_sql import SALES_MEMBER_IDS, known, with_shared_ctes

WATERMARK_ADVANCE = with_shared_ctes(f"""
    SELECT (row_number() OVER (ORDER BY run_date))::INT AS run_number, run_date,
           (SELECT count(*) FROM batches b WHERE b.run_date = w.run_date) AS batch_lines,
           mark_before::VARCHAR AS watermark_before, mark_after::VARCHAR AS watermark_after
    FROM watermarks w
    UNION ALL
    SELECT {len(RUN_DATES) + 1}, run_date, 0, mark_after::VARCHAR, mark_after::VARCHAR
    FROM watermarks WHERE run_date = '{RUN_DATE}'""")

INCREMENTAL_EXTRACT = with_shared_ctes(
    f"""
    SELECT DISTINCT salesorderdetailid AS sales_order_line_id, salesorderid AS sales_order_id, productid AS product_nk,
           orderqty AS order_qty, unitprice AS unit_price, unitpricediscount AS unit_price_discount,
           linetotal AS source_amount, landedat AS landed_at
    FROM salesorderdetail
    WHERE coalesce(salesorderdetailid > (
        SELECT max(v.salesorderdetailid) FROM visible v WHERE run_date = '{PREVIOUS_RUN_DATE}'), true)"""
)

LOOKUP_KEYS = with_shared_ctes(f"""
    SELECT sales_order_line_id,
           {", ".join(known(source_id, member, "dim") for member, source_id in SALES_MEMBER_IDS.items())},
           (SELECT valid_from FROM product_dim v WHERE v.product_nk = productid AND is_current) AS product_valid_from,
           (SELECT valid_from FROM customer_dim v WHERE v.customer_nk = customerid AND is_current)
               AS customer_valid_from
    FROM facts""")

LOOKUP_CURRENT_KEYS = with_shared_ctes(
    """
    SELECT purchase_order_line_id, productid AS product_nk, product_key
    FROM purchases LEFT JOIN product_dim v ON v.product_nk = productid AND is_current"""
)

SURROGATE_KEYS = with_shared_ctes(
    "SELECT sales_order_line_id, fact_sales_id FROM facts"
)

LINE_MEASURES = with_shared_ctes("""
    SELECT sales_order_line_id, net AS line_subtotal, total_due AS total_due_line, cost AS standard_cost_amount,
           margin AS gross_margin_amount
    FROM facts""")

PRORATE = with_shared_ctes("""
    SELECT sales_order_line_id, net AS line_subtotal, subtotal AS order_subtotal, taxamt AS order_tax,
           freight AS order_freight, tax_share AS tax_amount_alloc, freight_share AS freight_amount_alloc
    FROM facts""")

DELIVERY_MEASURES = with_shared_ctes("""
    SELECT sales_order_line_id, order_date_key, due_date_key, ship_date_key, shipping_days, on_time_delivery
    FROM facts""")

INSERT_IF_ABSENT = with_shared_ctes(f"""
    SELECT purchase_order_line_id, purchase_order_number, order_date_key, line_total
    FROM purchases WHERE landedat::DATE > '{PREVIOUS_RUN_DATE}'""")


def _purchase_load_summary_sql(load_date_expr: str) -> str:
    return with_shared_ctes(f"""
    SELECT load_date, count(*) AS fact_rows, min(id) AS min_fact_id, max(id) AS max_fact_id,
           sum(line_total)::DECIMAL(28,4) AS total_purchases
    FROM (SELECT *, row_number() OVER (ORDER BY load_date) AS id
          FROM (SELECT line_total, ({load_date_expr})::DATE AS load_date FROM purchases) WHERE load_date IS NOT NULL)
    GROUP BY load_date""")


APPEND_SINK = _purchase_load_summary_sql(f"""
    CASE WHEN landedat::DATE <= '{PREVIOUS_RUN_DATE}' THEN '{PREVIOUS_RUN_DATE}'
         WHEN landedat::DATE <= '{RUN_DATE}' THEN '{RUN_DATE}' END""")

TRUNCATE_RELOAD = _purchase_load_summary_sql(f"'{RUN_DATE}'")
