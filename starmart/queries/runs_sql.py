"""DuckDB SQL equivalents of the queries in ``runs``."""

from __future__ import annotations

from starmart.queries.periods import PREVIOUS_RUN_DATE, RUN_DATE
from starmart.queries.shared_sql import (
    SCD1_MEMBERS,
    SCD2_MEMBERS,
    with_shared_ctes,
    get_dimension_table_name,
)

_ALL_MEMBERS = (*SCD2_MEMBERS, *SCD1_MEMBERS)


def _calendar_day_count_sql(
    sales_cte: str, purchases_cte: str, run_date: object
) -> str:
    return f"""(
        SELECT max(day) - min(day) + 1
        FROM (SELECT unnest([orderdate, duedate, shipdate])::DATE AS day FROM {sales_cte} WHERE complete
              UNION ALL SELECT orderdate::DATE FROM {purchases_cte}
              UNION ALL SELECT unnest([DATE '2000-01-01', DATE '2015-12-31', DATE '{run_date}'])))"""


FULL_LOAD = with_shared_ctes(
    f"""
    SELECT table_name, row_count, control_total::DECIMAL(28,4) AS control_total FROM (
        SELECT 'fact_sales' AS table_name, count(*) AS row_count, sum(total_due) AS control_total FROM facts
        UNION ALL SELECT 'fact_purchases', count(*), sum(line_total) FROM purchases
        UNION ALL SELECT 'fact_inventory_snapshot', count(quantity), sum(quantity)::BIGINT FROM stock_now
        UNION ALL SELECT 'etl_run_control', least(count(*), 1), max(sales_order_line_id) FROM staged
        UNION ALL SELECT 'dim_date', {_calendar_day_count_sql("staged", "purchases", RUN_DATE)}, NULL
        {" ".join(f"UNION ALL SELECT '{get_dimension_table_name(m)}', count(*), NULL FROM {m}_now" for m in _ALL_MEMBERS)})"""
)


def _dimension_growth_sql(member: str) -> str:
    distinct_key = (
        f"({member}_nk, compared)" if member in SCD2_MEMBERS else f"{member}_nk"
    )
    return f"""
        UNION ALL
        SELECT '{get_dimension_table_name(member)}', count(*) FILTER (extractdate = '{PREVIOUS_RUN_DATE}'),
               count(DISTINCT {distinct_key}), NULL
        FROM {member}_input WHERE extractdate IN ('{PREVIOUS_RUN_DATE}', '{RUN_DATE}')"""


DAILY_INCREMENTAL = with_shared_ctes(f"""
    WITH first_run AS (SELECT * FROM visible WHERE run_date = '{PREVIOUS_RUN_DATE}'),
    both_runs AS (
        SELECT * FROM first_run
        UNION ALL
        SELECT * FROM visible
        WHERE run_date = '{RUN_DATE}'
          AND coalesce(sales_order_line_id > (SELECT max(sales_order_line_id) FROM first_run), true)),
    bought AS (SELECT * FROM purchases WHERE landedat::DATE <= '{PREVIOUS_RUN_DATE}')
    SELECT table_name, rows_before, rows_after, control_total::DECIMAL(28,4) AS control_total FROM (
        SELECT 'fact_sales' AS table_name, count(*) FILTER (run_date = '{PREVIOUS_RUN_DATE}') AS rows_before,
               count(*) AS rows_after, sum(total_due) AS control_total
        FROM both_runs WHERE complete
        UNION ALL SELECT 'fact_purchases', count(*), count(*), sum(line_total) FROM bought
        UNION ALL
        SELECT 'fact_inventory_snapshot', count(quantity), count(quantity), sum(quantity)::BIGINT
        FROM productinventory WHERE extractdate = '{PREVIOUS_RUN_DATE}'
        UNION ALL
        SELECT 'etl_run_control', least((SELECT count(*) FROM first_run), 1), least(count(*), 1),
               max(sales_order_line_id)
        FROM both_runs
        UNION ALL
        SELECT 'dim_date', {_calendar_day_count_sql("first_run", "bought", PREVIOUS_RUN_DATE)},
               {_calendar_day_count_sql("both_runs", "bought", RUN_DATE)}, NULL
        {"".join(map(_dimension_growth_sql, _ALL_MEMBERS))})""")

DAILY_ALL_FACTS = with_shared_ctes("""
    WITH added AS (
        SELECT 'fact_sales' AS fact, run_date AS day, productid, total_due AS amount FROM batches WHERE complete
        UNION ALL
        SELECT 'fact_purchases', (SELECT min(run_date) FROM runs WHERE run_date >= landedat::DATE), productid,
               line_total
        FROM purchases
        UNION ALL
        SELECT 'fact_inventory_snapshot', run_date, productid, quantity
        FROM productinventory JOIN runs ON run_date = extractdate WHERE quantity IS NOT NULL),
    first_seen AS (SELECT product_nk AS productid, min(valid_from) AS known_from FROM product_runs GROUP BY ALL),
    reported AS (
        SELECT *, unnest(['fact_sales', 'fact_purchases', 'fact_inventory_snapshot']) AS table_name,
               (SELECT max(landedat) FROM purchaseorderdetail WHERE landedat::DATE <= run_date) AS landed
        FROM watermarks)
    SELECT run_date, table_name, count(*) FILTER (day = run_date) AS rows_added, count(day) AS row_count,
           count(*) FILTER (day = run_date AND coalesce(known_from > day, true)) AS unresolved_products,
           (sum(amount) FILTER (day = run_date))::DECIMAL(28,4) AS control_total,
           max(mark_after) FILTER (table_name = 'fact_sales') AS id_watermark,
           max(landed) FILTER (table_name = 'fact_purchases') AS landed_watermark
    FROM reported LEFT JOIN added ON fact = table_name AND day <= run_date LEFT JOIN first_seen USING (productid)
    GROUP BY run_date, table_name""")

WAREHOUSE_TABLES = with_shared_ctes(
    f"""
    SELECT 'dim_product' AS table_name, false AS created, count(*) AS row_count FROM product_now
    UNION ALL SELECT 'dim_customer', false, count(*) FROM customer_now
    UNION ALL SELECT 'dim_date', false, DATE '2015-12-31' - DATE '2000-01-01' + 1
    UNION ALL SELECT unnest({[get_dimension_table_name(member) for member in SCD1_MEMBERS]}), true, 0
    UNION ALL SELECT unnest(['fact_sales', 'fact_purchases', 'fact_inventory_snapshot', 'etl_run_control']), true, 0"""
)

SALES_STAR_EXPORT = with_shared_ctes("""
    SELECT sales_order_line_id, salesordernumber AS sales_order_number, orderdate::DATE AS order_date,
           duedate::DATE AS due_date, shipdate::DATE AS ship_date, customer_name, customer_type,
           product_name, subcategory, p.category, t.name AS territory, territory_group, employee_name, store_name,
           m.name AS ship_method, description AS promotion, card_type, orderqty AS order_qty, net AS line_subtotal,
           total_due AS total_due_line, margin AS gross_margin_amount
    FROM facts
    LEFT JOIN customer_now ON customer_nk = customerid
    LEFT JOIN product_now p ON product_nk = productid
    LEFT JOIN territory_now t ON t.territory_nk = territoryid
    LEFT JOIN employee_now ON employee_nk = salespersonid
    LEFT JOIN store_now s ON s.store_nk = storeid
    LEFT JOIN ship_method_now m ON ship_method_nk = shipmethodid
    LEFT JOIN promotion_now ON promotion_nk = first_offer
    LEFT JOIN credit_card_now ON credit_card_nk = creditcardid""")
