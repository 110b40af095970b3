"""DuckDB SQL equivalents of the queries in ``reports``."""

from __future__ import annotations

from starmart.queries.periods import FIRST_TRADING_DAY, RUN_DATE
from starmart.queries.shared_sql import with_shared_ctes

SALES_CATEGORY_ROLLUP = with_shared_ctes("""
    SELECT (3 - grouping(year) - grouping(category) - grouping(subcategory))::INT AS depth,
           year, category, subcategory, sum(orderqty)::BIGINT AS units_sold,
           sum(net)::DECIMAL(28,4) AS net_sales, sum(margin)::DECIMAL(28,4) AS gross_margin
    FROM facts LEFT JOIN product_now ON product_nk = productid
    GROUP BY ROLLUP (year, category, subcategory) HAVING count(*) > 0""")

REVENUE_GROWTH = with_shared_ctes("""
    WITH monthly AS (
        SELECT product_nk, year, month, year * 12 + month AS n, sum(net) AS amount FROM product_facts GROUP BY ALL)
    SELECT product_nk, this.year, this.month, this.amount::DECIMAL(28,4) AS net_sales,
           sum(if(past.n = this.n - 1, past.amount, 0))::DECIMAL(28,4) AS previous_month,
           sum(if(past.n = this.n - 12, past.amount, 0))::DECIMAL(28,4) AS previous_year,
           sum(if(past.year = this.year, past.amount, 0))::DECIMAL(28,4) AS year_to_date,
           sum(if(past.n > this.n - 12, past.amount, 0))::DECIMAL(28,4) AS trailing_year,
           if(previous_year > 0, (net_sales - previous_year)::DOUBLE / previous_year, NULL) AS yearly_growth
    FROM monthly this JOIN monthly past USING (product_nk) WHERE past.n <= this.n
    GROUP BY product_nk, this.year, this.month, this.amount""")

SALES_BRIDGE = with_shared_ctes(
    """
    WITH paired AS (
        SELECT product_nk, category, make_date(year + back, month, 1) AS month_start,
               sum(if(back = 0, net, 0)) AS sales_now, sum(if(back = 0, orderqty, 0)) AS units_now,
               sum(if(back = 1, net, 0)) AS sales_then, sum(if(back = 1, orderqty, 0)) AS units_then,
               product_nk IS NOT NULL AND units_now > 0 AND units_then > 0 AS in_both,
               if(in_both, ((units_now - units_then) * (sales_then * 10000)::HUGEINT // units_then)::BIGINT * 0.0001, 0)
                   AS volume
        FROM (SELECT *, unnest([0, 1]) AS back FROM facts LEFT JOIN product_now ON product_nk = productid)
        GROUP BY product_nk, category, month_start)
    SELECT month_start, category, sum(sales_then)::DECIMAL(28,4) AS previous_sales,
           sum(volume)::DECIMAL(28,4) AS volume_effect,
           sum(if(in_both, sales_now - sales_then - volume, 0))::DECIMAL(28,4) AS price_effect,
           sum(if(in_both, 0, sales_now - sales_then))::DECIMAL(28,4) AS range_effect,
           sum(sales_now)::DECIMAL(28,4) AS net_sales
    FROM paired WHERE month_start <= (SELECT max(orderdate) FROM product_facts) GROUP BY ALL"""
)

FIFO_COST_OF_SALES = with_shared_ctes(
    """
    WITH sold AS (
        SELECT sales_order_line_id, productid, net, if(orderqty > 0 AND productid IS NOT NULL, orderqty, 0) AS moved,
               sum(moved) OVER (PARTITION BY productid ORDER BY orderdate, sales_order_line_id)::BIGINT AS sold_through
        FROM facts),
    lots AS (
        SELECT productid, unitprice, orderqty AS bought,
               sum(orderqty) OVER (PARTITION BY productid ORDER BY orderdate, purchase_order_line_id)::BIGINT
                   AS bought_through
        FROM purchases WHERE orderqty > 0),
    draws AS (
        SELECT sales_order_line_id, unitprice::DECIMAL(28,4) AS price,
               least(sold_through, bought_through) - greatest(sold_through - moved, bought_through - bought) AS units
        FROM sold JOIN lots USING (productid) WHERE units > 0)
    SELECT sales_order_line_id, coalesce(sum(units), 0)::BIGINT AS costed_units, moved - costed_units AS uncosted_units,
           count(units) AS lot_count, coalesce(sum(units * price), 0)::DECIMAL(28,4) AS fifo_cost,
           if(moved > 0 AND uncosted_units = 0, net - fifo_cost, NULL)::DECIMAL(28,4) AS fifo_margin
    FROM sold LEFT JOIN draws USING (sales_order_line_id) GROUP BY sales_order_line_id, moved, net"""
)

TOP_PRODUCTS = with_shared_ctes(
    """
    SELECT year, month, category,
           (row_number() OVER (PARTITION BY year, month, category ORDER BY sum(net) DESC, product_nk))::INT AS place,
           product_nk, product_name, sum(net)::DECIMAL(28,4) AS net_sales, sum(orderqty)::BIGINT AS units_sold
    FROM product_facts GROUP BY year, month, category, product_nk, product_name QUALIFY place <= 10"""
)

PRODUCT_ABC = with_shared_ctes("""
    SELECT product_nk, net_sales, row_number() OVER best AS place,
           (sum(net_sales) OVER best)::DOUBLE / sum(net_sales) OVER () AS cumulative_share,
           CASE WHEN sum(net_sales) OVER best - net_sales < 0.8 * sum(net_sales) OVER () THEN 'A'
                WHEN sum(net_sales) OVER best - net_sales < 0.95 * sum(net_sales) OVER () THEN 'B'
                ELSE 'C' END AS abc_class
    FROM (SELECT product_nk, sum(net)::DECIMAL(28,4) AS net_sales FROM product_facts GROUP BY ALL)
    WHERE net_sales > 0 WINDOW best AS (ORDER BY net_sales DESC, product_nk)""")

PRODUCT_PAIRS = with_shared_ctes("""
    WITH baskets AS (
        SELECT *, count(*) OVER (PARTITION BY product_nk) AS orders
        FROM (SELECT DISTINCT salesordernumber, product_nk FROM product_facts WHERE salesordernumber IS NOT NULL))
    SELECT a.product_nk AS product_a, b.product_nk AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b,
           count(*) * (SELECT count(DISTINCT salesordernumber) FROM baskets) / (a.orders * b.orders) AS lift
    FROM baskets a JOIN baskets b USING (salesordernumber) WHERE a.product_nk < b.product_nk
    GROUP BY a.product_nk, b.product_nk, a.orders, b.orders HAVING count(*) >= 5""")

PROMOTION_SALES = with_shared_ctes("""
    SELECT year, promotion_nk, count(*) AS line_count, count(*) FILTER (unitpricediscount > 0) AS discounted_lines,
           sum(net)::DECIMAL(28,4) AS covered_sales,
           (sum((net::DECIMAL(38,4) * 1e18::BIGINT)::HUGEINT // offers) || 'e-18')::DOUBLE AS split_sales
    FROM (SELECT *, count(*) OVER (PARTITION BY sales_order_line_id) AS offers
          FROM facts LEFT JOIN listed_offers USING (productid))
    GROUP BY ALL""")

PRODUCT_DRILL_ACROSS = with_shared_ctes("""
    WITH sold AS (SELECT productid, year, month, sum(orderqty)::BIGINT AS sold FROM facts GROUP BY ALL),
    bought AS (SELECT productid, year, month, sum(orderqty)::BIGINT AS bought FROM purchases GROUP BY ALL),
    closing AS (
        SELECT productid, year(extractdate)::INT AS year, month(extractdate)::INT AS month,
               sum(quantity)::BIGINT AS closing_stock
        FROM productinventory
        WHERE quantity IS NOT NULL
          AND extractdate IN (SELECT max(extractdate) FROM productinventory GROUP BY last_day(extractdate))
        GROUP BY ALL)
    SELECT productid AS product_nk, year, month, coalesce(sold.sold, 0) AS units_sold,
           coalesce(bought.bought, 0) AS units_bought, closing_stock,
           if(units_sold > 0, closing_stock / units_sold, NULL) AS months_of_cover
    FROM sold FULL JOIN bought USING (productid, year, month) FULL JOIN closing USING (productid, year, month)
    WHERE productid IN (SELECT p.product_nk FROM product_now p)""")

SALES_CHANNEL_CUBE = with_shared_ctes("""
    SELECT grouping(territory_group, customer_type, card_type)::INT AS rolled_up,
           territory_group, customer_type, card_type,
           sum(net)::DECIMAL(28,4) AS net_sales, count(DISTINCT salesordernumber) AS order_count
    FROM facts
    LEFT JOIN territory_now t ON t.territory_nk = territoryid
    LEFT JOIN customer_now ON customer_nk = customerid
    LEFT JOIN credit_card_now ON credit_card_nk = creditcardid
    GROUP BY CUBE (territory_group, customer_type, card_type) HAVING count(*) > 0""")

SALESPERSON_RANKING = with_shared_ctes("""
    SELECT *, rank() OVER (period ORDER BY net_sales DESC) AS place,
           if(sum(net_sales) OVER period > 0, net_sales::DOUBLE / sum(net_sales) OVER period, 0) AS sales_share
    FROM (SELECT year, quarter(orderdate)::INT AS quarter, employee_nk, sum(net)::DECIMAL(28,4) AS net_sales,
                 count(DISTINCT salesordernumber) AS order_count, count(DISTINCT store_nk) AS store_count
          FROM facts JOIN employee_now ON employee_nk = salespersonid LEFT JOIN store_now ON store_nk = storeid
          GROUP BY ALL)
    WINDOW period AS (PARTITION BY year, quarter)""")

CUSTOMER_RFM = with_shared_ctes(f"""
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY net_sales) - 1) // count(*) OVER ())::INT AS value_score
    FROM (SELECT customer_nk, (DATE '{RUN_DATE}' - max(orderdate)::DATE)::INT AS recency_days,
                 count(DISTINCT salesordernumber) AS order_count, sum(net)::DECIMAL(28,4) AS net_sales
          FROM customer_facts GROUP BY ALL)""")

CUSTOMER_COHORTS = with_shared_ctes(
    """
    WITH won AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (SELECT customer_nk, date_trunc('month', min(orderdate))::DATE AS cohort_month
              FROM customer_facts GROUP BY ALL))
    SELECT cohort_month, (12 * (year - year(cohort_month)) + month - month(cohort_month))::INT AS months_since,
           cohort_size, count(DISTINCT customer_nk) AS active_customers,
           active_customers / cohort_size AS retention, sum(net)::DECIMAL(28,4) AS net_sales
    FROM customer_facts JOIN won USING (customer_nk) GROUP BY cohort_month, months_since, cohort_size"""
)


def _point_in_time_join_sql(dimension: str) -> str:
    return f"""
        LEFT JOIN (SELECT *, if(valid_from = min(valid_from) OVER (PARTITION BY {dimension}_nk), '-infinity', valid_from)
                                 AS since
                   FROM {dimension}_dim) past
            ON past.{dimension}_nk = {dimension}id
           AND since <= orderdate::DATE AND orderdate::DATE < coalesce(past.valid_to, 'infinity')
        LEFT JOIN {dimension}_dim present ON present.{dimension}_nk = {dimension}id AND present.is_current"""


MARGIN_AS_OF_ORDER = with_shared_ctes(f"""
    SELECT year, month, sum(net)::DECIMAL(28,4) AS net_sales,
           sum(net - orderqty * coalesce(past.standard_cost, 0))::DECIMAL(28,4) AS margin_at_order,
           sum(net - orderqty * coalesce(present.standard_cost, 0))::DECIMAL(28,4) AS margin_at_current,
           count(*) FILTER (coalesce(past.standard_cost, 0) != coalesce(present.standard_cost, 0)) AS restated_lines
    FROM facts {_point_in_time_join_sql("product")}
    GROUP BY ALL""")

REVENUE_BY_CUSTOMER_HISTORY = with_shared_ctes(f"""
    SELECT year, nullif(past.territory_nk, 0) AS territory_then, nullif(present.territory_nk, 0) AS territory_now,
           count(DISTINCT customerid) AS customer_count, sum(net)::DECIMAL(28,4) AS net_sales
    FROM facts {_point_in_time_join_sql("customer")}
    WHERE present.is_current GROUP BY ALL""")

SHIP_METHOD_DELIVERY = with_shared_ctes(
    """
    SELECT year, ship_method_nk, line_count, shipped_lines, on_time_rate,
           days[(shipped_lines + 1) // 2] AS median_days, days[(9 * shipped_lines + 9) // 10] AS p90_days
    FROM (SELECT year, ship_method_nk, count(*) AS line_count, count(shipdate) AS shipped_lines,
                 count(*) FILTER (on_time_delivery) / count(*) AS on_time_rate,
                 list(shipping_days ORDER BY shipping_days NULLS LAST) AS days
          FROM facts LEFT JOIN ship_method_now ON ship_method_nk = shipmethodid GROUP BY ALL)"""
)

SALES_BY_DATE_ROLE = with_shared_ctes("""
    SELECT date_trunc('week', moment)::DATE AS week_start, week(moment)::INT AS week,
           sum(if(role = 1, net, 0))::DECIMAL(28,4) AS ordered_sales,
           sum(if(role = 1 AND isodow(moment) > 5, net, 0))::DECIMAL(28,4) AS weekend_sales,
           sum(if(role = 2, net, 0))::DECIMAL(28,4) AS due_sales,
           sum(if(role = 3, net, 0))::DECIMAL(28,4) AS shipped_sales
    FROM (SELECT net, unnest([1, 2, 3]) AS role, unnest([orderdate, duedate, shipdate]) AS moment FROM facts)
    WHERE moment IS NOT NULL GROUP BY ALL""")

ORDER_BACKLOG_DAILY = with_shared_ctes(f"""
    SELECT full_date, count(net) AS open_lines, coalesce(sum(net), 0)::DECIMAL(28,4) AS open_sales,
           count(*) FILTER (duedate::DATE < full_date) AS overdue_lines
    FROM (SELECT unnest(generate_series(DATE '{FIRST_TRADING_DAY}', DATE '{RUN_DATE}', INTERVAL 1 DAY))::DATE
                     AS full_date)
    LEFT JOIN facts ON orderdate::DATE <= full_date AND full_date < coalesce(shipdate::DATE, 'infinity')
    GROUP BY ALL""")

VENDOR_SPEND = with_shared_ctes("""
    SELECT *, rank() OVER (period ORDER BY spend DESC) AS place,
           if(sum(spend) OVER period > 0, spend::DOUBLE / sum(spend) OVER period, 0) AS spend_share
    FROM (SELECT year, vendor_nk, vendor_name, count(DISTINCT purchaseorderid) AS order_count,
                 sum(orderqty)::BIGINT AS units, sum(line_total)::DECIMAL(28,4) AS spend
          FROM purchases LEFT JOIN vendor_now ON vendor_nk = vendorid GROUP BY ALL)
    WINDOW period AS (PARTITION BY year)""")

PURCHASE_PRICE_VARIANCE = with_shared_ctes("""
    SELECT productid AS product_nk, year, sum(orderqty)::BIGINT AS units,
           sum(line_total)::DECIMAL(28,4) AS paid_amount,
           sum(orderqty * standardcost)::DECIMAL(28,4) AS standard_amount,
           (paid_amount - standard_amount)::DECIMAL(28,4) AS price_variance,
           if(standard_amount > 0, price_variance::DOUBLE / standard_amount, NULL) AS variance_rate
    FROM (SELECT * FROM purchases JOIN product USING (productid)
          QUALIFY row_number() OVER (PARTITION BY purchase_order_line_id
                                     ORDER BY extractdate > orderdate::DATE, abs(extractdate - orderdate::DATE)) = 1)
    WHERE standardcost IS NOT NULL GROUP BY productid, year""")

INVENTORY_VALUATION = with_shared_ctes("""
    SELECT held.extractdate AS snapshot_date, location_nk, sum(quantity)::BIGINT AS units,
           sum(quantity * coalesce(standardcost, 0))::DECIMAL(28,4) AS stock_value,
           count(*) - count(standardcost) AS uncosted_rows, count(*) FILTER (quantity <= 0) AS out_of_stock_rows
    FROM productinventory held
    ASOF LEFT JOIN product p ON p.productid = held.productid AND p.extractdate <= held.extractdate
    LEFT JOIN location_dim ON location_nk = locationid AND first_loaded <= held.extractdate
    WHERE quantity IS NOT NULL GROUP BY ALL""")

INVENTORY_MOVEMENT = with_shared_ctes(
    """
    WITH steps AS (
        SELECT lag(extractdate) OVER (ORDER BY extractdate) AS earlier, extractdate AS snapshot_date
        FROM (SELECT DISTINCT extractdate FROM productinventory) QUALIFY earlier IS NOT NULL)
    SELECT snapshot_date, productid, locationid,
           max(quantity) FILTER (extractdate = earlier) AS quantity_before,
           max(quantity) FILTER (extractdate = snapshot_date) AS quantity_after,
           coalesce(quantity_after, 0)::BIGINT - coalesce(quantity_before, 0) AS quantity_change,
           CASE WHEN quantity_before IS NULL THEN 'appeared' WHEN quantity_after IS NULL THEN 'vanished'
                WHEN quantity_change > 0 THEN 'up' ELSE 'down' END AS movement
    FROM productinventory JOIN steps ON extractdate IN (earlier, snapshot_date)
    GROUP BY snapshot_date, productid, locationid HAVING quantity_before IS DISTINCT FROM quantity_after"""
)

STOCKOUT_SPELLS = with_shared_ctes("""
    WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY extractdate) AS n FROM productinventory),
    spells AS (
        SELECT productid, locationid, min(extractdate) AS first_date, max(extractdate) AS last_date,
               count(*) AS snapshots, max(n) + 1 AS n
        FROM (SELECT *, n - row_number() OVER (PARTITION BY productid, locationid ORDER BY n) AS island
              FROM numbered WHERE quantity <= 0)
        GROUP BY productid, locationid, island)
    SELECT productid AS product_nk, locationid AS location_nk, first_date, last_date, snapshots,
           if(quantity > 0, extractdate, NULL) AS restocked_on
    FROM spells LEFT JOIN numbered USING (productid, locationid, n)""")

INVENTORY_TURNOVER = with_shared_ctes("""
    WITH flows AS (
        SELECT productid, make_date(year, month, 1) AS month_start, orderqty AS sold, 0 AS held FROM facts
        UNION ALL SELECT productid, date_trunc('month', extractdate)::DATE, 0, quantity FROM productinventory)
    SELECT month_start, category, coalesce(sum(sold * standard_cost), 0)::DECIMAL(28,4) AS cost_of_sales,
           coalesce(sum(held * standard_cost), 0)::DOUBLE / snapshots AS mean_stock_value,
           if(mean_stock_value > 0, cost_of_sales / mean_stock_value, NULL) AS turns
    FROM flows
    JOIN (SELECT date_trunc('month', extractdate)::DATE AS month_start, count(DISTINCT extractdate) AS snapshots
          FROM productinventory GROUP BY ALL) USING (month_start)
    LEFT JOIN product_now ON product_nk = productid
    GROUP BY month_start, category, snapshots""")
